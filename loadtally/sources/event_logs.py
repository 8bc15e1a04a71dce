"""Read Spark's rolling event logs as lines: ``<log_dir>/eventlog_v2_<app_id>/events_<n>_<app_id>``.

Files may be uncompressed or use any codec that Spark's text reader infers from the extension, such as
the default ``.zstd``. Reads are parallelized by file, so a very large application spans many tasks.
"""

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    regexp_replace,
    replace,
    substring_index,
    url_decode,
    when,
)

from loadtally.sources.sessions import create_tuned_session
from loadtally.sources.small_files import (
    is_small_text,
    list_files,
    read_lines,
    is_accessible_from_executors,
)
from loadtally.sources.workspace import (
    checkpoint,
    find_folders_containing,
    qualify_path,
    names_in,
    escape_glob,
)

FOLDER_PREFIX = "eventlog_v2_"

# Spark keeps this marker in an application's folder until it has closed the last file there.
_RUNNING_MARKER = "appstatus_*.inprogress"


def read_log_lines(
    spark: SparkSession, log_dir: str, single_files: bool = False
) -> DataFrame:
    """Read all files under ``log_dir`` recursively as (``log_path``, ``line``) rows.

    With ``single_files``, a file outside the rolling log folders is treated as the complete log of the
    application it is named after. This was Spark's default log layout before version 4.
    """
    session = create_tuned_session(spark)
    if is_accessible_from_executors(session, qualify_path(spark, log_dir)):
        listing = _list_files_per_row(session.range(1, numPartitions=1), log_dir)
        lines = read_listed_logs(
            checkpoint(listing.filter(col("length") > 0)), in_tasks=True
        )
    else:
        lines = read_log_files(session, [log_dir], recursiveFileLookup="true")
    if not single_files:
        return lines
    app_id = substring_index(substring_index("log_path", "/", -1), ".", 1)
    rolling_path = concat(lit(FOLDER_PREFIX), app_id, lit("/events_1_"), app_id)
    is_rolling = substring_index("log_path", "/", -2).startswith(FOLDER_PREFIX)
    return lines.withColumn(
        "log_path", when(is_rolling, col("log_path")).otherwise(rolling_path)
    )


def read_log_files(
    spark: SparkSession, paths: Sequence[str], **options: str
) -> DataFrame:
    """Read the files at ``paths`` as (``log_path``, ``line``) rows."""
    lines = (
        spark.read.options(**options)
        .schema("line string")
        .text(list(paths), lineSep="\n")
    )
    return lines.select(_decode_log_path(), "line")


def read_listed_logs(files: DataFrame, in_tasks: bool) -> DataFrame:
    """Read the files in a (``log_path``, ``length``) listing as (``log_path``, ``line``) rows.

    With ``in_tasks``, the driver collects only the paths of large files and files with an unrecognized extension.
    """
    use_small_file_reader = is_small_text("log_path", "length") & lit(in_tasks)
    spark_reader_paths = [
        escape_glob(row.log_path)
        for row in files.filter(~use_small_file_reader).collect()
    ]
    lines = read_log_files(create_tuned_session(files.sparkSession), spark_reader_paths)
    if not in_tasks:
        return lines
    return lines.union(
        read_lines(
            files.filter(use_small_file_reader).withColumnRenamed("log_path", "path")
        )
    )


def poll_log_files(spark: SparkSession, log_dir: str) -> DataFrame:
    """Stream a full (``log_path``, ``length``) listing of ``log_dir`` in every micro-batch.

    The listing runs on executors, so they must have access to the folder. Empty files are excluded,
    except for the markers of running applications.
    """
    ticks = create_tuned_session(spark).readStream.load(
        format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
    )
    return _list_files_per_row(ticks, log_dir).filter(
        (col("length") > 0) | is_running_marker()
    )


def stream_log_files(spark: SparkSession, log_dir: str, **options: str) -> DataFrame:
    """Stream (``log_path``, ``length``) for each new file under ``log_dir`` without reading its content.

    A file that is empty when discovered triggers a batch but yields no row. Spark keeps the listing on the driver.
    """
    reader = (
        create_tuned_session(spark)
        .readStream.format("binaryFile")
        .options(recursiveFileLookup=True, **options)
    )
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    return reader.schema(schema).load(log_dir).select(_decode_log_path(), "length")


def is_running_marker() -> Column:
    """Check whether ``log_path`` is the marker file of a running application."""
    prefix, suffix = _RUNNING_MARKER.split("*")
    file_name = substring_index("log_path", "/", -1)
    return file_name.startswith(prefix) & file_name.endswith(suffix)


def list_in_progress_log_files(spark: SparkSession, log_dir: str) -> list[str]:
    """List the latest file of each running application in ``log_dir``, which Spark may still be writing."""
    return get_latest_log_files(
        spark, find_folders_containing(spark, log_dir, _RUNNING_MARKER)
    )


def get_latest_log_files(spark: SparkSession, folders: Iterable[str]) -> list[str]:
    """Return the log file with the highest index in each application folder."""
    latest_paths = []
    for folder in folders:
        matches = (
            re.fullmatch(r"events_(\d+)_.*", name) for name in names_in(spark, folder)
        )
        if names_by_index := {int(match[1]): match[0] for match in matches if match}:
            latest_paths.append(f"{folder}/{names_by_index[max(names_by_index)]}")
    return latest_paths


def _list_files_per_row(df: DataFrame, log_dir: str) -> DataFrame:
    folders = df.withColumn("path", lit(qualify_path(df.sparkSession, log_dir)))
    return list_files(folders).withColumnRenamed("path", "log_path")


def _decode_log_path() -> Column:
    # The path is a URI: normalize an empty authority, and escape literal plus signs so they don't decode to spaces.
    uri = replace(
        regexp_replace("_metadata.file_path", ":///", ":/"), lit("+"), lit("%2B")
    )
    return url_decode(uri).alias("log_path")
