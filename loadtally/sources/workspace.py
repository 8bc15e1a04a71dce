"""File system helpers and the shared folder for checkpoints and results without an explicit output path.

Data in the shared folder survives executor loss. It is never cleaned up automatically, so configure
a retention policy for the folder.
"""

import os
import re
import tempfile
import uuid
from functools import cached_property
from pathlib import PurePosixPath
from urllib.parse import unquote, urlsplit

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from loadtally.sources.tables import write_table

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local sessions fall back to a temporary directory."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="loadtally-"))
        folder = sc.getCheckpointDir()
    return folder.rstrip("/")


def make_unique_path(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame, **options: str) -> DataFrame:
    """Materialize ``rows`` as Parquet in the shared folder and read them back, truncating the lineage.

    A written table gives Spark accurate size statistics for choosing join strategies. ``DataFrame.checkpoint``
    would propagate the size estimate, which grows with each loop iteration until query planning hangs.
    """
    return write_table(
        rows, make_unique_path(rows.sparkSession, "checkpoint"), **options
    )


def checkpoint_and_measure(
    rows: DataFrame, measure: Column | None = None, **options: str
) -> tuple[DataFrame, int]:
    """Run `checkpoint` and compute the aggregate ``measure`` (default: row count) in the same pass."""
    observation = Observation()
    measure = count("*") if measure is None else measure
    checkpointed_df = checkpoint(
        rows.observe(observation, measure.alias("measure")), **options
    )
    return checkpointed_df, observation.get["measure"] or 0


def names_in(spark: SparkSession, folder: str) -> list[str]:
    """List a folder's entry names on any Hadoop-compatible file system. A missing folder yields an empty list."""
    fs, path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(path):
        return []
    return sorted(
        entry.rpartition("/")[2]
        for entry in _statuses_to_paths(spark, fs.listStatus(path))
    )


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def find_folders_containing(spark: SparkSession, parent: str, pattern: str) -> set[str]:
    """Return the full paths of the subfolders of ``parent`` that contain a file matching the glob ``pattern``."""
    fs, path = _resolve_hadoop_path(spark, f"{escape_glob(parent)}/*/{pattern}")
    return {
        file_path.rpartition("/")[0]
        for file_path in _statuses_to_paths(spark, fs.globStatus(path))
    }


def has_data(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder exists and contains anything besides the hidden files that Spark ignores."""
    return any(not name.startswith(("_", ".")) for name in names_in(spark, folder))


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files in a folder."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def get_input_files(rows: DataFrame) -> list[str]:
    """Return the URL-decoded paths of the DataFrame's input files."""
    return [
        unquote(uri)
        for uri in _java_array_to_strings(rows.sparkSession, rows._jdf.inputFiles())
    ]


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, as it appears in file listings."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def canonicalize_path(spark: SparkSession, path: str) -> PurePosixPath:
    """Return a canonical path for comparison: fully qualified, with dot segments and local symlinks resolved."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    uri = urlsplit(fs.makeQualified(hadoop_path).toUri().toString())
    resolved_path = (
        os.path.realpath(unquote(uri.path))
        if uri.scheme == "file"
        else unquote(uri.path)
    )
    return PurePosixPath(
        f"{uri.scheme}:{uri.username or ''}@{uri.hostname or ''}{resolved_path}"
    )


def write_lines(spark: SparkSession, path: str, lines: JavaObject) -> None:
    """Write a Java collection of strings to a new text file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        getattr(spark._jvm, "org.apache.commons.io.IOUtils").writeLines(
            lines, "\n", stream, "UTF-8"
        )
    finally:
        stream.close()


class Turns:
    """Version marker files, one per table change, that let a writer detect concurrent writes without a listing."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self._next: int | None = None

    def missed(self) -> bool:
        """Return whether another writer may have changed the table since the last call."""
        if self._next is not None and not self._taken(self._next):
            return False
        self._next = len(names_in(self.spark, self.folder))
        return True

    def take(self) -> None:
        """Create the next version marker. If another writer committed first, the next `missed` call returns True."""
        version = self._next
        while self._taken(version):
            version += 1
        fs, path = self._file(version)
        fs.create(path, True).close()
        self._next += version == self._next

    def _taken(self, version: int) -> bool:
        fs, path = self._file(version)
        return fs.exists(path)

    def _file(self, version: int) -> tuple[JavaObject, JavaObject]:
        fs, folder = self._located
        return fs, folder.suffix(f"/{version}")

    @cached_property
    def _located(self) -> tuple[JavaObject, JavaObject]:
        return _resolve_hadoop_path(self.spark, self.folder)


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file and any missing parent folders. The file must not already exist."""
    fs, marker_path = _resolve_hadoop_path(spark, path)
    fs.create(marker_path, False).close()


def _statuses_to_paths(spark: SparkSession, statuses: JavaObject) -> list[str]:
    return _java_array_to_strings(
        spark, getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    )


def _java_array_to_strings(spark: SparkSession, array: JavaObject) -> list[str]:
    """Convert a Java array to a list of strings, transferring all elements in a single Py4J call."""
    joined = (
        getattr(spark._jvm, "scala.collection.immutable.ArraySeq")
        .unsafeWrapArray(array)
        .mkString("\0")
    )
    return joined.split("\0") if joined else []


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )
