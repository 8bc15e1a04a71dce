"""List and read large numbers of small files on executors.

Spark's built-in readers collect every file's status on the driver. Here the listing is a DataFrame, and tasks
open the files through PyArrow. Paths are fully qualified in Hadoop's string format, such as ``file:/logs/a b``.
"""

import math
import re
import sys
from collections.abc import Callable, Iterable, Iterator
from functools import cache, partial
from itertools import batched

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, regexp_extract, zeroifnull

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Larger files justify the metadata overhead on the driver, and Spark's reader can split them.
SMALL_FILE_BYTES = 16 * 1024 * 1024

_TASK_BYTES = 128 * 1024 * 1024
_OPEN_COST_BYTES = 16 * 1024
_BLOCK_BYTES = 1024 * 1024
_ENTRIES_PER_BATCH = 10_000

_LISTING_SCHEMA = "path string, length bigint"
_EXTENSION_PATTERN = r"(\.[A-Za-z][A-Za-z0-9_]*)?$"
_CODECS = {"": None, ".gz": "gzip", ".zstd": "zstd"}

_FileSystemFactory = Callable[[str], tuple[fs.FileSystem, str]]


def is_accessible_from_executors(spark: SparkSession, folder: str) -> bool:
    """Check whether a task can access ``folder`` through PyArrow, which supports fewer file systems than Spark."""

    def probe(_: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            filesystem, fs_path = _resolve_path(folder, fs.FileSystem.from_uri)
            found = filesystem.get_file_info(fs_path).type == fs.FileType.Directory
        except (OSError, pa.ArrowException):
            found = False
        yield pa.record_batch({"found": [found]})

    return (
        spark.range(1, numPartitions=1)
        .mapInArrow(probe, "found boolean")
        .collect()[0]
        .found
    )


def list_files(folders: DataFrame) -> DataFrame:
    """List (``path``, ``length``) for all files under each ``path`` in ``folders``, except those Spark ignores.

    Each folder's top-level entries are repartitioned across tasks, which then list them recursively.
    """
    roots = folders.select("path", lit(None).cast("bigint").alias("length"))
    entries = roots.mapInArrow(
        partial(_expand_folders, recursive=False), _LISTING_SCHEMA
    )
    return entries.repartition(_tasks(folders), "path").mapInArrow(
        partial(_expand_folders, recursive=True), _LISTING_SCHEMA
    )


def is_small_text(path: str, length: str) -> Column:
    """Check whether these columns describe a small file with a codec that `read_lines` supports."""
    has_supported_codec = regexp_extract(path, _EXTENSION_PATTERN, 1).isin(*_CODECS)
    return (has_supported_codec & (col(length) <= SMALL_FILE_BYTES)).eqNullSafe(True)


def read_lines(files: DataFrame) -> DataFrame:
    """Read the listed ``files`` as (``path``, ``line``) rows, splitting on line feeds only."""
    total_cost_bytes = files.agg(
        zeroifnull(F.sum(col("length") + _OPEN_COST_BYTES))
    ).first()[0]
    num_partitions = max(
        math.ceil(total_cost_bytes / _TASK_BYTES),
        min(total_cost_bytes // _BLOCK_BYTES + 1, _tasks(files)),
    )
    lines = (
        files.select("path")
        .repartition(num_partitions, "path")
        .mapInArrow(_read, "path string, line binary")
    )
    return lines.withColumn("line", col("line").cast("string"))


def _tasks(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _resolve_path(
    path: str, fs_factory: _FileSystemFactory
) -> tuple[fs.FileSystem, str]:
    scheme, host, uri_path = re.fullmatch(
        r"([^:]+):(?://([^/]*))?(.*)", path, re.DOTALL
    ).groups("")
    filesystem, root = fs_factory(f"{'s3' if scheme == 's3a' else scheme}://{host}/")
    return filesystem, root.rstrip("/") + uri_path


def _expand_folders(
    batches: Iterable[pa.RecordBatch], recursive: bool
) -> Iterator[pa.RecordBatch]:
    """Replace each folder row, identified by a null ``length``, with the folder's entries."""
    fs_factory = cache(fs.FileSystem.from_uri)

    def iter_entries(path: str, length: int | None) -> Iterator[tuple[str, int | None]]:
        if length is not None:
            yield path, length
            return
        filesystem, fs_path = _resolve_path(path, fs_factory)
        for info in filesystem.get_file_info(
            fs.FileSelector(fs_path, allow_not_found=True)
        ):
            if info.type in (
                fs.FileType.File,
                fs.FileType.Directory,
            ) and not _is_hidden(info.base_name):
                entry = f"{path.rstrip('/')}/{info.base_name}", (
                    info.size if info.is_file else None
                )
                yield from iter_entries(*entry) if recursive else [entry]

    entries = (
        entry
        for batch in batches
        for row in batch.to_pylist()
        for entry in iter_entries(**row)
    )
    for entry_batch in batched(entries, _ENTRIES_PER_BATCH):
        paths, lengths = zip(*entry_batch)
        yield pa.record_batch(
            {"path": pa.array(paths), "length": pa.array(lengths, pa.int64())}
        )


def _is_hidden(name: str) -> bool:
    return (
        name.startswith(".")
        or (name.startswith("_") and "=" not in name)
        or name.endswith("._COPYING_")
    )


def _read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    fs_factory = cache(fs.FileSystem.from_uri)
    paths, lines, buffered_bytes = [], [], 0
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        for line_batch in _iter_line_batches(path, fs_factory):
            paths += [path] * len(line_batch)
            lines += line_batch
            buffered_bytes += len(path) * len(line_batch) + sum(map(len, line_batch))
            if buffered_bytes >= _BLOCK_BYTES:
                yield pa.record_batch({"path": paths, "line": lines})
                paths, lines, buffered_bytes = [], [], 0
    if lines:
        yield pa.record_batch({"path": paths, "line": lines})


def _iter_line_batches(
    path: str, fs_factory: _FileSystemFactory
) -> Iterator[tuple[bytes, ...]]:
    """Yield a file's lines in bounded batches, regardless of decompressed size. Strip any byte order mark."""
    filesystem, fs_path = _resolve_path(path, fs_factory)
    with filesystem.open_input_stream(
        fs_path, compression=_CODECS[re.search(_EXTENSION_PATTERN, path)[0]]
    ) as stream:
        block, partial_line = (
            stream.read(_BLOCK_BYTES).removeprefix(b"\xef\xbb\xbf"),
            b"",
        )
        while block:
            *lines, partial_line = (partial_line + block).split(b"\n")
            yield from batched(lines, _ENTRIES_PER_BATCH)
            block = stream.read(max(_BLOCK_BYTES, len(partial_line)))
    if partial_line:
        yield (partial_line,)
