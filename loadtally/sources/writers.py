"""Writers for a load. A writer is any callable that runs an action on a DataFrame."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    assert_true,
    coalesce,
    concat,
    length,
    lit,
    substring,
    when,
)
from pyspark.sql.types import StringType, StructType

from loadtally.functions.columns import named
from loadtally.sources import formats
from loadtally.sources.readers import PathSource
from loadtally.sources.workspace import get_input_files, canonicalize_path

Writer = Callable[[DataFrame], object]

REPLACE_PARTITIONS = "replace_partitions"
SAVE_MODES = ("error", "ignore", "append", "overwrite", REPLACE_PARTITIONS)

# Some clusters use committer algorithm v2, which leaves the output of completed tasks behind when a write fails.
_COMMITTER_V1_OPTIONS = {"mapreduce.fileoutputcommitter.algorithm.version": "1"}


@dataclass(frozen=True)
class PathSink:
    """A sink that writes files to ``path``, partitioned by ``partition_by``.

    ``mode`` controls what happens if the path already exists: ``error`` fails the load, ``ignore``
    skips it, ``append`` adds to the existing data, ``overwrite`` replaces all of it, and
    ``replace_partitions`` overwrites only the partitions present in the input. If a task exhausts its
    retries, no rows are committed, but ``overwrite`` will already have deleted the existing data.

    The write fails if it would overwrite its own input files, or if a string cannot round-trip through the format.
    """

    path: str
    format: str = "parquet"
    mode: str = "error"
    partition_by: Sequence[str] = ()
    options: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if self.mode not in SAVE_MODES:
            raise ValueError(
                f"mode must be one of {', '.join(SAVE_MODES)}, not {self.mode!r}"
            )
        if self.mode == REPLACE_PARTITIONS and not self.partition_by:
            raise ValueError(
                f"{REPLACE_PARTITIONS} needs partition_by, or it would replace everything"
            )

    def __call__(self, rows: DataFrame) -> None:
        if self.mode == "overwrite":
            self._protect_inputs(rows)
        dynamic_overwrite = self.mode == REPLACE_PARTITIONS
        writer = (
            self._only_what_fits(rows)
            .write.format(formats.get_provider(self.format))
            .options(**_COMMITTER_V1_OPTIONS | self._all_options())
            .option(
                "partitionOverwriteMode", "dynamic" if dynamic_overwrite else "static"
            )
            .mode("overwrite" if dynamic_overwrite else self.mode)
        )
        writer.save(self.path, partitionBy=list(self.partition_by) or None)

    def source(self, schema: StructType | str | None = None) -> PathSource:
        """Return a source that reads this sink's output. Text formats require the ``schema`` that was written."""
        line_sep_options = {
            key: value for key, value in self._all_options().items() if key == "lineSep"
        }
        return PathSource(
            self.path, self.format, schema, {**line_sep_options, **self.options}
        )

    def _all_options(self) -> dict[str, str]:
        return {**formats.get_write_options(self.format), **self.options}

    def _protect_inputs(self, rows: DataFrame) -> None:
        spark = rows.sparkSession
        files = [file.rpartition("/") for file in get_input_files(rows)]
        target = canonicalize_path(spark, self.path)
        folders = {
            folder: canonicalize_path(spark, f"{folder}/")
            for folder in {folder for folder, _, _ in files}
        }
        if any(
            (folders[folder] / name).is_relative_to(target) for folder, _, name in files
        ):
            raise ValueError(
                f"overwriting {self.path} would delete the source before it is read"
            )

    def _only_what_fits(self, rows: DataFrame) -> DataFrame:
        for column in rows.schema:
            if (
                isinstance(column.dataType, StringType)
                and column.name not in self.partition_by
            ):
                is_lossy = formats.is_lossy_round_trip(
                    self.format, self._all_options(), named(column.name)
                )
                if is_lossy is not None:
                    error_message = (
                        f"{self.format} cannot hold a value of {column.name}"
                    )
                    rows = rows.filter(assert_true(~is_lossy, error_message).isNull())
        return rows


@dataclass(frozen=True)
class ConsoleSink:
    """A sink that prints a preview instead of writing the data, and returns the displayed rows.

    With ``order_by``, it shows the first rows in that order and does not cast or truncate the sort columns.
    Otherwise it shows arbitrary rows and stops reading early, so the load counts only the rows actually read.
    """

    order_by: Sequence[str] = ()
    rows: int = 20
    width: int = 20

    def __call__(self, df: DataFrame) -> DataFrame:
        limited_df = (df.orderBy(*self.order_by) if self.order_by else df).limit(
            self.rows
        )
        formatted_df = limited_df.select([self._cell(name) for name in df.columns])
        preview_df = df.sparkSession.createDataFrame(
            formatted_df.toArrow(), formatted_df.schema
        )
        preview_df.show(self.rows, truncate=False)
        return preview_df

    def _cell(self, name: str) -> Column:
        value = named(name)
        if name in self.order_by:
            return value
        text = coalesce(value.cast("string"), lit("NULL"))
        truncated = concat(substring(text, 1, self.width - 3), lit("..."))
        return when(length(text) > self.width, truncated).otherwise(text).alias(name)
