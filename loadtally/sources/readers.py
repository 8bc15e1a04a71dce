"""Source readers for loads. A reader is any callable that takes a SparkSession and returns a DataFrame."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loadtally.sources import formats

Reader = Callable[[SparkSession], DataFrame]


@dataclass(frozen=True)
class PathSource:
    """Read the files at ``path``. If ``schema`` is omitted, Spark infers it from the files."""

    path: str
    format: str = "parquet"
    schema: StructType | str | None = None
    options: Mapping[str, str] = field(default_factory=dict)

    def __call__(self, spark: SparkSession) -> DataFrame:
        reader = spark.read.options(
            **{**formats.get_read_options(self.format), **self.options}
        )
        return reader.load(
            self.path, format=formats.get_provider(self.format), schema=self.schema
        )


@dataclass(frozen=True)
class TextSource:
    """Read the lines of UTF-8 text files, unchanged, into a single nullable string column."""

    path: str
    column: str = "name"

    def __call__(self, spark: SparkSession) -> DataFrame:
        return strings_to_rows(spark.read.text(self.path), self.column)


@dataclass(frozen=True)
class LiteralSource:
    """Read an in-memory sequence of tuples, or of scalar values for a single-column schema."""

    values: Sequence
    schema: StructType | str = "name string"

    def __call__(self, spark: SparkSession) -> DataFrame:
        rows = [
            value if isinstance(value, tuple) else (value,) for value in self.values
        ]
        return create_dataframe(spark, rows, self.schema)


def create_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from tuples. Naive datetimes in ``timestamp`` columns are treated as UTC.

    The rows are transferred through Arrow, so reading them does not start Python workers.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = pa.array(rows, pa.struct(to_arrow_schema(schema)))
    return spark.createDataFrame(pa.Table.from_struct_array(records), schema)


@dataclass(frozen=True)
class RebalancedReader:
    """Rebalance a reader's output by ``partition_by`` into partitions of Spark's advisory size.

    Without this shuffle, each task writes a file to every output partition it has rows for. With it,
    small partitions are coalesced into one task and large ones are split across several.
    """

    read: Reader
    partition_by: Sequence[str] = ()

    def __call__(self, spark: SparkSession) -> DataFrame:
        return self.read(spark).hint("rebalance", *self.partition_by)


def strings_to_rows(df: DataFrame, column: str = "name") -> DataFrame:
    """Select the raw string column ``value`` and rename it to ``column``."""
    return df.select(df["value"].alias(column))
