"""File format conversions that preserve all types and values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import map_entries, sort_array

from loadtally.ingest.load import Load, LoadReport
from loadtally.sources.readers import PathSource
from loadtally.sources.tables import table_path
from loadtally.sources.workspace import make_unique_path
from loadtally.sources.writers import PathSink


class CountMismatchError(RuntimeError):
    """Raised when a load's record count differs from the upstream count."""


def run_chained_loads(
    spark: SparkSession, source: PathSource, sinks: Sequence[PathSink]
) -> tuple[DataFrame, list[LoadReport]]:
    """Load ``source`` through each sink in turn, feeding each output into the next. All sinks must be empty.

    Every step is read with the source schema, because inference would reorder and widen the columns of a
    text format. Returns the contents of the last sink and the report of every load.
    """
    schema = source(spark).schema
    source = PathSource(source.path, source.format, schema, source.options)
    reports = []
    for sink in sinks:
        reports.append(
            Load(source, sink, name=f"{source.format}-to-{sink.format}").run(spark)
        )
        if reports[-1].records != reports[0].records:
            raise CountMismatchError(
                f"{source.path} gave {reports[-1].records} of {reports[0].records} records"
            )
        source = sink.source(schema)
    return source(spark), reports


def _convert_feed(spark: SparkSession, data_dir: str, *file_formats: str) -> DataFrame:
    sinks = [
        PathSink(make_unique_path(spark, f"feed-{file_format}"), file_format)
        for file_format in file_formats
    ]
    converted_df, _ = run_chained_loads(
        spark, PathSource(table_path(data_dir, "feed_records")), sinks
    )
    # Maps are unordered and not comparable, so return their entries as a sorted array.
    return converted_df.withColumn("attrs", sort_array(map_entries("attrs")))


def query_ingest_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ``feed_records`` into Parquet and return the result."""
    return _convert_feed(spark, data_dir, "parquet")


def query_ingest_avro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert ``feed_records`` to Avro, then to Parquet, and return the result."""
    return _convert_feed(spark, data_dir, "avro", "parquet")


def query_ingest_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert ``feed_records`` to JSON Lines, then to Parquet, and return the result."""
    return _convert_feed(spark, data_dir, "json", "parquet")


FEED_UNCHANGED_SQL = (
    "SELECT * REPLACE (list_sort(map_entries(attrs)) AS attrs) FROM feed_records"
)
