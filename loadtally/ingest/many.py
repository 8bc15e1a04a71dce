"""Audited loads for multiple sources, any of which may be missing or unreadable."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from loadtally.ingest.audit import AuditTrail
from loadtally.ingest.load import LOGGING_HOOKS, Load, LoadReport, run_all
from loadtally.sources.readers import Reader, create_dataframe
from loadtally.sources.workspace import has_data
from loadtally.sources.writers import PathSink

SUMMARY_SCHEMA = "source_name string, status string, records_observed bigint, records_landed bigint, column_count int"


def load_tables(
    spark: SparkSession,
    sources: Mapping[str, Reader],
    output_dir: str,
    audit: AuditTrail,
) -> dict[str, LoadReport]:
    """Load each source into ``<output_dir>/<name>`` as a separate run. A failure does not stop the other loads."""
    loads = [
        Load(read, PathSink(f"{output_dir}/{name}"), LOGGING_HOOKS, audit, name=name)
        for name, read in sources.items()
    ]
    return dict(zip(sources, run_all(spark, loads)))


def summarize_loads(
    spark: SparkSession, reports: Mapping[str, LoadReport], output_dir: str
) -> DataFrame:
    """Return the status, observed record count and output row and column counts for each `load_tables` source."""
    summary_rows = []
    for name, report in reports.items():
        record_count, column_count = 0, None
        if has_data(spark, f"{output_dir}/{name}"):
            target_df = spark.read.parquet(f"{output_dir}/{name}")
            record_count = target_df.count()
            column_count = len(target_df.columns)
        summary_rows.append(
            (name, report.status, report.records, record_count, column_count)
        )
    return create_dataframe(spark, summary_rows, SUMMARY_SCHEMA)
