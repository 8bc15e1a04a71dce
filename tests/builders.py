"""Builders for small test DataFrames. All hosts, jobs and messages in the tests are synthetic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from loadtally.sources.tables import SCHEMAS

_DEFAULT_EVENT = {
    "app_id": "app",
    "stage_id": 0,
    "attempt": 0,
    "speculative": False,
    "host": "w1",
    "launch_ms": 0,
    "finish_ms": 1,
    "reason": "Success",
    "has_exception": False,
    "has_cause": False,
    "received_ms": 0,
}


def table(spark: SparkSession, name: str, rows: list[tuple | dict]) -> DataFrame:
    """Build a DataFrame with the named table's schema. Omitted columns are null."""
    schema = StructType.fromDDL(SCHEMAS[name])
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        [tuple(row.get(column) for column in schema.names) for row in row_dicts], schema
    )


def task_events(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Build task events. By default, each row is a successful first attempt of a distinct task."""
    default_ids = (
        {"event_id": i, "task_id": i, "task_index": i} for i in range(len(rows))
    )
    return table(
        spark,
        "task_events",
        [_DEFAULT_EVENT | id_fields | row for id_fields, row in zip(default_ids, rows)],
    )


def make_exception_fields(message: str | None, **overrides: object) -> dict:
    """Return the event fields for a task attempt that failed with an exception."""
    return {
        "reason": "ExceptionFailure",
        "has_exception": True,
        "exception_message": message,
    } | overrides


def job_settings(
    spark: SparkSession, paths_by_job: dict[str, tuple[str, str]]
) -> DataFrame:
    """Build job settings from a mapping of job name to (read path, write path)."""
    settings = list(enumerate(("read.path", "write.path")))
    rows = [
        (job, line_no, setting, paths[line_no])
        for job, paths in paths_by_job.items()
        for line_no, setting in settings
    ]
    return table(spark, "job_settings", rows)
