"""Schemas and I/O helpers for the input tables, each stored as ``<data_dir>/<name>.parquet``.

A *job* (``app_name``) is a configured load, and an *application* (``app_id``) is one run of it.
Columns ending in ``_ms`` are in milliseconds; timestamps are epoch milliseconds.
"""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    # One row per task-end event. Task key: (app_id, stage_id, task_index). Deduplication key: event_id.
    "task_events": """
        event_id bigint, app_id string, task_id bigint, stage_id bigint, task_index int, attempt int,
        speculative boolean, executor_id string, host string, launch_ms bigint, finish_ms bigint,
        reason string, has_exception boolean, exception_message string, has_cause boolean,
        cause_message string, error_string string, bytes_read bigint, records_read bigint,
        bytes_written bigint, records_written bigint, received_ms bigint""",
    # One row per application.
    "app_runs": "app_id string, app_name string, driver_host string, start_ms bigint, end_ms bigint",
    # Start, success and error events for each load. Deduplication key: (app_id, seq).
    "audit_events": """
        app_id string, seq int, event string, event_ms bigint, records bigint, elapsed_ms bigint,
        error string""",
    # One row per line of a job's settings file. A later line overrides an earlier one.
    "job_settings": "app_name string, line_no int, setting string, value string",
    # One row per line of a Spark event log. Lines read directly from files have no line number.
    "event_log_lines": "log_path string, line_no bigint, line string",
    # Same as event_log_lines, for applications that use dynamic allocation.
    "executor_log_lines": "log_path string, line_no bigint, line string",
    # Counter increments and gauge updates. Deduplication key: (app_id, seq).
    "metric_updates": "app_id string, seq bigint, kind string, key string, value bigint, sent_ms bigint",
    # Raw text and JSON staged for ingestion.
    "name_lines": "line_id bigint, value string",
    "feed_lines": "line_id bigint, file_name string, line string",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name``, which may be a single file or a folder."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, or infer the schema if none is declared."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read each table in ``names`` with `read_table`."""
    return [read_table(spark, data_dir, name) for name in names]


def write_table(rows: DataFrame, path: str, **options: str) -> DataFrame:
    """Write ``rows`` to a new Parquet table and return a DataFrame that reads it back."""
    rows.write.options(**options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
