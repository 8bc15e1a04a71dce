"""Queries for individual per-host counter families. Each reads only the rows and columns it needs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from loadtally.functions.outcomes import is_other_failure, succeeded, threw
from loadtally.functions.tags import host_tag
from loadtally.operators.attempts import VALID_EVENTS_SQL, filter_valid_task_events
from loadtally.sources.tables import read_table


def count_attempts_by_host(events: DataFrame, condition: Column) -> DataFrame:
    """Count events matching ``condition`` per application and host tag. Groups with no matches are omitted."""
    by_host = events.filter(condition).groupBy("app_id", host_tag().alias("host_tag"))
    return by_host.agg(count("*").alias("attempts"))


def sum_volume_by_host(events: DataFrame, volume_column: str) -> DataFrame:
    """Sum ``volume_column`` per application and host tag. Hosts that never reported it are omitted."""
    io_events = filter_valid_task_events(events).filter(col(volume_column).isNotNull())
    return io_events.groupBy("app_id", host_tag().alias("host_tag")).agg(
        F.sum(volume_column).alias(volume_column)
    )


def query_successes_by_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count successful attempts per application and host tag."""
    return count_attempts_by_host(
        read_table(spark, data_dir, "task_events"), succeeded()
    )


def query_exceptions_by_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count attempts that raised an exception per application and host tag."""
    return count_attempts_by_host(read_table(spark, data_dir, "task_events"), threw())


def query_other_failures_by_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count attempts that failed without raising an exception per application and host tag."""
    return count_attempts_by_host(
        read_table(spark, data_dir, "task_events"), is_other_failure()
    )


def query_bytes_read_by_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum input bytes across all attempts per application and host tag."""
    return sum_volume_by_host(read_table(spark, data_dir, "task_events"), "bytes_read")


def query_records_read_by_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum input records across all attempts per application and host tag."""
    return sum_volume_by_host(
        read_table(spark, data_dir, "task_events"), "records_read"
    )


def query_bytes_written_by_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum output bytes across all attempts per application and host tag."""
    return sum_volume_by_host(
        read_table(spark, data_dir, "task_events"), "bytes_written"
    )


def query_records_written_by_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum output records across all attempts per application and host tag."""
    return sum_volume_by_host(
        read_table(spark, data_dir, "task_events"), "records_written"
    )


_ATTEMPTS_SQL = f"""
SELECT app_id, host_tag, count(*) AS attempts FROM {VALID_EVENTS_SQL} WHERE outcome = '{{0}}' GROUP BY ALL
"""
_VOLUME_SQL = f"""
SELECT app_id, host_tag, sum({{0}})::BIGINT AS {{0}} FROM {VALID_EVENTS_SQL}
WHERE {{0}} IS NOT NULL GROUP BY ALL
"""
SUCCESSES_BY_HOST_SQL = _ATTEMPTS_SQL.format("Success")
EXCEPTIONS_BY_HOST_SQL = _ATTEMPTS_SQL.format("ExceptionFailure")
OTHER_FAILURES_BY_HOST_SQL = _ATTEMPTS_SQL.format("TaskFailedReason")
BYTES_READ_BY_HOST_SQL = _VOLUME_SQL.format("bytes_read")
RECORDS_READ_BY_HOST_SQL = _VOLUME_SQL.format("records_read")
BYTES_WRITTEN_BY_HOST_SQL = _VOLUME_SQL.format("bytes_written")
RECORDS_WRITTEN_BY_HOST_SQL = _VOLUME_SQL.format("records_written")
