"""Row-level views of the task events that feed the counters. Use these to trace a metric key back to its events."""

from pyspark.sql import DataFrame, SparkSession

from loadtally.functions.outcomes import failed, threw
from loadtally.metrics.counters import tag_valid_task_events
from loadtally.operators.attempts import VALID_EVENTS_SQL, filter_valid_task_events
from loadtally.sources.tables import read_table


def _read_tagged_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return tag_valid_task_events(read_table(spark, data_dir, "task_events"))


def query_tagged_task_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid event with its outcome, error message, host tag and message tag."""
    columns = [
        "event_id",
        "app_id",
        "outcome",
        "host_tag",
        "error_message",
        "message_tag",
    ]
    return _read_tagged_events(spark, data_dir).select(columns)


def query_valid_task_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid task events unchanged."""
    return filter_valid_task_events(read_table(spark, data_dir, "task_events"))


def query_task_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's reason and derived outcome."""
    return _read_tagged_events(spark, data_dir).select("event_id", "reason", "outcome")


def query_host_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's host and derived host tag."""
    return _read_tagged_events(spark, data_dir).select("event_id", "host", "host_tag")


def query_message_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each failure's full error message and derived message tag."""
    return (
        _read_tagged_events(spark, data_dir)
        .filter(failed())
        .select("event_id", "error_message", "message_tag")
    )


def query_error_message(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each exception's message, its cause's message and the resolved error message."""
    exceptions = _read_tagged_events(spark, data_dir).filter(threw())
    return exceptions.select(
        "event_id", "exception_message", "cause_message", "error_message"
    )


TAGGED_EVENTS_SQL = f"""
SELECT event_id, app_id, outcome, host_tag, message AS error_message,
       if(outcome = 'Success', NULL, message_tag) AS message_tag
FROM {VALID_EVENTS_SQL}
"""
EVENTS_WITH_REASON_SQL = "SELECT * FROM task_events WHERE reason IS NOT NULL"
EVENT_OUTCOMES_SQL = f"SELECT event_id, reason, outcome FROM {VALID_EVENTS_SQL}"
EVENT_HOST_TAGS_SQL = f"SELECT event_id, host, host_tag FROM {VALID_EVENTS_SQL}"
EVENT_MESSAGE_TAGS_SQL = f"""
SELECT event_id, message AS error_message, message_tag FROM {VALID_EVENTS_SQL} WHERE reason <> 'Success'
"""
EXCEPTION_MESSAGES_SQL = f"""
SELECT event_id, exception_message, cause_message, message AS error_message
FROM {VALID_EVENTS_SQL} WHERE reason = 'ExceptionFailure'
"""
