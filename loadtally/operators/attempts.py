"""Base views of ``task_events`` for counters and reports.

Counters mirror what a live listener would have seen, so they include duplicate deliveries. Reports
on task execution deduplicate to one row per attempt.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, max_by, struct

from loadtally.functions.outcomes import ERROR_MESSAGE_SQL, OUTCOME_SQL, succeeded
from loadtally.functions.tags import HOST_TAG_SQL, MESSAGE_TAG_SQL

# Not an attempt: a second event for a task that had succeeded before its executor was lost.
RESUBMITTED = "Resubmitted"

STAGE_KEYS = ("app_id", "stage_id")
# Application ids share a common prefix, so sorting is faster with the task index first.
TASK_KEYS = ("task_index", *STAGE_KEYS)

VALID_EVENTS_SQL = f"""(
    SELECT *, {OUTCOME_SQL} AS outcome, {HOST_TAG_SQL} AS host_tag, {ERROR_MESSAGE_SQL} AS message,
           {MESSAGE_TAG_SQL} AS message_tag, greatest(finish_ms - launch_ms, 0) AS duration_ms
    FROM task_events WHERE reason IS NOT NULL)"""
DISTINCT_EVENTS_SQL = f"(SELECT DISTINCT * FROM {VALID_EVENTS_SQL})"
ATTEMPTS_SQL = f"(SELECT * FROM {DISTINCT_EVENTS_SQL} WHERE reason <> 'Resubmitted')"
TASK_RECENCY_RANK_SQL = "row_number() OVER (PARTITION BY app_id, stage_id, task_index ORDER BY finish_ms DESC, event_id DESC) = 1"


def filter_valid_task_events(events: DataFrame) -> DataFrame:
    """Return only events with a non-null task end ``reason``."""
    return events.filter(col("reason").isNotNull())


def is_attempt() -> Column:
    """Return whether the event represents a task attempt."""
    return col("reason") != RESUBMITTED


def deduplicate_events(events: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per event, with ``event_id`` and ``columns``.

    Duplicates are identical in every column, so only the selected columns need to be shuffled. Partial
    aggregation collapses large groups of duplicates before the shuffle.
    """
    return events.select("event_id", *columns).distinct()


def attempts(events: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per task attempt, with ``event_id`` and ``columns``."""
    return deduplicate_events(events.filter(is_attempt()), *columns)


def committed(events: DataFrame, column: str) -> DataFrame:
    """Return ``column`` from each task's latest successful attempt, whose output was committed."""
    latest_value = max_by(column, struct("finish_ms", "event_id"))
    return (
        events.filter(succeeded()).groupBy(*TASK_KEYS).agg(latest_value.alias(column))
    )
