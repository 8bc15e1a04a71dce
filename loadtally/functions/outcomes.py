"""Column expressions that classify and aggregate task attempt outcomes from task events."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, lit, when

# The three outcomes. The first two match Spark's task end reason names.
SUCCESS = "Success"
EXCEPTION = "ExceptionFailure"
OTHER_FAILURE = "TaskFailedReason"

# Placeholder for a missing message, host or job name.
UNKNOWN = "UNKNOWN"

VOLUMES = ("bytes_read", "records_read", "bytes_written", "records_written")

OUTCOME_SQL = "CASE WHEN reason IN ('Success', 'ExceptionFailure') THEN reason ELSE 'TaskFailedReason' END"
ERROR_MESSAGE_SQL = """
    CASE WHEN reason = 'Success' THEN NULL
         WHEN reason <> 'ExceptionFailure' THEN error_string
         WHEN NOT has_exception THEN 'UNKNOWN'
         WHEN has_cause THEN cause_message
         ELSE exception_message END"""
OUTCOME_COUNTS_SQL = """
    count(*) FILTER (reason = 'Success') AS successes,
    count(*) FILTER (reason = 'ExceptionFailure') AS exceptions,
    count(*) FILTER (reason NOT IN ('Success', 'ExceptionFailure')) AS other_failures"""
VOLUME_SUMS_SQL = ", ".join(f"sum({metric})::BIGINT AS {metric}" for metric in VOLUMES)


def succeeded() -> Column:
    """Return whether the attempt succeeded; null if ``reason`` is null."""
    return col("reason") == SUCCESS


def failed() -> Column:
    """Return whether the attempt ended with any outcome other than success; null if ``reason`` is null."""
    return col("reason") != SUCCESS


def threw() -> Column:
    """Return whether the task code raised an exception; null if ``reason`` is null."""
    return col("reason") == EXCEPTION


def is_other_failure() -> Column:
    """Return whether the attempt was killed, lost or denied; null if ``reason`` is null."""
    return ~col("reason").isin(SUCCESS, EXCEPTION)


def outcome() -> Column:
    """Return the end reason, mapping all non-exception failures to `OTHER_FAILURE`."""
    return when(is_other_failure(), OTHER_FAILURE).otherwise(col("reason"))


def error_message() -> Column:
    """Return the most specific error message for a failure; null for a success.

    An exception with a cause is usually a wrapper, so the cause's message takes precedence, even
    when it is null.
    """
    exception_message = when(col("has_cause"), col("cause_message")).otherwise(
        col("exception_message")
    )
    return (
        when(threw() & col("has_exception"), exception_message)
        .when(threw(), UNKNOWN)
        .when(failed(), col("error_string"))
    )


def duration_ms() -> Column:
    """Return the attempt's duration, clamped to 0 because clock drift can put a finish before its launch."""
    return greatest(col("finish_ms") - col("launch_ms"), lit(0))


def outcome_counts() -> list[Column]:
    """Return aggregate expressions that count attempts by outcome."""
    return [
        count_if(succeeded()).alias("successes"),
        count_if(threw()).alias("exceptions"),
        count_if(is_other_failure()).alias("other_failures"),
    ]


def volume_sums() -> list[Column]:
    """Return aggregate expressions that sum each I/O metric; null if no attempt in the group reported it."""
    return [F.sum(metric).alias(metric) for metric in VOLUMES]
