"""Reporting tables that show counter families as columns, with rates, shares and distinct counts.

Like the counters themselves, these aggregate every delivered event, including duplicates.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    inline,
    lit,
    min_by,
    struct,
    try_divide,
    when,
)

from loadtally.functions.outcomes import (
    OUTCOME_COUNTS_SQL,
    VOLUME_SUMS_SQL,
    VOLUMES,
    error_message,
    failed,
    is_other_failure,
    outcome_counts,
    threw,
    volume_sums,
)
from loadtally.functions.tags import host_tag, message_tag
from loadtally.operators.attempts import VALID_EVENTS_SQL, filter_valid_task_events
from loadtally.sources.tables import read_table


def count_outcomes_by_host(events: DataFrame) -> DataFrame:
    """Count attempts by outcome and compute the failure rate per application and host tag."""
    failures = col("exceptions") + col("other_failures")
    attempts = col("successes") + failures
    return (
        filter_valid_task_events(events)
        .groupBy("app_id", host_tag().alias("host_tag"))
        .agg(*outcome_counts())
        .withColumns({"attempts": attempts, "failure_rate": failures / attempts})
    )


def sum_io_volume_by_host(events: DataFrame) -> DataFrame:
    """Sum the four I/O volumes per application and host tag, and add each host's share of bytes read."""
    io_events = filter_valid_task_events(events).filter(coalesce(*VOLUMES).isNotNull())
    by_host = io_events.groupBy("app_id", host_tag().alias("host_tag")).agg(
        *volume_sums()
    )
    # Each window partition holds one row per host tag, regardless of the application's attempt count.
    app_bytes = F.sum("bytes_read").over(Window.partitionBy("app_id"))
    return by_host.withColumn("read_share", try_divide("bytes_read", app_bytes))


def count_exceptions_by_message(events: DataFrame) -> DataFrame:
    """Count exceptions and affected hosts per application and message tag, with first and last finish times."""
    return (
        events.filter(threw())
        .groupBy("app_id", message_tag(error_message()).alias("message_tag"))
        .agg(
            count("*").alias("attempts"),
            count_distinct("host").alias("hosts"),
            F.min("finish_ms").alias("first_ms"),
            F.max("finish_ms").alias("last_ms"),
        )
    )


def count_other_failures_by_message(events: DataFrame) -> DataFrame:
    """Count killed or lost attempts and the affected tasks and executors per application and message tag."""
    return (
        events.filter(is_other_failure())
        .groupBy("app_id", message_tag("error_string").alias("message_tag"))
        .agg(
            count("*").alias("attempts"),
            count_distinct("stage_id", "task_index").alias("tasks"),
            count_distinct("executor_id").alias("executors"),
        )
    )


def find_tag_collisions(events: DataFrame) -> DataFrame:
    """Find tags shared by multiple hosts or messages, along with each tag's most frequent source text."""
    texts = array(
        struct(lit("host").alias("kind"), coalesce("host", lit("")).alias("text")),
        struct(
            when(failed(), "message").alias("kind"),
            coalesce(error_message(), lit("")).alias("text"),
        ),
    )
    tag = when(col("kind") == "host", host_tag("text")).otherwise(message_tag("text"))
    return (
        filter_valid_task_events(events)
        .select(inline(texts))
        .filter(col("kind").isNotNull())
        .groupBy("kind", "text")
        .count()
        .groupBy("kind", tag.alias("tag"))
        .agg(
            count("*").alias("texts"),
            F.sum("count").alias("attempts"),
            min_by("text", struct(-col("count"), "text")).alias("top_text"),
            F.max("count").alias("top_attempts"),
        )
        .filter(col("texts") > 1)
    )


def query_outcomes_by_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `count_outcomes_by_host` on ``task_events``."""
    return count_outcomes_by_host(read_table(spark, data_dir, "task_events"))


def query_io_volume_by_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `sum_io_volume_by_host` on ``task_events``."""
    return sum_io_volume_by_host(read_table(spark, data_dir, "task_events"))


def query_exceptions_by_message(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `count_exceptions_by_message` on ``task_events``."""
    return count_exceptions_by_message(read_table(spark, data_dir, "task_events"))


def query_other_failures_by_message(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `count_other_failures_by_message` on ``task_events``."""
    return count_other_failures_by_message(read_table(spark, data_dir, "task_events"))


def query_tag_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `find_tag_collisions` on ``task_events``."""
    return find_tag_collisions(read_table(spark, data_dir, "task_events"))


OUTCOMES_BY_HOST_SQL = f"""
SELECT app_id, host_tag, {OUTCOME_COUNTS_SQL}, count(*) AS attempts,
       avg((reason <> 'Success')::INT) AS failure_rate
FROM {VALID_EVENTS_SQL} GROUP BY ALL
"""

IO_VOLUME_BY_HOST_SQL = f"""
SELECT *, bytes_read / nullif(sum(bytes_read) OVER (PARTITION BY app_id), 0) AS read_share
FROM (SELECT app_id, host_tag, {VOLUME_SUMS_SQL} FROM {VALID_EVENTS_SQL} GROUP BY ALL)
WHERE coalesce(bytes_read, records_read, bytes_written, records_written) IS NOT NULL
"""

EXCEPTIONS_BY_MESSAGE_SQL = f"""
SELECT app_id, message_tag, count(*) AS attempts, count(DISTINCT host) AS hosts,
       min(finish_ms) AS first_ms, max(finish_ms) AS last_ms
FROM {VALID_EVENTS_SQL} WHERE outcome = 'ExceptionFailure' GROUP BY ALL
"""

OTHER_FAILURES_BY_MESSAGE_SQL = f"""
SELECT app_id, message_tag, count(*) AS attempts, count(DISTINCT (stage_id, task_index)) AS tasks,
       count(DISTINCT executor_id) AS executors
FROM {VALID_EVENTS_SQL} WHERE outcome = 'TaskFailedReason' GROUP BY ALL
"""

TAG_COLLISIONS_SQL = f"""
WITH texts AS (
    SELECT 'host' AS kind, host_tag AS tag, coalesce(host, '') AS text, count(*) AS n
    FROM {VALID_EVENTS_SQL} GROUP BY ALL
    UNION ALL
    SELECT 'message', message_tag, coalesce(message, ''), count(*)
    FROM {VALID_EVENTS_SQL} WHERE reason <> 'Success' GROUP BY ALL
)
SELECT kind, tag, count(*) AS texts, sum(n)::BIGINT AS attempts,
       first(text ORDER BY n DESC, text) AS top_text, max(n) AS top_attempts
FROM texts GROUP BY ALL HAVING count(*) > 1
"""
