"""Reports on load failure causes and retry effectiveness."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    greatest,
    max_by,
    min_by,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from loadtally.functions.outcomes import error_message, failed, succeeded, threw
from loadtally.functions.tags import message_tag
from loadtally.ingest.audit import ERROR, SUCCESS
from loadtally.operators.attempts import (
    ATTEMPTS_SQL,
    TASK_KEYS,
    attempts,
    committed,
    is_attempt,
)
from loadtally.operators.sequence import with_previous_value
from loadtally.sources.tables import read_table, read_tables
from loadtally.sources.workspace import checkpoint


def diagnose_failed_loads(audit: DataFrame, events: DataFrame) -> DataFrame:
    """Return each failed load's last error, plus the message tag and the host with the most task failures.

    ``phase`` is ``after_write`` if the write had succeeded, else ``in_tasks`` if any attempt failed, and
    otherwise ``outside_tasks`` (a hook, the reader or the commit). Failures concentrated on one host
    suggest a machine problem; failures sharing one message suggest a problem with the job or its data.
    """
    is_error = col("event") == ERROR
    loads = audit.groupBy("app_id").agg(
        max_by("error", when(is_error, col("seq"))).alias("error"),
        bool_or(is_error).alias("erred"),
        bool_or(col("event") == SUCCESS).alias("wrote"),
    )

    def build_most_frequent_aggs(column: str, count_alias: str) -> list[Column]:
        failure_count = when(col(column).isNotNull(), col("count"))
        sort_key = when(failure_count.isNotNull(), struct(-failure_count, column))
        return [
            min_by(column, sort_key).alias(column),
            F.max(failure_count).alias(count_alias),
        ]

    failure_stats = (
        attempts(
            events.filter(failed()),
            "app_id",
            "host",
            message_tag(error_message()).alias("message_tag"),
        )
        .groupingSets(
            [["app_id", "message_tag"], ["app_id", "host"]],
            "app_id",
            "message_tag",
            "host",
        )
        .count()
        .groupBy("app_id")
        .agg(
            F.sum(when(col("message_tag").isNotNull(), col("count"))).alias("failures"),
            *build_most_frequent_aggs("message_tag", "message_failures"),
            *build_most_frequent_aggs("host", "host_failures"),
        )
    )
    phase = (
        when(col("wrote"), "after_write")
        .when(col("failures") > 0, "in_tasks")
        .otherwise("outside_tasks")
    )
    return (
        loads.filter("erred")
        .join(failure_stats, "app_id", "left")
        .select("app_id", phase.alias("phase"), "error", *failure_stats.columns[1:])
        .fillna(0)
    )


def summarize_audited_runs(audit: DataFrame, events: DataFrame) -> DataFrame:
    """Summarize each run in an `AuditTrail`: its last event as ``status``, a ``tasks_threw`` flag and any error ``trace``.

    Successful runs also include the record count they reported and the count their tasks committed.
    """
    latest_values = [
        max_by(column, "seq").alias(column) for column in ("event", "records", "trace")
    ]
    committed_counts = (
        committed(events, "records_written")
        .groupBy("app_id")
        .agg(F.sum("records_written").alias("written"))
    )
    exception_flags = events.groupBy("app_id").agg(bool_or(threw()).alias("threw"))
    is_success = col("event") == SUCCESS
    return (
        audit.groupBy("app_id")
        .agg(*latest_values)
        .join(committed_counts, "app_id", "left")
        .join(exception_flags, "app_id", "left")
        .select(
            "app_id",
            col("event").alias("status"),
            when(is_success, col("records")).alias("records_reported"),
            when(is_success, zeroifnull("written")).alias("records_committed"),
            col("threw").eqNullSafe(True).alias("tasks_threw"),
            "trace",
        )
    )


def compute_retry_effectiveness(events: DataFrame) -> DataFrame:
    """Count failures, retries and successful retries per message tag.

    A retry is the task's first attempt launched once the failed attempt ended. A failure counts as ``superseded``
    instead of retried if the latest success launched before its end overlapped it, as in speculative execution.

    A low ``rescue_rate`` indicates a persistent error that retries do not fix. The counts for retries on
    the same host show whether excluding hosts after a failure would help.
    """
    events_of_tasks_with_failures = events.join(
        events.filter(failed() & is_attempt()).select(*TASK_KEYS).distinct(),
        list(TASK_KEYS),
        "left_semi",
    )
    tag = when(failed(), message_tag(error_message())).alias("message_tag")
    end_ms = greatest("launch_ms", "finish_ms").alias("end_ms")
    task_attempts = attempts(
        events_of_tasks_with_failures,
        *TASK_KEYS,
        "launch_ms",
        end_ms,
        "host",
        succeeded().alias("ok"),
        tag,
    )

    # Build a per-task timeline of all launches and the ends of failed attempts. Within a millisecond, ends sort
    # before launches, except that a zero-duration attempt ends right after its own launch.
    timeline = task_attempts.selectExpr(
        "*", "stack(2, false, launch_ms, true, end_ms) AS (ends, at_ms)"
    )
    timeline = timeline.filter("NOT (ends AND ok)")
    is_end, is_success = col("ends"), col("ok")
    sort_keys = [
        col("at_ms"),
        col("at_ms") == col("launch_ms"),
        col("event_id"),
        is_end,
    ]
    timeline = with_previous_value(
        checkpoint(timeline),
        TASK_KEYS,
        sort_keys,
        "success_end_ms",
        when(is_success, col("end_ms")),
    )
    timeline = with_previous_value(
        timeline,
        TASK_KEYS,
        [key.desc() for key in sort_keys],
        "next",
        when(~is_end, struct("ok", "host")),
    )

    is_superseded = (col("success_end_ms") > col("launch_ms")).eqNullSafe(True)
    retry_succeeded = col("next.ok")
    is_same_host = col("next.host") == col("host")
    return (
        timeline.filter(is_end)
        .withColumn("next", when(~is_superseded, col("next")))
        .groupBy("message_tag")
        .agg(
            count("*").alias("failures"),
            count_if(is_superseded).alias("superseded"),
            count("next").alias("retried"),
            count_if(retry_succeeded).alias("rescued"),
            count_if(is_same_host).alias("retried_on_same_host"),
            count_if(is_same_host & retry_succeeded).alias("rescued_on_same_host"),
        )
        .withColumn("rescue_rate", try_divide("rescued", "retried"))
    )


def query_failed_load_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `diagnose_failed_loads` on ``audit_events`` and ``task_events``."""
    return diagnose_failed_loads(
        *read_tables(spark, data_dir, "audit_events", "task_events")
    )


def query_retry_effectiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `compute_retry_effectiveness` on ``task_events``."""
    return compute_retry_effectiveness(read_table(spark, data_dir, "task_events"))


FAILED_LOAD_CAUSES_SQL = f"""
WITH failed AS (SELECT * FROM {ATTEMPTS_SQL} WHERE reason <> 'Success'),
errors AS (SELECT DISTINCT ON (app_id) app_id, error FROM audit_events WHERE event = 'error' ORDER BY seq DESC),
messages AS (
    SELECT DISTINCT ON (app_id) *, sum(n) OVER (PARTITION BY app_id) AS total
    FROM (SELECT app_id, message_tag, count(*) AS n FROM failed GROUP BY ALL) ORDER BY n DESC, message_tag
), hosts AS (
    SELECT DISTINCT ON (app_id) *
    FROM (SELECT app_id, host, count(*) AS n FROM failed WHERE host IS NOT NULL GROUP BY ALL) ORDER BY n DESC, host
)
SELECT app_id,
       CASE WHEN app_id IN (SELECT app_id FROM audit_events WHERE event = 'success') THEN 'after_write'
            WHEN total > 0 THEN 'in_tasks' ELSE 'outside_tasks' END AS phase,
       error, coalesce(total, 0)::BIGINT AS failures, message_tag, coalesce(messages.n, 0) AS message_failures,
       host, coalesce(hosts.n, 0) AS host_failures
FROM errors LEFT JOIN messages USING (app_id) LEFT JOIN hosts USING (app_id)
"""

RETRY_EFFECTIVENESS_SQL = f"""
WITH tries AS MATERIALIZED (SELECT *, launch_ms + duration_ms AS end_ms, reason = 'Success' AS ok FROM {ATTEMPTS_SQL}),
pairs AS (
    SELECT f.event_id, f.message_tag, o.ok, o.host = f.host AS same_host, (o.launch_ms, o.event_id) AS turn,
           o.end_ms > f.launch_ms AS overlapping, o.launch_ms >= f.end_ms AND turn > (f.launch_ms, f.event_id) AS later
    FROM tries f JOIN tries o USING (app_id, stage_id, task_index) WHERE NOT f.ok
), failures AS (
    SELECT message_tag, coalesce(arg_max(overlapping, turn) FILTER (ok AND NOT later), false) AS beaten,
           if(beaten, NULL, arg_min([ok, same_host], turn) FILTER (later)) AS retry
    FROM pairs GROUP BY event_id, message_tag
)
SELECT message_tag, count(*) AS failures, count(*) FILTER (beaten) AS superseded, count(retry) AS retried,
       count(*) FILTER (retry[1]) AS rescued, count(*) FILTER (retry[2]) AS retried_on_same_host,
       count(*) FILTER (retry[1] AND retry[2]) AS rescued_on_same_host, rescued / nullif(retried, 0) AS rescue_rate
FROM failures GROUP BY message_tag
"""
