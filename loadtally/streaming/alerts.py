"""Streaming monitors that generate alerts. Late data can raise, update or retract an alert."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    timestamp_millis,
    unix_millis,
    when,
)

from loadtally.functions.outcomes import failed, threw
from loadtally.functions.times import MINUTE_MS, floor_to
from loadtally.ingest.audit import ERROR, START, SUCCESS
from loadtally.operators.intervals import sessionize
from loadtally.sources.tables import read_table
from loadtally.sources.workspace import make_unique_path
from loadtally.streaming.jobs import RunningAggregate
from loadtally.streaming.replay import replay


@dataclass
class FailureAlerts(RunningAggregate):
    """Detect hosts with a failure rate above 50% and at least ``min_failures`` failures in a sliding window."""

    window: str = "10 minutes"
    slide: str = "5 minutes"
    min_failures: int = 3

    input_schema = "host string, reason string, finish_ms bigint"
    state_schema = (
        "host string, window_start_ms bigint, attempts bigint, failures bigint"
    )
    keys = ("host", "window_start_ms")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        # Failure counts never decrease, so a window below the threshold has no stored alert to retract.
        return (
            stream_df.dropna(subset=["host", "reason"])
            .groupBy(
                "host", F.window(timestamp_millis("finish_ms"), self.window, self.slide)
            )
            .agg(count("*").alias("attempts"), count_if(failed()).alias("failures"))
            .filter(col("failures") >= self.min_failures)
            .select(
                "host",
                unix_millis("window.start").alias("window_start_ms"),
                "attempts",
                "failures",
            )
        )

    def read(self) -> DataFrame:
        return super().read().filter(2 * col("failures") > col("attempts"))


@dataclass
class FailureBursts(RunningAggregate):
    """Detect bursts of at least ``min_failures`` failures per application, each within ``gap_ms`` of the previous.

    Spark's session windows would require a watermark, which drops late rows, and would shuffle all of an
    application's failures to one task. Instead, the stream aggregates by application and time bucket of
    ``gap_ms``, and the buckets are sessionized on read.
    """

    gap_ms: int = MINUTE_MS
    min_failures: int = 3

    input_schema = "app_id string, reason string, finish_ms bigint"
    state_schema = "app_id string, slot bigint, first_ms bigint, last_ms bigint, failures bigint, exceptions bigint"
    keys = ("app_id", "slot")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return (
            stream_df.filter(failed())
            .groupBy("app_id", floor_to("finish_ms", self.gap_ms).alias("slot"))
            .agg(
                F.min("finish_ms").alias("first_ms"),
                F.max("finish_ms").alias("last_ms"),
                count("*").alias("failures"),
                count_if(threw()).alias("exceptions"),
            )
        )

    def read(self) -> DataFrame:
        return (
            sessionize(
                super().read(), "app_id", self.gap_ms, "burst_ms", col("first_ms")
            )
            .groupBy("app_id", col("burst_ms").alias("first_ms"))
            .agg(
                F.max("last_ms").alias("last_ms"),
                F.sum("failures").alias("failures"),
                F.sum("exceptions").alias("exceptions"),
            )
            .filter(col("failures") >= self.min_failures)
        )


@dataclass
class OverdueLoads(RunningAggregate):
    """Detect loads with no success or error event within ``patience_ms`` of their start.

    The maximum event time in the stream is used as the current time, so replays are deterministic.
    """

    patience_ms: int = 10 * MINUTE_MS

    input_schema = "app_id string, event string, event_ms bigint"
    state_schema = "app_id string, started_ms bigint, ended_ms bigint, last_ms bigint"
    keys = ("app_id",)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.groupBy("app_id").agg(
            F.min(when(col("event") == START, col("event_ms"))).alias("started_ms"),
            F.min(when(col("event").isin(SUCCESS, ERROR), col("event_ms"))).alias(
                "ended_ms"
            ),
            F.max("event_ms").alias("last_ms"),
        )

    def read(self) -> DataFrame:
        runs_df = super().read()
        max_event_ms = runs_df.agg(F.max("last_ms")).scalar()
        return runs_df.select(
            "app_id",
            when(col("ended_ms").isNull(), "silent")
            .otherwise("ended_late")
            .alias("state"),
            "started_ms",
            "ended_ms",
            (coalesce("ended_ms", max_event_ms) - col("started_ms")).alias("waited_ms"),
        ).filter(col("waited_ms") > self.patience_ms)


def query_stream_failure_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay ``task_events`` through `FailureAlerts`."""
    job = FailureAlerts(spark, make_unique_path(spark, "failure-alerts"))
    return replay(job, read_table(spark, data_dir, "task_events"), "received_ms")


def query_stream_failure_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay ``task_events`` through `FailureBursts`."""
    job = FailureBursts(spark, make_unique_path(spark, "failure-bursts"))
    return replay(job, read_table(spark, data_dir, "task_events"), "received_ms")


def query_stream_overdue_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay ``audit_events`` through `OverdueLoads`."""
    job = OverdueLoads(spark, make_unique_path(spark, "overdue-loads"))
    return replay(job, read_table(spark, data_dir, "audit_events"), "event_ms")


FAILURE_ALERTS_SQL = """
SELECT host, window_start_ms, count(*) AS attempts, count(*) FILTER (reason <> 'Success') AS failures
FROM (SELECT *, (floor(finish_ms / 300000)::BIGINT - unnest([0, 1])) * 300000 AS window_start_ms
      FROM task_events WHERE reason IS NOT NULL AND host IS NOT NULL)
GROUP BY ALL HAVING failures >= 3 AND 2 * failures > attempts
"""

FAILURE_BURSTS_SQL = """
WITH gaps AS (
    SELECT *, finish_ms - lag(finish_ms) OVER (PARTITION BY app_id ORDER BY finish_ms) AS gap
    FROM task_events WHERE reason <> 'Success'
)
SELECT app_id, min(finish_ms) AS first_ms, max(finish_ms) AS last_ms, count(*) AS failures,
       count(*) FILTER (reason = 'ExceptionFailure') AS exceptions
FROM (SELECT *, count(*) FILTER (gap > 60000) OVER (PARTITION BY app_id ORDER BY finish_ms) AS burst FROM gaps)
GROUP BY app_id, burst HAVING count(*) >= 3
"""

OVERDUE_LOADS_SQL = """
SELECT app_id, if(ended_ms IS NULL, 'silent', 'ended_late') AS state, started_ms, ended_ms,
       coalesce(ended_ms, now_ms) - started_ms AS waited_ms
FROM (
    SELECT app_id, min(event_ms) FILTER (event = 'start') AS started_ms,
           min(event_ms) FILTER (event IN ('success', 'error')) AS ended_ms,
           max(max(event_ms)) OVER () AS now_ms
    FROM audit_events GROUP BY app_id)
WHERE waited_ms > 600000
"""
