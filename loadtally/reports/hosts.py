"""Host-level reports, aggregated across all applications."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    percentile_approx,
    regexp_extract,
    try_divide,
    when,
)

from loadtally.functions.outcomes import UNKNOWN, duration_ms, failed, succeeded
from loadtally.functions.tags import host_tag
from loadtally.operators.attempts import (
    ATTEMPTS_SQL,
    VALID_EVENTS_SQL,
    attempts,
    deduplicate_events,
    is_attempt,
)
from loadtally.operators.intervals import compute_concurrency
from loadtally.sources.tables import read_table

# Matches the start of Spark's FetchFailed message, skipping the executor ID and capturing the source host.
_FETCH_SOURCE_PATTERN = r"^FetchFailed\(BlockManagerId\([^,]*, ([^,]*),"

# Approximate quantiles have a relative rank error of at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 1000
_QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}


def compute_host_health(events: DataFrame) -> DataFrame:
    """Compare each host's failure count with the count expected from its applications' failure rates.

    A healthy host that ran a broken job has a ``failure_ratio`` near 1. A faulty host's is well above 1.
    """
    host_attempts = attempts(
        events.filter(col("host").isNotNull()),
        "app_id",
        "host",
        failed().alias("failed"),
    )
    # The window runs after aggregation, so each partition has one row per host regardless of attempt count.
    app_window = Window.partitionBy("app_id")
    return (
        host_attempts.groupBy("app_id", "host")
        .agg(count("*").alias("attempts"), count_if("failed").alias("failures"))
        .withColumn(
            "app_rate",
            F.sum("failures").over(app_window) / F.sum("attempts").over(app_window),
        )
        .groupBy("host")
        .agg(
            F.sum("attempts").alias("attempts"),
            F.sum("failures").alias("failures"),
            count("*").alias("apps"),
            count_if(col("failures") > 0).alias("apps_failed"),
            F.sum(col("attempts") * col("app_rate")).alias("expected_failures"),
        )
        .withColumn("failure_ratio", try_divide("failures", "expected_failures"))
    )


def compute_host_peak_concurrency(events: DataFrame) -> DataFrame:
    """Return each host's peak number of concurrent attempts, when it was first reached, and total busy time."""
    interval_cols = col("launch_ms").alias("from_ms"), col("finish_ms").alias("to_ms")
    intervals = events.filter(is_attempt() & col("host").isNotNull()).select(
        "event_id", "host", *interval_cols
    )
    return compute_concurrency(intervals, ["host"], identity="event_id").select(
        "host",
        col("intervals").alias("attempts"),
        "peak",
        "peak_ms",
        (col("last_ms") - col("first_ms") - col("gap_ms")).alias("busy_ms"),
    )


def count_fetch_failures_by_source(events: DataFrame) -> DataFrame:
    """Count fetch failures by the host that failed to serve the data, not the host that requested it."""
    has_source = col("error_string").rlike(_FETCH_SOURCE_PATTERN)
    source_host = when(
        has_source, regexp_extract("error_string", _FETCH_SOURCE_PATTERN, 1)
    ).otherwise(UNKNOWN)
    fetch_failures = events.filter(col("reason") == "FetchFailed")
    return (
        deduplicate_events(
            fetch_failures,
            source_host.alias("source_host"),
            "host",
            "app_id",
            "finish_ms",
        )
        .groupBy("source_host")
        .agg(
            count("*").alias("failures"),
            count_distinct("host").alias("reporting_hosts"),
            count_distinct("app_id").alias("apps"),
            F.min("finish_ms").alias("first_ms"),
            F.max("finish_ms").alias("last_ms"),
        )
    )


def estimate_duration_quantiles(events: DataFrame) -> DataFrame:
    """Estimate the p50, p95 and p99 durations of successful attempts, using a mergeable sketch per host."""
    quantiles = percentile_approx(
        duration_ms(), list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        events.filter(succeeded())
        .groupBy(host_tag().alias("host_tag"))
        .agg(
            count("*").alias("attempts"),
            *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
        )
    )


def query_host_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `compute_host_health` on ``task_events``."""
    return compute_host_health(read_table(spark, data_dir, "task_events"))


def query_host_peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `compute_host_peak_concurrency` on ``task_events``."""
    return compute_host_peak_concurrency(read_table(spark, data_dir, "task_events"))


def query_fetch_failure_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `count_fetch_failures_by_source` on ``task_events``."""
    return count_fetch_failures_by_source(read_table(spark, data_dir, "task_events"))


def query_approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `estimate_duration_quantiles` on ``task_events``."""
    return estimate_duration_quantiles(read_table(spark, data_dir, "task_events"))


HOST_HEALTH_SQL = f"""
SELECT host, count(*) AS attempts, count(*) FILTER (failed) AS failures, count(DISTINCT app_id) AS apps,
       count(DISTINCT app_id) FILTER (failed) AS apps_failed, sum(app_rate) AS expected_failures,
       failures / nullif(expected_failures, 0) AS failure_ratio
FROM (
    SELECT *, reason <> 'Success' AS failed, avg(failed::INT) OVER (PARTITION BY app_id) AS app_rate
    FROM {ATTEMPTS_SQL} WHERE host IS NOT NULL)
GROUP BY host
"""

HOST_PEAK_CONCURRENCY_SQL = f"""
WITH instants AS (
    SELECT host, at_ms, sum(change) AS change, count(*) FILTER (change = 1) AS launches
    FROM (SELECT host, unnest([launch_ms, finish_ms]) AS at_ms, unnest([1, -1]) AS change
          FROM {ATTEMPTS_SQL} WHERE host IS NOT NULL AND duration_ms > 0)
    GROUP BY ALL
)
SELECT host, sum(launches)::BIGINT AS attempts, max(running)::BIGINT AS peak,
       first(at_ms ORDER BY running DESC, at_ms) AS peak_ms,
       (sum(next_ms - at_ms) FILTER (running > 0))::BIGINT AS busy_ms
FROM (SELECT *, sum(change) OVER timeline AS running, lead(at_ms) OVER timeline AS next_ms
      FROM instants WINDOW timeline AS (PARTITION BY host ORDER BY at_ms))
GROUP BY host
"""

FETCH_FAILURE_SOURCES_SQL = f"""
SELECT CASE WHEN starts_with(parts[1], 'FetchFailed(BlockManagerId(') AND starts_with(parts[2], ' ')
             AND len(parts) > 2 THEN substring(parts[2], 2) ELSE 'UNKNOWN' END AS source_host,
       count(*) AS failures, count(DISTINCT host) AS reporting_hosts, count(DISTINCT app_id) AS apps,
       min(finish_ms) AS first_ms, max(finish_ms) AS last_ms
FROM (SELECT *, string_split(error_string, ',') AS parts FROM {ATTEMPTS_SQL} WHERE reason = 'FetchFailed')
GROUP BY ALL
"""

SORTED_DURATIONS_SQL = f"""
SELECT host_tag, list_sort(list(duration_ms)) AS durations
FROM {VALID_EVENTS_SQL} WHERE reason = 'Success' GROUP BY host_tag
"""
