"""Per-application reports and usage rollups by job and day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    get,
    grouping_id,
    inline,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from loadtally.functions.outcomes import (
    OUTCOME_COUNTS_SQL,
    UNKNOWN,
    VOLUMES,
    duration_ms,
    failed,
    outcome_counts,
    succeeded,
    volume_sums,
)
from loadtally.functions.times import utc_day
from loadtally.operators.attempts import (
    ATTEMPTS_SQL,
    TASK_KEYS,
    VALID_EVENTS_SQL,
    attempts,
    is_attempt,
    filter_valid_task_events,
)
from loadtally.operators.intervals import find_gaps
from loadtally.operators.skew import transform_by_key
from loadtally.sources.tables import read_table, read_tables

# Sentinel for unbounded intervals: beyond any real timestamp, but safe to subtract without overflow.
_UNBOUNDED_MS = 2**61


def app_summary(runs: DataFrame, events: DataFrame) -> DataFrame:
    """Return elapsed time, outcome counts, data volumes and throughput for each application in either table."""
    count_columns = ("successes", "exceptions", "other_failures")
    task_metrics = (
        filter_valid_task_events(events)
        .groupBy("app_id", "host")
        .agg(*outcome_counts(), *volume_sums())
        .groupBy("app_id")
        .agg(
            count("host").alias("hosts"),
            *(F.sum(name).alias(name) for name in (*count_columns, *VOLUMES)),
        )
    )
    summary = runs.join(task_metrics, "app_id", "full").select(
        "app_id",
        "app_name",
        (col("end_ms") - col("start_ms")).alias("elapsed_ms"),
        *(zeroifnull(name).alias(name) for name in (*count_columns, "hosts", *VOLUMES)),
    )
    throughput = when(
        col("elapsed_ms") > 0, col("records_written") * 1000.0 / col("elapsed_ms")
    )
    return summary.withColumn("records_per_second", throughput)


def compute_app_idle_time(runs: DataFrame, events: DataFrame) -> DataFrame:
    """Return each finished run's total idle time (no task running) and its longest idle interval.

    All time before and after a run is treated as busy. The remaining gaps are exactly the run's
    idle intervals, so tasks do not need to be joined to their run and clipped to its bounds.
    """
    finished_runs = runs.filter(col("end_ms") > col("start_ms"))
    sentinel_intervals = array(
        struct(lit(-_UNBOUNDED_MS).alias("from_ms"), col("start_ms").alias("to_ms")),
        struct(col("end_ms").alias("from_ms"), lit(_UNBOUNDED_MS).alias("to_ms")),
    )
    task_intervals = filter_valid_task_events(events).select(
        "app_id", "launch_ms", "finish_ms"
    )
    gap_ms = col("to_ms") - col("from_ms")
    idle_stats = (
        find_gaps(
            finished_runs.select("app_id", inline(sentinel_intervals)).union(
                task_intervals
            ),
            ["app_id"],
        )
        .groupBy("app_id")
        .agg(F.sum(gap_ms).alias("idle"), F.max(gap_ms).alias("longest"))
    )
    elapsed_ms = col("end_ms") - col("start_ms")
    return finished_runs.join(idle_stats, "app_id", "left").select(
        "app_id",
        elapsed_ms.alias("elapsed_ms"),
        (elapsed_ms - zeroifnull("idle")).alias("busy_ms"),
        zeroifnull("idle").alias("idle_ms"),
        zeroifnull("longest").alias("longest_idle_ms"),
    )


def compute_wasted_work(events: DataFrame) -> DataFrame:
    """Return the count, duration and bytes of attempts whose output was discarded, per application.

    Only a task's last successful attempt counts as useful. The others failed or were superseded.
    """
    metrics = ("ms", "bytes_read", "bytes_written")
    attempt_events = events.filter(is_attempt()).select(
        *TASK_KEYS,
        "event_id",
        when(succeeded(), col("finish_ms")).alias("succeeded_ms"),
        duration_ms().alias("ms"),
        zeroifnull("bytes_read").alias("bytes_read"),
        zeroifnull("bytes_written").alias("bytes_written"),
    )

    def aggregate_by_task(df: DataFrame) -> DataFrame:
        successful_attempt = when(
            col("succeeded_ms").isNotNull(),
            struct("succeeded_ms", "event_id", *metrics),
        )
        metric_sums = (F.sum(metric).alias(metric) for metric in metrics)
        deduplicated = df.dropDuplicates([*TASK_KEYS, "event_id"])
        return deduplicated.groupBy(*TASK_KEYS).agg(
            count("*").alias("attempts"),
            F.max(successful_attempt).alias("useful"),
            *metric_sums,
        )

    app_totals = (
        transform_by_key(attempt_events, TASK_KEYS, aggregate_by_task)
        .groupBy("app_id")
        .agg(
            F.sum("attempts").alias("attempts"),
            F.sum("ms").alias("task_ms"),
            (F.sum("attempts") - count("useful")).alias("wasted_attempts"),
            *(
                F.sum(col(metric) - zeroifnull(f"useful.{metric}")).alias(
                    f"wasted_{metric}"
                )
                for metric in metrics
            ),
        )
    )
    return app_totals.withColumn("wasted_share", try_divide("wasted_ms", "task_ms"))


def compute_usage_rollup(runs: DataFrame, events: DataFrame) -> DataFrame:
    """Aggregate cluster usage by job and UTC day, by job, by day and overall.

    Attempts are pre-aggregated by application and day to reduce the input to the join and the cube.
    """
    metrics = ("failures", "task_ms", "bytes_read", "bytes_written")
    metric_sums = [zeroifnull(F.sum(metric)).alias(metric) for metric in metrics]
    derived_columns = [
        utc_day("finish_ms").alias("day"),
        failed().cast("int").alias("failures"),
        duration_ms().alias("task_ms"),
    ]
    levels = array(*map(lit, ("job_day", "job", "day", "all")))
    return (
        attempts(events, "app_id", *derived_columns, "bytes_read", "bytes_written")
        .groupBy("app_id", "day")
        .agg(count("*").alias("attempts"), *metric_sums)
        .join(runs.select("app_id", "app_name"), "app_id", "left")
        .fillna({"app_name": UNKNOWN})
        .cube("app_name", "day")
        .agg(
            get(levels, grouping_id().cast("int")).alias("level"),
            count_distinct("app_id").alias("apps"),
            F.sum("attempts").alias("attempts"),
            *metric_sums,
        )
        .select("level", "app_name", "day", "apps", "attempts", *metrics)
    )


def query_app_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `app_summary` on ``app_runs`` and ``task_events``."""
    return app_summary(*read_tables(spark, data_dir, "app_runs", "task_events"))


def query_app_idle_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `compute_app_idle_time` on ``app_runs`` and ``task_events``."""
    return compute_app_idle_time(
        *read_tables(spark, data_dir, "app_runs", "task_events")
    )


def query_wasted_work(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `compute_wasted_work` on ``task_events``."""
    return compute_wasted_work(read_table(spark, data_dir, "task_events"))


def query_usage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `compute_usage_rollup` on ``app_runs`` and ``task_events``."""
    return compute_usage_rollup(
        *read_tables(spark, data_dir, "app_runs", "task_events")
    )


APP_SUMMARY_SQL = f"""
SELECT *, if(elapsed_ms > 0, 1000 * records_written::DOUBLE / elapsed_ms, NULL) AS records_per_second
FROM (
    SELECT app_id, app_name, end_ms - start_ms AS elapsed_ms, {OUTCOME_COUNTS_SQL},
           count(DISTINCT host) AS hosts,
           {", ".join(f"coalesce(sum({volume}), 0)::BIGINT AS {volume}" for volume in VOLUMES)}
    FROM app_runs FULL JOIN {VALID_EVENTS_SQL} USING (app_id) GROUP BY ALL)
"""

APP_IDLE_TIME_SQL = f"""
WITH finished AS (SELECT * FROM app_runs WHERE end_ms > start_ms),
spans AS (
    SELECT app_id, greatest(launch_ms, start_ms) AS from_ms, least(finish_ms, end_ms) AS to_ms
    FROM finished JOIN {VALID_EVENTS_SQL} USING (app_id) WHERE to_ms > from_ms
    UNION ALL SELECT app_id, start_ms, start_ms FROM finished
    UNION ALL SELECT app_id, end_ms, end_ms FROM finished
), gaps AS (
    SELECT app_id, greatest(0, from_ms - max(to_ms) OVER (
        PARTITION BY app_id ORDER BY from_ms, to_ms ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS gap
    FROM spans
)
SELECT app_id, end_ms - start_ms AS elapsed_ms, (end_ms - start_ms - sum(gap))::BIGINT AS busy_ms,
       sum(gap)::BIGINT AS idle_ms, max(gap) AS longest_idle_ms
FROM finished JOIN gaps USING (app_id) GROUP BY app_id, start_ms, end_ms
"""

WASTED_WORK_SQL = f"""
SELECT app_id, count(*) AS attempts, sum(duration_ms)::BIGINT AS task_ms, sum(wasted)::BIGINT AS wasted_attempts,
       sum(wasted * duration_ms)::BIGINT AS wasted_ms,
       sum(wasted * coalesce(bytes_read, 0))::BIGINT AS wasted_bytes_read,
       sum(wasted * coalesce(bytes_written, 0))::BIGINT AS wasted_bytes_written,
       wasted_ms / nullif(task_ms, 0) AS wasted_share
FROM (
    SELECT *, (reason <> 'Success' OR row_number() OVER (
        PARTITION BY app_id, stage_id, task_index, reason ORDER BY finish_ms DESC, event_id DESC) > 1
    )::INT AS wasted
    FROM {ATTEMPTS_SQL})
GROUP BY app_id
"""

USAGE_ROLLUP_SQL = f"""
SELECT ['job_day', 'job', 'day', 'all'][grouping(app_name, day) + 1] AS level, app_name, day,
       count(DISTINCT app_id) AS apps, count(*) AS attempts, count(*) FILTER (reason <> 'Success') AS failures,
       sum(duration_ms)::BIGINT AS task_ms, coalesce(sum(bytes_read), 0)::BIGINT AS bytes_read,
       coalesce(sum(bytes_written), 0)::BIGINT AS bytes_written
FROM (
    SELECT tried.*, coalesce(app_name, 'UNKNOWN') AS app_name, epoch_ms(finish_ms)::DATE AS day
    FROM {ATTEMPTS_SQL} AS tried LEFT JOIN app_runs USING (app_id))
GROUP BY CUBE (app_name, day) HAVING count(*) > 0
"""
