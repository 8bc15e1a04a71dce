"""Task- and stage-level reports: retries, stragglers and input skew."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    min_by,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from loadtally.functions.outcomes import duration_ms, succeeded
from loadtally.operators.attempts import (
    ATTEMPTS_SQL,
    TASK_RECENCY_RANK_SQL,
    STAGE_KEYS,
    TASK_KEYS,
    committed,
    is_attempt,
)
from loadtally.operators.median import with_median
from loadtally.operators.sequence import BLOCK, assign_positions
from loadtally.operators.skew import transform_by_key
from loadtally.sources.tables import read_table


def summarize_task_retries(events: DataFrame) -> DataFrame:
    """Summarize the attempt history and final outcome of each task that ran more than once.

    For a task with a very large number of attempts, ``history`` is built block by block, so only
    the partial strings are collected into a single group.
    """
    order_cols = ["launch_ms", "event_id"]
    history = _concat_ordered("reason", order_cols).alias("history")
    summary_aggs = [
        count("*").alias("attempts"),
        F.min("launch_ms").alias("first_ms"),
        F.min(when(succeeded(), struct("finish_ms", "event_id", "speculative"))).alias(
            "winner"
        ),
    ]

    def aggregate_directly(attempts: DataFrame) -> DataFrame:
        repeated = attempts.withColumn(
            "rows", count("*").over(Window.partitionBy(*TASK_KEYS))
        ).filter("rows > 1")
        host_count = size(collect_set("host")).cast("bigint").alias("hosts")
        return (
            repeated.distinct()
            .groupBy(*TASK_KEYS)
            .agg(*summary_aggs, host_count, history)
        )

    def aggregate_in_blocks(attempts: DataFrame) -> DataFrame:
        ordered = assign_positions(attempts.distinct(), TASK_KEYS, order_cols)
        block_histories = ordered.groupBy(*TASK_KEYS, BLOCK).agg(history)
        histories = block_histories.groupBy(*TASK_KEYS).agg(
            _concat_ordered("history", [BLOCK]).alias("history")
        )
        return (
            ordered.groupBy(*TASK_KEYS)
            .agg(*summary_aggs, count_distinct("host").alias("hosts"))
            .join(histories, list(TASK_KEYS))
        )

    task_attempts = events.filter(is_attempt()).select(
        *TASK_KEYS, *order_cols, "finish_ms", "reason", "host", "speculative"
    )
    result = (
        when(col("winner").isNull(), "never_succeeded")
        .when(col("winner.speculative"), "won_by_speculation")
        .otherwise("succeeded")
    )
    return (
        transform_by_key(
            task_attempts, TASK_KEYS, aggregate_directly, aggregate_in_blocks
        )
        .filter(col("attempts") > 1)
        .withColumns(
            {
                "result": result,
                "ms_to_success": col("winner.finish_ms") - col("first_ms"),
            }
        )
        .select(
            *STAGE_KEYS,
            "task_index",
            "attempts",
            "hosts",
            "history",
            "result",
            "ms_to_success",
        )
    )


def _concat_ordered(text_col: str, order_cols: list[str]) -> Column:
    """Return an aggregate that concatenates ``text_col`` with ``>`` separators, sorted by ``order_cols``."""
    return array_join(
        sort_array(collect_list(struct(*order_cols, text_col)))[text_col], ">"
    )


def find_straggler_tasks(events: DataFrame, factor: float = 3) -> DataFrame:
    """Return successful attempts that took more than ``factor`` times their stage's exact median duration."""
    durations = events.filter(succeeded()).select(
        "event_id", *STAGE_KEYS, "host", duration_ms().alias("duration_ms")
    )
    median = col("median_ms")
    return (
        with_median(
            durations,
            STAGE_KEYS,
            "duration_ms",
            "median_ms",
            lambda df: df.dropDuplicates([*STAGE_KEYS, "event_id"]),
        )
        .filter((median > 0) & (col("duration_ms") > factor * median))
        .select(
            *durations.columns, median, (col("duration_ms") / median).alias("slowdown")
        )
    )


def compute_stage_skew(events: DataFrame) -> DataFrame:
    """Compute the ratio of maximum to median task input size for each stage that read data."""
    measured_events = events.filter(succeeded() & col("bytes_read").isNotNull())
    return (
        with_median(
            measured_events,
            STAGE_KEYS,
            "bytes_read",
            "median",
            lambda df: committed(df, "bytes_read"),
        )
        .groupBy(*STAGE_KEYS)
        .agg(
            count("*").alias("tasks"),
            F.sum("bytes_read").alias("total_bytes"),
            F.max("bytes_read").alias("max_bytes"),
            F.max("median").alias("median_bytes"),
            min_by("task_index", struct(-col("bytes_read"), "task_index")).alias(
                "largest_task"
            ),
        )
        .filter(col("total_bytes") > 0)
        .withColumn("skew", try_divide("max_bytes", "median_bytes"))
    )


def query_task_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `summarize_task_retries` on ``task_events``."""
    return summarize_task_retries(read_table(spark, data_dir, "task_events"))


def query_straggler_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `find_straggler_tasks` on ``task_events``."""
    return find_straggler_tasks(read_table(spark, data_dir, "task_events"))


def query_stage_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `compute_stage_skew` on ``task_events``."""
    return compute_stage_skew(read_table(spark, data_dir, "task_events"))


TASK_RETRIES_SQL = f"""
SELECT app_id, stage_id, task_index, count(*) AS attempts, count(DISTINCT host) AS hosts,
       string_agg(reason, '>' ORDER BY launch_ms, event_id) AS history,
       CASE first(speculative ORDER BY finish_ms, event_id) FILTER (reason = 'Success')
            WHEN true THEN 'won_by_speculation' WHEN false THEN 'succeeded'
            ELSE 'never_succeeded' END AS result,
       min(finish_ms) FILTER (reason = 'Success') - min(launch_ms) AS ms_to_success
FROM {ATTEMPTS_SQL} GROUP BY ALL HAVING count(*) > 1
"""

STRAGGLERS_SQL = f"""
SELECT event_id, app_id, stage_id, host, duration_ms,
       median(duration_ms) OVER (PARTITION BY app_id, stage_id) AS median_ms, duration_ms / median_ms AS slowdown
FROM {ATTEMPTS_SQL} WHERE reason = 'Success'
QUALIFY median_ms > 0 AND duration_ms > 3 * median_ms
"""

STAGE_SKEW_SQL = f"""
SELECT app_id, stage_id, count(*) AS tasks, sum(bytes_read)::BIGINT AS total_bytes, max(bytes_read) AS max_bytes,
       median(bytes_read) AS median_bytes, first(task_index ORDER BY bytes_read DESC, task_index) AS largest_task,
       max_bytes / nullif(median_bytes, 0) AS skew
FROM (SELECT * FROM task_events WHERE reason = 'Success' AND bytes_read IS NOT NULL
      QUALIFY {TASK_RECENCY_RANK_SQL})
GROUP BY app_id, stage_id HAVING total_bytes > 0
"""
