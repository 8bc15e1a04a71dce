"""Time series and cardinality estimates for the metrics in a registry."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
)

from loadtally.functions.sketches import distinct_sketch
from loadtally.functions.tags import first_label
from loadtally.functions.times import MINUTE_MS, floor_to, utc_day
from loadtally.metrics.counters import COUNTER
from loadtally.sources.tables import read_table


def compute_counter_time_series(
    updates: DataFrame, step_ms: int = MINUTE_MS
) -> DataFrame:
    """Compute each counter's increment and running total for every ``step_ms`` interval in which it was updated.

    Updates are pre-aggregated before computing the running total, so at the default one-minute step each
    counter contributes at most 1,440 rows per day to its window partition.
    """
    series_keys = ["app_id", "key"]
    running_window = (
        Window.partitionBy(*series_keys)
        .orderBy("minute_ms")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        updates.filter(col("kind") == COUNTER)
        .select(
            *series_keys,
            "seq",
            "value",
            floor_to("sent_ms", step_ms).alias("minute_ms")
        )
        .distinct()
        .groupBy(*series_keys, "minute_ms")
        .agg(F.sum("value").alias("increment"))
        .withColumn("total", F.sum("increment").over(running_window))
    )


def estimate_key_cardinality(updates: DataFrame) -> DataFrame:
    """Estimate distinct keys and series per metric family, for each UTC day and overall (period ``all``).

    Use this to detect high-cardinality families with variable text in their keys before they overload the store.
    The overall estimates come from merging the daily HyperLogLog sketches, so the updates are scanned once.
    """
    family = first_label("key").alias("family")
    day = utc_day("sent_ms").alias("day")
    daily_sketches = updates.groupBy(family, day).agg(
        count("*").alias("updates"),
        distinct_sketch("key").alias("keys"),
        distinct_sketch("key", "app_id").alias("series"),
    )
    periods = explode(array(col("day").cast("string"), lit("all")))
    return (
        daily_sketches.withColumn("period", periods)
        .groupBy("family", "period")
        .agg(
            F.sum("updates").alias("updates"),
            hll_sketch_estimate(hll_union_agg("keys")).alias("distinct_keys"),
            hll_sketch_estimate(hll_union_agg("series")).alias("distinct_series"),
        )
    )


def query_counter_time_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `compute_counter_time_series` on ``metric_updates``."""
    return compute_counter_time_series(read_table(spark, data_dir, "metric_updates"))


def query_approx_key_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `estimate_key_cardinality` on ``metric_updates``."""
    return estimate_key_cardinality(read_table(spark, data_dir, "metric_updates"))


COUNTER_TIME_SERIES_SQL = """
SELECT *, (sum(increment) OVER (PARTITION BY app_id, key ORDER BY minute_ms))::BIGINT AS total
FROM (
    SELECT app_id, key, floor(sent_ms / 60000)::BIGINT * 60000 AS minute_ms, sum(value)::BIGINT AS increment
    FROM (SELECT DISTINCT * FROM metric_updates WHERE kind = 'counter') GROUP BY ALL)
"""

EXACT_KEY_CARDINALITY_SQL = """
SELECT split_part(key, '.', 1) AS family, period, count(*) AS updates, count(DISTINCT key) AS distinct_keys,
       count(DISTINCT (app_id, key)) AS distinct_series
FROM (SELECT *, unnest([strftime(epoch_ms(sent_ms), '%Y-%m-%d'), 'all']) AS period FROM metric_updates)
GROUP BY ALL
"""
