"""Data quality metrics for task event collection: late-arriving and duplicate events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from loadtally.functions.times import DAY_MS, MINUTE_MS, utc_day
from loadtally.sources.tables import read_table

_LATENESS_THRESHOLDS_MS = {
    "over_a_minute": MINUTE_MS,
    "over_an_hour": 60 * MINUTE_MS,
    "over_a_day": DAY_MS,
}


def compute_event_lateness(events: DataFrame) -> DataFrame:
    """Count distinct, duplicate and late-arriving events by UTC finish date.

    ``copies`` is the number of duplicates inflating that day's counters. ``complete_on`` is the date
    its last event arrived, which indicates how long to wait before treating daily totals as final.
    """
    delay_ms = col("received_ms") - col("finish_ms")
    return (
        events.groupBy("event_id", "finish_ms", "received_ms")
        .count()
        .groupBy(utc_day("finish_ms").alias("day"))
        .agg(
            count("*").alias("events"),
            F.sum(col("count") - 1).alias("copies"),
            *(
                count_if(delay_ms > threshold_ms).alias(name)
                for name, threshold_ms in _LATENESS_THRESHOLDS_MS.items()
            ),
            F.max(delay_ms).alias("max_delay_ms"),
            utc_day(F.max("received_ms")).alias("complete_on"),
        )
    )


def query_event_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `compute_event_lateness` on ``task_events``."""
    return compute_event_lateness(read_table(spark, data_dir, "task_events"))


EVENT_LATENESS_SQL = """
SELECT epoch_ms(finish_ms)::DATE AS day, count(DISTINCT event_id) AS events,
       count(*) - count(DISTINCT event_id) AS copies,
       count(DISTINCT event_id) FILTER (delay > 60000) AS over_a_minute,
       count(DISTINCT event_id) FILTER (delay > 3600000) AS over_an_hour,
       count(DISTINCT event_id) FILTER (delay > 86400000) AS over_a_day,
       max(delay) AS max_delay_ms, epoch_ms(max(received_ms))::DATE AS complete_on
FROM (SELECT *, received_ms - finish_ms AS delay FROM task_events) GROUP BY ALL
"""
