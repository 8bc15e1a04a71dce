"""Downsample task events for long-term storage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, shiftrightunsigned, when, xxhash64

from loadtally.functions.outcomes import failed, succeeded
from loadtally.sources.tables import read_table, write_table
from loadtally.sources.workspace import make_unique_path


def sample_task_events(
    events: DataFrame, downsample_factor: int = 20, seed: int = 0
) -> DataFrame:
    """Keep all failures and 1 in ``downsample_factor`` successes, deduplicated and with a sampling ``weight``.

    Sampling hashes ``event_id``, so it is deterministic across row orders, reruns and duplicates.
    It runs before deduplication, so most rows are dropped before the shuffle.
    """
    is_sampled = (
        shiftrightunsigned(xxhash64(lit(seed), "event_id"), 2)
        < 2**62 // downsample_factor
    )
    sampled_events = events.filter(failed() | (succeeded() & is_sampled)).distinct()
    return sampled_events.withColumn(
        "weight", when(succeeded(), downsample_factor).otherwise(1)
    )


def query_task_event_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a sample of ``task_events`` with all columns and return its IDs, reasons and weights."""
    sample = sample_task_events(read_table(spark, data_dir, "task_events"))
    stored_sample = write_table(sample, make_unique_path(spark, "task-event-sample"))
    return stored_sample.select("event_id", "app_id", "reason", "weight")


SAMPLED_POPULATION_SQL = (
    "SELECT DISTINCT event_id, app_id, reason FROM task_events WHERE reason IS NOT NULL"
)
