"""Reports on failure messages."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    desc,
    lit,
    min_by,
    pmod,
    regexp_replace,
    row_number,
    struct,
    xxhash64,
)

from loadtally.functions.outcomes import error_message, failed, threw
from loadtally.functions.tags import message_tag
from loadtally.operators.attempts import (
    DISTINCT_EVENTS_SQL,
    VALID_EVENTS_SQL,
    deduplicate_events,
)
from loadtally.operators.skew import lookup_join
from loadtally.sources.tables import read_table, read_tables

_MESSAGE_BUCKETS = 4096


def get_top_errors_per_job(
    runs: DataFrame, events: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return each job's ``top_n`` most frequent message tags across all runs, with their share of its failures.

    Spark applies the rank limit within each partition before the shuffle, so a job with
    high-cardinality messages sends only a few rows to its window partition.
    """
    grouped_by_run = events.filter(failed()).groupBy(
        "app_id", message_tag(error_message()).alias("message_tag")
    )
    named_runs = runs.select("app_id", "app_name").dropna()
    job_error_counts = (
        lookup_join(grouped_by_run.count(), named_runs, ["app_id"], "inner")
        .groupBy("app_name", "message_tag")
        .agg(F.sum("count").alias("failures"), F.count("*").alias("runs"))
    )
    rank = row_number().over(
        Window.partitionBy("app_name").orderBy(desc("failures"), "message_tag")
    )
    job_totals = job_error_counts.groupBy("app_name").agg(
        F.sum("failures").alias("total")
    )
    return (
        job_error_counts.withColumn("rank", rank)
        .filter(col("rank") <= top_n)
        .join(job_totals, "app_name")
        .withColumn("share", col("failures") / col("total"))
        .select("app_name", "rank", "message_tag", "failures", "runs", "share")
    )


def group_errors_by_signature(events: DataFrame) -> DataFrame:
    """Group exceptions by full message with numbers masked, returning counts, time range and first affected app."""
    message = coalesce(error_message(), lit("")).alias("message")
    return (
        deduplicate_events(events.filter(threw()), message, "app_id", "finish_ms")
        .groupBy(regexp_replace("message", "[0-9]+", "#").alias("signature"))
        .agg(
            F.count("*").alias("attempts"),
            count_distinct("message").alias("messages"),
            count_distinct("app_id").alias("apps"),
            F.min("finish_ms").alias("first_ms"),
            F.max("finish_ms").alias("last_ms"),
            min_by("app_id", struct("finish_ms", "event_id")).alias("first_app_id"),
        )
    )


def find_frequent_errors(events: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return the full failure messages that account for at least ``min_share`` of all failures, with their counts.

    Most messages are rare and some are long, so shuffling them all would be wasteful. A first pass
    counts failures in a fixed number of hash buckets. A bucket's count is an upper bound for its
    messages, so exact counts are needed only for buckets that meet the threshold.
    """
    failures = events.filter(failed()).select(
        coalesce(error_message(), lit("")).alias("message")
    )
    bucket = pmod(xxhash64("message"), lit(_MESSAGE_BUCKETS))
    bucket_counts = dict(failures.groupBy(bucket).count().collect())
    min_count = math.ceil(Fraction(str(min_share)) * sum(bucket_counts.values()))
    return (
        failures.filter(
            bucket.isin(
                [
                    bucket_id
                    for bucket_id, count in bucket_counts.items()
                    if count >= min_count
                ]
            )
        )
        .groupBy("message")
        .agg(F.count("*").alias("failures"))
        .filter(col("failures") >= min_count)
    )


def query_top_errors_per_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `get_top_errors_per_job` on ``app_runs`` and ``task_events``."""
    return get_top_errors_per_job(
        *read_tables(spark, data_dir, "app_runs", "task_events")
    )


def query_error_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `group_errors_by_signature` on ``task_events``."""
    return group_errors_by_signature(read_table(spark, data_dir, "task_events"))


def query_approx_frequent_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `find_frequent_errors` on ``task_events``."""
    return find_frequent_errors(read_table(spark, data_dir, "task_events"))


TOP_ERRORS_SQL = f"""
SELECT app_name, (row_number() OVER (PARTITION BY app_name ORDER BY failures DESC, message_tag))::INT AS rank,
       message_tag, failures, runs, failures / sum(failures) OVER (PARTITION BY app_name) AS share
FROM (
    SELECT app_name, message_tag, count(*) AS failures, count(DISTINCT app_id) AS runs
    FROM {VALID_EVENTS_SQL} JOIN app_runs USING (app_id)
    WHERE reason <> 'Success' AND app_name IS NOT NULL GROUP BY ALL)
QUALIFY rank <= 5
"""

ERROR_SIGNATURES_SQL = f"""
SELECT regexp_replace(coalesce(message, ''), '[0-9]+', '#', 'g') AS signature, count(*) AS attempts,
       count(DISTINCT coalesce(message, '')) AS messages, count(DISTINCT app_id) AS apps,
       min(finish_ms) AS first_ms, max(finish_ms) AS last_ms,
       first(app_id ORDER BY finish_ms, event_id) AS first_app_id
FROM {DISTINCT_EVENTS_SQL} WHERE reason = 'ExceptionFailure' GROUP BY ALL
"""

FREQUENT_ERRORS_SQL = f"""
SELECT * FROM (
    SELECT coalesce(message, '') AS message, count(*) AS failures
    FROM {VALID_EVENTS_SQL} WHERE reason <> 'Success' GROUP BY ALL)
QUALIFY 100 * failures >= sum(failures) OVER ()
"""
