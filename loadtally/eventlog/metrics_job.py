"""Job that computes each application's counters and elapsed-time gauge from event logs."""

import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from loadtally.eventlog.parse import (
    LOG_EVENTS_SQL,
    parse_log_events,
    app_run_aggregates,
    parse_task_ends,
)
from loadtally.functions.outcomes import (
    ERROR_MESSAGE_SQL,
    OUTCOME_SQL,
    failed,
    volume_sums,
)
from loadtally.functions.tags import MESSAGE_TAG_SQL
from loadtally.metrics.counters import (
    COUNTER,
    GAUGE,
    MESSAGE_FAMILIES,
    NAMESPACE,
    TAG_COLUMNS,
    compute_elapsed_gauges,
    build_outcome_key,
    sum_counters,
    with_tags,
)
from loadtally.sources.event_logs import read_log_lines
from loadtally.sources.stored import BatchTable
from loadtally.sources.tables import read_table
from loadtally.sources.workspace import checkpoint_and_measure

logger = logging.getLogger(__name__)

METRICS_SCHEMA = (
    "namespace string, app_id string, kind string, key string, value bigint"
)


@dataclass(frozen=True)
class PublishedMetrics:
    """Result of a job run: the published metrics and the number of malformed log lines skipped."""

    metrics: DataFrame
    unreadable_lines: int


def publish_log_metrics(
    spark: SparkSession, log_dir: str, output_dir: str, single_files: bool = False
) -> PublishedMetrics:
    """Compute metrics for all logs under ``log_dir`` and publish them to ``output_dir``.

    A rerun replaces the previous output, which stays readable until the new write completes. Logs are read
    and parsed once: counters, gauges and the malformed line count all derive from one small aggregate.
    """
    events_df = with_tags(
        parse_log_events(read_log_lines(spark, log_dir, single_files))
    )
    # Only a few lines per application contain run metadata, so those columns can pass through as grouping keys.
    grouped = events_df.groupBy(
        "app_id",
        "readable",
        *TAG_COLUMNS,
        "app_name",
        "driver_host",
        "start_ms",
        "end_ms",
    )
    summary_df, num_malformed = checkpoint_and_measure(
        grouped.agg(count("*").alias("lines"), *volume_sums()),
        F.sum(when(~col("readable"), col("lines"))),
    )
    counters_df = sum_counters(
        summary_df.filter(col("outcome").isNotNull()), attempts=col("lines")
    )
    gauges_df = compute_elapsed_gauges(
        summary_df.groupBy("app_id").agg(*app_run_aggregates())
    ).dropna()
    metrics_df = counters_df.withColumn("kind", lit(COUNTER)).union(
        gauges_df.withColumn("kind", lit(GAUGE))
    )

    output_table = BatchTable(spark, output_dir, METRICS_SCHEMA)
    output_table.replace(
        uuid.uuid4().hex, metrics_df.withColumn("namespace", lit(NAMESPACE))
    )
    logger.info(
        "published the metrics of %s to %s; %d lines were unreadable",
        log_dir,
        output_dir,
        num_malformed,
    )
    return PublishedMetrics(output_table.read(), num_malformed)


def read_log_metrics(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the metrics written to ``output_dir`` by the last completed `publish_log_metrics` run."""
    return BatchTable(spark, output_dir, METRICS_SCHEMA).read()


def message_counters(lines_df: DataFrame) -> DataFrame:
    """Compute the two counter families keyed by error message directly from log lines."""
    failures_df = with_tags(parse_task_ends(lines_df).filter(failed()))
    key = build_outcome_key(MESSAGE_FAMILIES, "message_tag").alias("key")
    return failures_df.groupBy("app_id", key).agg(count("*").alias("value"))


def query_event_log_message_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `message_counters` on the ``event_log_lines`` table."""
    return message_counters(read_table(spark, data_dir, "event_log_lines"))


LOG_MESSAGE_COUNTERS_SQL = f"""
SELECT app_id, 'TaskStatus_' || {OUTCOME_SQL} || 'Msg.' || {MESSAGE_TAG_SQL} AS key, count(*) AS value
FROM (SELECT *, {ERROR_MESSAGE_SQL} AS message FROM {LOG_EVENTS_SQL} WHERE reason <> 'Success')
GROUP BY ALL
"""
