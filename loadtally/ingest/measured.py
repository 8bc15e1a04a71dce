"""Instrumentation that publishes task attempts and counters during a run, and elapsed time on completion."""

import dataclasses
import itertools
import logging
import queue
import threading
import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Protocol
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when, zeroifnull

from loadtally.eventlog.parse import parse_task_ends, build_task_events
from loadtally.functions.outcomes import EXCEPTION, OTHER_FAILURE, SUCCESS
from loadtally.functions.tags import first_label
from loadtally.ingest.audit import AuditTrail, new_run_id
from loadtally.ingest.job import configured_load
from loadtally.ingest.load import Load, LoadReport, run_preserving_error
from loadtally.ingest.task_feed import TaskFeed
from loadtally.metrics.counters import (
    COUNTER,
    ELAPSED_FAMILY,
    GAUGE,
    STATUS_FAMILIES,
    VOLUME_FAMILIES,
    compute_elapsed_gauges,
    increments,
    tag_valid_task_events,
)
from loadtally.metrics.registry import MetricsRegistry
from loadtally.sources.event_logs import FOLDER_PREFIX
from loadtally.sources.readers import create_dataframe
from loadtally.sources.tables import SCHEMAS, table_path
from loadtally.sources.workspace import make_unique_path

logger = logging.getLogger(__name__)

# With spark.scheduler.mode=FAIR, publishing in this pool does not queue behind the load's own tasks.
PUBLISHING_POOL = "loadtally-metrics"

INTERVAL_SECONDS = 2.0

_CLOSING_POLL_SECONDS = 0.01


class MetricSink(Protocol):
    """A destination for live metrics: a `MetricsRegistry` or any object with a compatible ``publish`` method."""

    def publish(self, batch: str, updates: DataFrame) -> None:
        """Publish rows with the ``metric_updates`` schema. ``batch`` is unique per call."""


def run_measured(
    spark: SparkSession,
    load: Load,
    sink: MetricSink | None = None,
    every: float = INTERVAL_SECONDS,
) -> LoadReport:
    """Run ``load`` and collect task metrics for its reader and writer, excluding hook and audit tasks.

    Metrics are published to ``sink`` as in `measuring`. If the load has an `AuditTrail`, the task attempts are
    stored there, even if the load fails. Metrics, task attempts and audit events all use the run ID as ``app_id``.
    """
    report = attempt_measured(load, spark, sink, every)
    if report.error is not None:
        raise report.error
    return report


def attempt_measured(
    load: Load,
    spark: SparkSession,
    sink: MetricSink | None = None,
    every: float = INTERVAL_SECONDS,
) -> LoadReport:
    """Like `run_measured`, but return any error in the report. Load errors take precedence over metrics errors."""
    run_id = new_run_id(load.name)
    trail = load.audit if isinstance(load.audit, AuditTrail) else None
    report = LoadReport(run_id, records=None, elapsed_ms=0)
    try:
        with _stream_task_metrics(spark, run_id, sink, trail, every) as feed:
            report = dataclasses.replace(load, moving=feed.watching).attempt(
                spark, run_id
            )
            if report.error is not None:
                raise report.error
    except Exception as error:
        return dataclasses.replace(report, error=error)
    return report


@contextmanager
def measuring(
    spark: SparkSession, sink: MetricSink, app_id: str, every: float = INTERVAL_SECONDS
) -> Iterator[None]:
    """Publish metrics for the Spark jobs started in the block to ``sink``, under a new ``app_id``.

    Increments are published at intervals of ``every`` seconds, so the sink shows progress while the block runs.
    A slow sink receives fewer, larger batches, and exiting the block waits until all are published. Raises
    `TaskFeedError` if Spark drops events. Other jobs in the session are excluded, as are killed task attempts that
    outlive the block. If the block fails, its metrics are still published before the error propagates.
    """
    with _stream_task_metrics(
        spark, app_id, sink, None, every
    ) as feed, feed.watching():
        yield


@contextmanager
def _stream_task_metrics(
    spark: SparkSession,
    app_id: str,
    sink: MetricSink | None,
    trail: AuditTrail | None,
    every: float,
) -> Iterator[TaskFeed]:
    """Spool task-end events to files on one thread and process them on another, keeping the backlog out of memory."""
    if (
        sink is not None
        and spark.conf.get("spark.scheduler.mode", "FIFO").upper() != "FAIR"
    ):
        logger.warning(
            "%s: without spark.scheduler.mode=FAIR, metrics wait until a core is free",
            app_id,
        )
    files = queue.SimpleQueue()
    closing = threading.Event()
    batch_seq = itertools.count(1)

    def process_files(paths: list[str]) -> None:
        log_path = lit(f"{FOLDER_PREFIX}{quote(app_id, safe='')}/events")
        log_df = (
            spark.read.schema("line string")
            .text(paths, lineSep="\n")
            .withColumn("log_path", log_path)
        )
        if trail is not None:
            trail.add_task_events(
                build_task_events(log_df).withColumn("app_id", lit(app_id))
            )
        if sink is not None:
            _publish(
                sink,
                app_id,
                next(batch_seq),
                COUNTER,
                increments(tag_valid_task_events(parse_task_ends(log_df))),
            )

    with ThreadPoolExecutor(2) as pool, TaskFeed(spark) as feed:
        spooler_future = pool.submit(_spool_task_events, feed, files, closing, every)
        consumer_future = pool.submit(
            _consume_spooled_files, spark, files, process_files
        )
        start_time = time.monotonic()

        def finalize_metrics() -> None:
            elapsed_ms = int((time.monotonic() - start_time) * 1000)
            feed.end()
            closing.set()
            spooler_future.result()
            consumer_future.result()
            if sink is not None:
                _publish_elapsed(spark, sink, app_id, elapsed_ms)

        try:
            yield feed
        except Exception as error:
            run_preserving_error(error, finalize_metrics)
            raise
        finalize_metrics()


def _spool_task_events(
    feed: TaskFeed, files: queue.SimpleQueue, closing: threading.Event, every: float
) -> None:
    try:
        while not feed.finished:
            if closing.wait(every):
                time.sleep(_CLOSING_POLL_SECONDS)
            if path := feed.spool():
                files.put(path)
    finally:
        files.put(None)
        feed.close()


def _consume_spooled_files(
    spark: SparkSession, files: queue.SimpleQueue, hand_on: Callable[[list[str]], None]
) -> None:
    spark.sparkContext.setLocalProperty("spark.scheduler.pool", PUBLISHING_POOL)
    pending = []
    while None not in pending:
        pending = [files.get(), *(files.get() for _ in range(files.qsize()))]
        if paths := [path for path in pending if path is not None]:
            hand_on(paths)


def _publish_elapsed(
    spark: SparkSession, sink: MetricSink, app_id: str, elapsed_ms: int
) -> None:
    run_row = (app_id, None, spark.conf.get("spark.driver.host", None), 0, elapsed_ms)
    gauge_df = compute_elapsed_gauges(
        create_dataframe(spark, [run_row], SCHEMAS["app_runs"])
    )
    _publish(sink, app_id, 0, GAUGE, gauge_df.withColumnRenamed("elapsed_ms", "value"))


def _publish(
    sink: MetricSink, app_id: str, seq: int, kind: str, metrics_df: DataFrame
) -> None:
    metadata_columns = {
        "app_id": lit(app_id),
        "seq": lit(seq).cast("bigint"),
        "kind": lit(kind),
        "sent_ms": lit(time.time_ns() // 1_000_000),
    }
    sink.publish(f"{app_id}-{seq}", metrics_df.withColumns(metadata_columns))


def run_totals(registry: MetricsRegistry, report: LoadReport) -> DataFrame:
    """Return one row with a run's observed record count and its task metrics summed across hosts."""

    def sum_metrics(*families: str) -> Column:
        return zeroifnull(F.sum(when(first_label("key").isin(*families), col("value"))))

    io_metrics = ("records_read", "records_written", "bytes_read", "bytes_written")
    return (
        registry.read()
        .filter(col("app_id") == report.run_id)
        .agg(
            lit(report.records).cast("bigint").alias("records_observed"),
            *(
                sum_metrics(VOLUME_FAMILIES[metric]).alias(metric)
                for metric in io_metrics
            ),
            sum_metrics(STATUS_FAMILIES[SUCCESS]).alias("successful_attempts"),
            sum_metrics(
                STATUS_FAMILIES[EXCEPTION], STATUS_FAMILIES[OTHER_FAILURE]
            ).alias("failed_attempts"),
            sum_metrics(ELAPSED_FAMILY).alias("elapsed_ms"),
        )
    )


def _run_measured_copy(
    spark: SparkSession, data_dir: str, table: str
) -> tuple[MetricsRegistry, LoadReport]:
    settings = {
        "read.path": table_path(data_dir, table),
        "write.path": make_unique_path(spark, table),
    }
    settings["read.exact_bytes"] = "true"
    registry = MetricsRegistry(spark, make_unique_path(spark, "metrics"))
    return registry, run_measured(
        spark, configured_load(settings, name=table), registry
    )


def query_ingest_with_task_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ``orders`` and return the `run_totals` for that run."""
    return run_totals(*_run_measured_copy(spark, data_dir, "orders"))


def query_live_task_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ``lineitem`` and return each published metric with its value and update count."""
    registry, _ = _run_measured_copy(spark, data_dir, "lineitem")
    return registry.read().select("namespace", "kind", "key", "value", "updates")
