"""Streaming jobs that ingest rows into a table exactly once."""

import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, unix_date, zeroifnull
from pyspark.sql.types import StructType

from loadtally.ingest.load import Hooks, Load
from loadtally.operators.attempts import filter_valid_task_events
from loadtally.sources.readers import create_dataframe
from loadtally.sources.stored import BatchTable, DeduplicatedTable
from loadtally.sources.tables import SCHEMAS, read_table
from loadtally.sources.workspace import make_unique_path
from loadtally.streaming.jobs import StreamJob
from loadtally.streaming.replay import replay


@dataclass
class StreamIngest(StreamJob):
    """Runs a `Load` per micro-batch, appending its rows unchanged and writing an audit record."""

    input_schema: StructType | str
    hooks: Hooks = Hooks()

    def __post_init__(self) -> None:
        audit_schema = (
            "batch_id bigint, records bigint, elapsed_ms bigint, event_ms bigint"
        )
        self.table = BatchTable(self.spark, f"{self.folder}/table", self.input_schema)
        self.audit = BatchTable(self.spark, f"{self.folder}/audit", audit_schema)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        batch_name = str(batch_id)
        load = Load(
            lambda spark: batch,
            lambda df: self.table.append(batch_name, df),
            self.hooks,
            name=batch_name,
        )
        report = load.run(batch.sparkSession)
        # If the batch already exists, a previous run wrote it but failed before committing, so count the stored rows.
        record_count = (
            report.records
            if report.result
            else self.table.read_batches([batch_name]).count()
        )
        audit_row = (
            batch_id,
            record_count,
            report.elapsed_ms,
            time.time_ns() // 1_000_000,
        )
        self.audit.append(
            batch_name, create_dataframe(self.spark, [audit_row], self.audit.schema)
        )

    def news(self, batch: DataFrame, batch_id: int) -> DataFrame:
        return batch

    def read(self) -> DataFrame:
        return self.table.read()


@dataclass
class TaskEventLanding(StreamJob):
    """Ingests each task event exactly once, regardless of duplicate or late delivery.

    Events are deduplicated against the target table, which avoids unbounded streaming state.
    Events with a null ``reason`` are quarantined unchanged.
    """

    input_schema = SCHEMAS["task_events"]

    def __post_init__(self) -> None:
        self.table = DeduplicatedTable(
            self.spark,
            f"{self.folder}/table",
            self.input_schema,
            ["event_id"],
            "received_ms",
        )
        self.quarantine = BatchTable(
            self.spark, f"{self.folder}/quarantine", self.input_schema
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.quarantine.append(str(batch_id), batch.filter(col("reason").isNull()))
        self.table.add(filter_valid_task_events(batch))

    def news(self, batch: DataFrame, batch_id: int) -> DataFrame:
        return filter_valid_task_events(batch).distinct()

    def read(self) -> DataFrame:
        return self.table.read()


def query_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay ``feed_records`` through `StreamIngest` and return the audited and ingested row counts."""
    feed_df = read_table(spark, data_dir, "feed_records")
    job = StreamIngest(spark, make_unique_path(spark, "stream-ingest"), feed_df.schema)
    ingested_df = replay(job, feed_df, unix_date("delivery_day"))
    observed_count, batch_count = (
        job.audit.read().agg(zeroifnull(F.sum("records")), count("*")).first()
    )
    return ingested_df.agg(
        lit(observed_count).cast("bigint").alias("records_observed"),
        count("*").alias("records_landed"),
        count_distinct("row_id").alias("distinct_row_ids"),
        lit(batch_count).cast("bigint").alias("batches"),
    )


def query_stream_task_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay ``task_events`` through `TaskEventLanding` and return the deduplicated events."""
    job = TaskEventLanding(spark, make_unique_path(spark, "task-event-landing"))
    # Duplicates have identical timestamps, so split on the file row index to spread them across micro-batches.
    ingested_df = replay(
        job, read_table(spark, data_dir, "task_events"), "_metadata.row_index"
    )
    return ingested_df.select("event_id", "app_id", "task_id", "reason", "finish_ms")


FEED_COUNTS_SQL = "SELECT count(*), count(*), count(DISTINCT row_id) FROM feed_records"
INGESTED_EVENTS_SQL = """
SELECT DISTINCT event_id, app_id, task_id, reason, finish_ms FROM task_events WHERE reason IS NOT NULL
"""
