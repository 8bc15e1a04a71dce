"""Exactly-once loading of daily deliveries across job restarts."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from loadtally.ingest.convert import CountMismatchError
from loadtally.ingest.load import Hooks, Load, LoadReport
from loadtally.sources.stored import BatchTable
from loadtally.sources.workspace import checkpoint, has_data
from loadtally.sources.writers import REPLACE_PARTITIONS, PathSink


class DailyDeliveries:
    """A table partitioned by delivery day, with a ledger of completed days.

    Data is written before the ledger. If a run fails between the two writes, its days are missing from
    the ledger and the next run rewrites those partitions. ``table`` must therefore be a sink that
    overwrites partitions, partitioned by the non-null date column that identifies the delivery.
    """

    def __init__(self, spark: SparkSession, table: PathSink, ledger_path: str):
        if table.mode != REPLACE_PARTITIONS:
            raise ValueError(
                f"the table's mode must be {REPLACE_PARTITIONS}, or a restart would double rows"
            )
        self.spark = spark
        self.table = table
        self.day = table.partition_by[0]
        self.ledger = BatchTable(
            spark, ledger_path, f"`{self.day}` date, records bigint"
        )

    def load_new(
        self, source_df: DataFrame, hooks: Hooks = Hooks()
    ) -> LoadReport | None:
        """Load all days of ``source_df`` not yet in the ledger in one write. Return None if there are none.

        Include a day only once its delivery is complete.
        """
        # Only per-day values are collected. Filtering on literals enables partition pruning and file skipping.
        day_col = col(self.day)
        completed_days = [
            row[0] for row in self.ledger.read().select(day_col).collect()
        ]
        pending_df = source_df.filter(~day_col.isin(completed_days) | day_col.isNull())
        daily_counts_df = checkpoint(
            pending_df.groupBy(day_col).agg(count("*").alias("records"))
        )
        expected = dict(daily_counts_df.collect())
        if None in expected:
            raise ValueError(f"{expected[None]} offered rows have no {self.day}")
        if not expected:
            return None

        report = Load(
            lambda spark: pending_df, self.table, hooks, name="deliveries"
        ).run(self.spark)
        if report.records != sum(expected.values()):
            raise CountMismatchError(
                f"{report.records} records landed, but {sum(expected.values())} were offered"
            )
        self.ledger.append(uuid.uuid4().hex, daily_counts_df)
        return report

    def reconcile(self) -> DataFrame:
        """Compare ledger record and entry counts with table row counts per day. A missing side is null."""
        ledger_df = self.ledger.read()
        ledger_counts_df = ledger_df.groupBy(self.day).agg(
            F.sum("records").alias("records_observed"),
            count("*").alias("ledger_entries"),
        )
        table_has_data = has_data(self.spark, self.table.path)
        table_df = (
            self.table.source(f"`{self.day}` date")(self.spark)
            if table_has_data
            else ledger_df.limit(0)
        )
        table_counts_df = table_df.groupBy(self.day).agg(
            count("*").alias("records_landed")
        )
        joined_df = ledger_counts_df.join(table_counts_df, self.day, "full")
        return joined_df.select(
            self.day, "records_observed", "records_landed", "ledger_entries"
        )
