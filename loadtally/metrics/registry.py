"""A persistent metrics registry that sums counters and keeps the latest value of each gauge."""

from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, max_by, when

from loadtally.metrics.counters import COUNTER, GAUGE, NAMESPACE
from loadtally.sources.stored import DeduplicatedTable, MergeTable
from loadtally.sources.tables import SCHEMAS

_ENTRY_SCHEMA = """
    app_id string, kind string, key string, value bigint, updates bigint, last_sent_ms bigint,
    last_seq bigint"""


class MetricsRegistry:
    """Stores one entry per application, kind and key, updated incrementally from batches of ``metric_updates``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        namespace: str = NAMESPACE,
        fold_every: int = 10,
    ):
        self.namespace = namespace
        self.fold_every = fold_every
        base_path = f"{path}/{namespace}"
        self.journal = DeduplicatedTable(
            spark,
            f"{base_path}/journal",
            SCHEMAS["metric_updates"],
            ["app_id", "seq"],
            clustered_by="sent_ms",
        )
        self.entries = MergeTable(
            spark, f"{base_path}/entries", _ENTRY_SCHEMA, _merge_entries
        )

    def apply(self, updates: DataFrame) -> None:
        """Apply each update exactly once, deduplicating within and across batches.

        New updates are visible as soon as they are in the journal, which takes one write. Every ``fold_every``
        batches they are compacted into the entries table. Only one process at a time may call this.
        """
        self.journal.add(updates.filter(col("kind").isin(COUNTER, GAUGE)))
        if len(pending_ids := self._unfolded()) >= self.fold_every:
            self.publish(pending_ids[-1], self.journal.read_batches(pending_ids))

    def publish(self, batch_id: str, updates: DataFrame) -> None:
        """Merge already deduplicated updates, bypassing the journal. Idempotent per ``batch_id``.

        Any number of applications may publish to the same registry concurrently.
        """
        self.entries.merge(batch_id, _updates_to_entries(updates))

    def read(self) -> DataFrame:
        """Return each entry with its value, update count and latest send time."""
        previous_ids, pending_ids = None, self._unfolded()
        # Retry until stable: a compaction between reading the two tables would double-count its updates.
        while pending_ids != previous_ids:
            previous_ids = pending_ids
            entries = self.entries.read()
            pending_ids = self._unfolded()
        if pending_ids:
            entries = _merge_entries(
                entries.union(
                    _updates_to_entries(self.journal.read_batches(pending_ids))
                )
            )
        return entries.select(lit(self.namespace).alias("namespace"), "*").drop(
            "last_seq"
        )

    def _unfolded(self) -> list[str]:
        """Return the journal batch ids since the last compaction, which is recorded under its final batch's id."""
        merged_ids = set(self.entries.batches())
        return list(
            takewhile(
                lambda batch_id: batch_id not in merged_ids,
                reversed(self.journal.batches()),
            )
        )[::-1]


def _updates_to_entries(updates: DataFrame) -> DataFrame:
    metadata_exprs = ["1L AS updates", "sent_ms AS last_sent_ms", "seq AS last_seq"]
    return updates.selectExpr("app_id", "kind", "key", "value", *metadata_exprs)


def _merge_entries(entries: DataFrame) -> DataFrame:
    counter_sum = F.sum(when(col("kind") == COUNTER, col("value")))
    return entries.groupBy("app_id", "kind", "key").agg(
        coalesce(counter_sum, max_by("value", "last_seq")).alias("value"),
        F.sum("updates").alias("updates"),
        F.max("last_sent_ms").alias("last_sent_ms"),
        F.max("last_seq").alias("last_seq"),
    )
