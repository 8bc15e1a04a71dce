"""An upsert writer that keeps the latest version of each record by key."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, max_by, struct
from pyspark.sql.types import StructType

from loadtally.sources.stored import BatchTable, MergeTable


class UpsertTable:
    """A writer that keeps the latest row for each ``key``, ordered by the ``newest_by`` columns.

    Nulls sort as oldest, and the last ordering column must uniquely identify a row. Upserts are
    idempotent and independent of load order, so a failed load can safely be retried. Rows with a
    null key are quarantined.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: str,
        order_by: Sequence[str],
    ):
        self.key, self.newest_by = key, list(order_by)
        self.records = MergeTable(
            spark, f"{path}/records", schema, self._newest, keys=[key]
        )
        self.quarantine = BatchTable(spark, f"{path}/quarantine", schema)

    def __call__(self, rows: DataFrame) -> None:
        batch_id = uuid.uuid4().hex
        has_key = col(self.key).isNotNull()
        # The load's count is observed on the first write. This one has no shuffle to recompute after executor loss.
        self.quarantine.append(batch_id, rows.filter(~has_key))
        self.records.merge(batch_id, rows.filter(has_key))

    def quarantined(self) -> DataFrame:
        """Return the deduplicated rows that were quarantined for having a null key."""
        return self.quarantine.read().dropDuplicates(self.newest_by[-1:])

    def _newest(self, versions_df: DataFrame) -> DataFrame:
        # Partial aggregation reduces keys with many versions before the shuffle.
        latest_row = max_by(struct("*"), struct(*self.newest_by))
        return (
            versions_df.groupBy(self.key)
            .agg(latest_row.alias("_newest"))
            .select("_newest.*")
        )
