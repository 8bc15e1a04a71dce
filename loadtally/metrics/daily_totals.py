"""Persisted totals per day and host, updated incrementally as task events arrive."""

import datetime
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit

from loadtally.functions.columns import row_fingerprint
from loadtally.functions.outcomes import (
    OUTCOME_COUNTS_SQL,
    VOLUME_SUMS_SQL,
    VOLUMES,
    outcome_counts,
    volume_sums,
)
from loadtally.functions.tags import host_tag
from loadtally.functions.times import DAY_MS, utc_day
from loadtally.operators.attempts import VALID_EVENTS_SQL, filter_valid_task_events
from loadtally.sources.stored import BatchTable, MergeTable
from loadtally.sources.tables import read_table
from loadtally.sources.workspace import checkpoint, make_unique_path

_EPOCH = datetime.date(1970, 1, 1)
_MEASURES = ("successes", "exceptions", "other_failures", *VOLUMES)
_SCHEMA = "day date, host_tag string, " + ", ".join(
    f"{measure} bigint" for measure in _MEASURES
)
_JOURNAL_SCHEMA = (
    "received date, event_id bigint, day date, host_tag string, reason string, "
    + ", ".join(f"{volume} bigint" for volume in VOLUMES)
)


class DailyHostTotals:
    """Outcome counts and I/O volumes per UTC finish date and host tag.

    Each batch holds the new events received on one UTC day. A late-arriving event lands in a later batch but
    still counts towards its finish date. New events are first appended to a narrow write-ahead journal. The totals
    are derived from the journal and track merged batches, so a restart neither loses nor double-counts a batch.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = MergeTable(spark, path, _SCHEMA, _sum_daily_totals)
        self.journal = BatchTable(spark, f"{path}/journal", _JOURNAL_SCHEMA)

    def catch_up(
        self, events: DataFrame, before: datetime.date | None = None
    ) -> list[datetime.date]:
        """Merge new ``events`` received earlier than ``before`` and return their received dates, oldest first.

        There is no cutoff for late data. The input may be the full table or an increment, with days in any order.
        A duplicated event is counted as many times as its maximum number of occurrences in any single call.
        """
        events = filter_valid_task_events(events)
        if before is not None:
            events = events.filter(col("received_ms") < _day_start_ms(before))
        group_keys = [utc_day("finish_ms").alias("day"), host_tag().alias("host_tag")]
        incoming = events.select(
            utc_day("received_ms").alias("received"),
            "event_id",
            *group_keys,
            "reason",
            *VOLUMES,
        )
        if changed_days := self._days_that_differ(incoming):
            is_changed_day = col("received").isin(changed_days)
            new_events = incoming.filter(is_changed_day).exceptAll(
                self.journal.read().filter(is_changed_day)
            )
            self.journal.append(uuid.uuid4().hex, new_events)
        merged_ids = set(self.table.batches())
        return sorted(
            {
                day
                for entry_id in self.journal.batches()
                if entry_id not in merged_ids
                for day in self._merge(entry_id)
            }
        )

    def _days_that_differ(self, incoming: DataFrame) -> list[datetime.date]:
        """Return the incoming received dates whose checksum differs from the journal. Only their events are shuffled."""
        combined = incoming.withColumn("side", lit(1)).union(
            self.journal.read().withColumn("side", lit(-1))
        )
        checksum_diff = F.sum(
            row_fingerprint(incoming.schema).cast("decimal(20, 0)") * col("side")
        )
        days = combined.groupBy("received").agg(
            ((F.max("side") > 0) & (checksum_diff != 0)).alias("differs")
        )
        return [row.received for row in days.filter("differs").collect()]

    def _merge(self, entry_id: str) -> list[datetime.date]:
        """Merge a journal entry as one batch per received date. The last batch uses ``entry_id`` to mark completion."""
        by_host = self.journal.read_batches([entry_id]).groupBy(
            "received", "day", "host_tag"
        )
        totals = checkpoint(by_host.agg(*outcome_counts(), *volume_sums()))
        days = sorted(
            row.received for row in totals.select("received").distinct().collect()
        )
        for batch_id, batch_days in [
            *((f"{entry_id}-{day}", [day]) for day in days[:-1]),
            (entry_id, days[-1:]),
        ]:
            self.table.merge(
                batch_id,
                totals.filter(col("received").isin(batch_days)).drop("received"),
                folded=True,
            )
        return days

    def read(self) -> DataFrame:
        """Return the totals across all merged batches."""
        return self.table.read()


def _sum_daily_totals(totals: DataFrame) -> DataFrame:
    return totals.groupBy("day", "host_tag").agg(
        *(F.sum(measure).alias(measure) for measure in _MEASURES)
    )


def _day_start_ms(day: datetime.date) -> int:
    return (day - _EPOCH).days * DAY_MS


def query_daily_host_totals_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the totals for ``task_events`` in two incremental runs, the second resuming from persisted state."""
    events = read_table(spark, data_dir, "task_events")
    path = make_unique_path(spark, "daily-host-totals")
    cutoff_day = events.agg(utc_day(avg("received_ms").cast("bigint"))).first()[0]
    DailyHostTotals(spark, path).catch_up(events, before=cutoff_day)
    resumed = DailyHostTotals(spark, path)
    resumed.catch_up(events)
    return resumed.read()


DAILY_HOST_TOTALS_SQL = f"""
SELECT epoch_ms(finish_ms)::DATE AS day, host_tag, {OUTCOME_COUNTS_SQL}, {VOLUME_SUMS_SQL}
FROM {VALID_EVENTS_SQL} GROUP BY ALL
"""
