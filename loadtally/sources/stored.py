"""Incrementally written Parquet tables with exactly-once batch commits.

Each batch is a single Spark write to its own folder, and is committed by creating an empty marker
of the same name in ``_commits``. The data and its commit record therefore become visible atomically:
a failed write is never read, and a replayed batch is skipped. Different batches may be written
concurrently, and files are never modified or deleted. A writer caches the marker listing and
refreshes it only after another writer has committed.
"""

import threading
import uuid
from collections.abc import Callable, Collection, Sequence
from itertools import batched, chain, pairwise
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col
from pyspark.sql.types import StructType

from loadtally.functions.times import floor_to
from loadtally.operators.skew import DimensionTable, lookup_join
from loadtally.sources.workspace import Turns, create_marker, names_in, stored_bytes

# Batch name reserved for compaction commits, which only rewrite existing data.
_COMPACTION = "_compaction"
# Maximum number of 64-bit integer ranges that fit in a file name.
_MAX_RANGES_IN_NAME = 4


class _Commit(NamedTuple):
    """A completed write that saw ``number`` earlier commits and supersedes those from ``covers_from`` onward."""

    number: int
    covers_from: int
    batch: str
    folder: str

    @property
    def span(self) -> int:
        return self.number - self.covers_from + 1


class BatchTable:
    """A table of all batches since the last replace. With ``more_columns``, batches may add columns to ``schema``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        more_columns: bool = False,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.more_columns = more_columns
        self._turns = Turns(spark, f"{self.path}/_turns")
        self._lock = threading.RLock()
        self._seen: list[_Commit] | None = None

    def batches(self) -> list[str]:
        """Return the names of all committed batches, oldest first."""
        return [commit.batch for commit in self._known() if commit.batch != _COMPACTION]

    def append(
        self,
        batch_name: str,
        rows: DataFrame,
        check: Callable[[], object] | None = None,
    ) -> bool:
        """Append ``rows`` unless the batch is already committed. Return whether they were written.

        ``check`` is called after the write but before the commit. If it raises, the rows never become visible.
        """
        return self._commit(self._known(), batch_name, rows, check=check)

    def replace(self, batch_name: str, rows: DataFrame) -> bool:
        """Atomically overwrite the table with ``rows``. Readers see the old data until the commit."""
        return self._commit(self._known(), batch_name, rows, covers_from=0)

    def read(self) -> DataFrame:
        """Return a snapshot of the table that later batches do not affect."""
        return self._read(_get_active_commits(self._known(relist=True)))

    def read_batches(self, batch_names: Collection[str]) -> DataFrame:
        """Return the rows written by the given batches."""
        return self._read(
            [commit for commit in self._known() if commit.batch in batch_names]
        )

    def superseded_folders(self) -> list[str]:
        """Return the folders of inactive commits. They can be deleted while no job is using the table."""
        commits = self._known(relist=True)
        return sorted(
            commit.folder for commit in set(commits) - set(_get_active_commits(commits))
        )

    def _known(self, relist: bool = False) -> list[_Commit]:
        """Return the cached commits, refreshing them if ``relist`` is set or another writer has committed."""
        with self._lock:
            if self._turns.missed() or relist or self._seen is None:
                self._seen = self._commits()
            return self._seen

    def _commits(self) -> list[_Commit]:
        commits = []
        for name in names_in(self.spark, f"{self.path}/_commits"):
            number, covers_from, _, batch_name = name.split("-", 3)
            commits.append(
                _Commit(
                    int(number),
                    int(covers_from),
                    unquote(batch_name),
                    f"{self.path}/commit={name}",
                )
            )
        return sorted(commits)

    def _commit(
        self,
        snapshot: list[_Commit],
        batch_name: str,
        rows: DataFrame,
        covers_from: int | None = None,
        check: Callable[[], object] | None = None,
    ) -> bool:
        if batch_name != _COMPACTION and any(
            commit.batch == batch_name for commit in snapshot
        ):
            return False
        covers_from = len(snapshot) if covers_from is None else covers_from
        name = f"{len(snapshot):08d}-{covers_from:08d}-{uuid.uuid4().hex[:12]}-{quote(batch_name, safe='')}"
        rows.write.parquet(f"{self.path}/commit={name}")
        if check is not None:
            check()
        with self._lock:
            latest, self._seen = self._known(), None
            create_marker(self.spark, f"{self.path}/_commits/{name}")
            self._turns.take()
            self._seen = sorted(
                [
                    *latest,
                    _Commit(
                        len(snapshot),
                        covers_from,
                        batch_name,
                        f"{self.path}/commit={name}",
                    ),
                ]
            )
        return True

    def _read(self, commits: Sequence[_Commit]) -> DataFrame:
        reader = self.spark.read
        reader = (
            reader.option("mergeSchema", True)
            if self.more_columns and commits
            else reader.schema(self.schema)
        )
        return reader.parquet(*(commit.folder for commit in commits))


def _get_active_commits(commits: list[_Commit]) -> list[_Commit]:
    """Return the commits that make up the table, ignoring any compaction that missed a concurrent commit."""
    active: list[_Commit] = []
    for index, commit in enumerate(commits):
        if commit.batch == _COMPACTION and index != commit.number:
            continue
        while (
            commit.span > 1 and active and active[-1].covers_from >= commit.covers_from
        ):
            active.pop()
        active.append(commit)
    return active


class DeduplicatedTable(BatchTable):
    """A single-writer table that deduplicates rows on write, regardless of how late duplicates arrive.

    Rows with equal ``keys`` must be identical, and map columns are not supported. ``clustered_by`` is a non-null
    integer column that increases roughly with arrival time. Each batch name encodes a few value ranges of that
    column, so new rows are compared only with overlapping batches and buckets of size ``width``. Deduplication
    cost therefore does not grow with the table, and a late row adds only its own bucket to the comparison.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        clustered_by: str,
        width: int = 3_600_000,
    ):
        super().__init__(spark, path, schema)
        self.keys = list(keys)
        self.clustered_by = clustered_by
        self.width = width

    def add(self, rows: DataFrame) -> None:
        """Append the distinct ``rows`` that are not already in the table."""
        value = col(self.clustered_by)
        bucket = floor_to(self.clustered_by, self.width)
        ranges = sorted(
            row[1:]
            for row in rows.groupBy(bucket).agg(F.min(value), F.max(value)).collect()
        )
        if not ranges:
            return
        commits, new_df = self._known(), rows.distinct()
        if overlapping := [
            commit
            for commit in commits
            if _ranges_overlap(_parse_batch_ranges(commit.batch), ranges)
        ]:
            buckets = [low - low % self.width for low, _ in ranges]
            stored_df = self._read(overlapping).filter(
                value.between(ranges[0][0], ranges[-1][1]) & bucket.isin(buckets)
            )
            new_df = new_df.join(stored_df, self.keys, "left_anti").select(rows.columns)
        self._commit(
            commits,
            "_".join(map(str, [*_coalesce_ranges(ranges), len(commits)])),
            new_df,
        )


def _coalesce_ranges(ranges: list[tuple[int, int]]) -> list[int]:
    """Merge sorted ``ranges`` into a few, split at the widest gaps, and return their bounds as a flat list."""
    gaps = sorted(
        ((left[1], right[0]) for left, right in pairwise(ranges)),
        key=lambda gap: gap[0] - gap[1],
    )
    return sorted(
        [ranges[0][0], *chain(*gaps[: _MAX_RANGES_IN_NAME - 1]), ranges[-1][1]]
    )


def _parse_batch_ranges(batch_name: str) -> list[tuple[int, int]]:
    return list(batched(map(int, batch_name.split("_")[:-1]), 2))


def _ranges_overlap(left: list[tuple[int, int]], right: list[tuple[int, int]]) -> bool:
    return any(
        low <= other_high and other_low <= high
        for low, high in left
        for other_low, other_high in right
    )


class MergeTable(BatchTable):
    """A keyed merge-on-read table that combines batches with the merge function ``fold``.

    ``fold`` reduces rows to one per key and must give the same result on partially merged rows as on the
    original rows, as sums and last-write-wins do. Each batch is stored as a pre-aggregated delta, so write
    cost depends on the batch size, not the table size. Compaction is tiered: every ``fan_in`` batches are
    merged into one folder, every ``fan_in`` of those into another, and so on. Read and write amplification
    therefore grow only logarithmically. A folder is not compacted while the later batches total less
    than 1 / ``fan_in`` of its size in bytes.

    If ``keys`` is given, a read merges only the rows whose keys appear in later batches. As long as those keys
    fit within the broadcast threshold, the rest of the largest folder is read without a shuffle.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        fold: Callable[[DataFrame], DataFrame],
        fan_in: int = 10,
        keys: Sequence[str] = (),
    ):
        if fan_in < 2:
            raise ValueError(f"fan_in must be at least 2, not {fan_in}")
        super().__init__(spark, path, schema)
        self.fold = fold
        self.fan_in = fan_in
        self.keys = list(keys)

    def merge(self, batch_name: str, rows: DataFrame, folded: bool = False) -> bool:
        """Merge ``rows`` into the table unless the batch is already committed. Return whether it was new.

        Set ``folded`` to skip a shuffle when the input already has one row per key.
        """
        is_new = self.append(batch_name, rows if folded else self.fold(rows))
        self._compact()
        return is_new

    def read(self) -> DataFrame:
        """Return one row per key, merged across all committed batches."""
        active = _get_active_commits(self._known(relist=True))
        if len(active) <= 1:
            return self._read(active)
        if self.keys:
            *others, largest = sorted(active, key=self._bytes)
            base_df = self._read([largest])
            delta_df = self._read(others)
            delta_keys = DimensionTable(
                delta_df.select(self.keys).distinct(), *self.keys
            )
            if delta_keys.small:
                unmatched_df, matched_df = (
                    lookup_join(base_df, broadcast(delta_keys.facts), self.keys, how)
                    for how in ("anti", "semi")
                )
                return unmatched_df.unionByName(self.fold(matched_df.union(delta_df)))
        return self.fold(self._read(active))

    def _bytes(self, commit: _Commit) -> int:
        return stored_bytes(self.spark, commit.folder)

    def _compact(self) -> None:
        """Compact from the oldest active commit that spans at most 1 / ``fan_in`` of the commits since its start."""
        commits = self._known()
        # A listing taken during a concurrent commit can include a later marker but miss an earlier one.
        if commits[-1].number >= len(commits):
            return
        active = _get_active_commits(commits)
        for index, oldest in enumerate(active):
            fan_in_reached = (
                oldest.span * self.fan_in <= len(commits) - oldest.covers_from
            )
            if fan_in_reached and self._bytes(oldest) <= self.fan_in * sum(
                map(self._bytes, active[index + 1 :])
            ):
                self._commit(
                    commits,
                    _COMPACTION,
                    self.fold(self._read(active[index:])),
                    oldest.covers_from,
                )
                return
