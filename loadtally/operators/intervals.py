"""Gap detection, concurrency and sessionization. Intervals are half-open: [``from_ms``, ``to_ms``).

Each operator aggregates a key's rows to one per time slice before ordering them. The size of a
per-key window is therefore bounded by the time range, not by the key's row count.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    greatest,
    inline,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    struct,
    when,
    zeroifnull,
)

from loadtally.functions.times import MINUTE_MS, floor_to
from loadtally.operators.skew import transform_by_key

# A slice holds about one row per millisecond at most, and a year has about 35,000 slices.
SLICE_MS = 15 * MINUTE_MS


def find_gaps(
    intervals: DataFrame, keys: Sequence[str], slice_ms: int = SLICE_MS
) -> DataFrame:
    """Return the uncovered ranges [``from_ms``, ``to_ms``) between each key's intervals.

    Intervals without a positive length are ignored. A gap occurs where an interval starts after all
    earlier ones have ended. Each slice is searched independently, given only the maximum end time of
    earlier slices.
    """

    def max_preceding_end(partition_cols: Sequence[str], order_col: str) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.max("to_ms").over(window)

    merged = _merge_at_anchors(intervals, keys).withColumn(
        "slice", floor_to("from_ms", slice_ms)
    )
    slices = merged.groupBy(*keys, "slice").agg(
        F.max("to_ms").alias("to_ms"), F.min("from_ms").alias("from_ms")
    )
    carryover = slices.withColumns(
        {"from_ms": col("from_ms") - 1, "to_ms": max_preceding_end(keys, "slice")}
    )
    return (
        merged.unionByName(carryover)
        .withColumn("reach_ms", max_preceding_end(["slice", *keys], "from_ms"))
        .filter(col("from_ms") > col("reach_ms"))
        .select(*keys, col("reach_ms").alias("from_ms"), col("from_ms").alias("to_ms"))
    )


def _merge_at_anchors(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge intervals that share an anchor into a single interval.

    An anchor is the interval's timestamp with the most trailing zero bits. Concurrent intervals usually
    share one, so partial aggregation shrinks a hot key before the shuffle.
    """
    aligned_ms = expr("to_ms & shiftleft(-1L, int(log2(from_ms ^ to_ms)))")
    return (
        intervals.filter(col("to_ms") > col("from_ms"))
        .groupBy(*keys, greatest("from_ms", aligned_ms).alias("anchor"))
        .agg(F.min("from_ms").alias("from_ms"), F.max("to_ms").alias("to_ms"))
        .drop("anchor")
    )


def compute_concurrency(
    intervals: DataFrame, keys: Sequence[str], identity: str, slice_ms: int = SLICE_MS
) -> DataFrame:
    """Compute concurrency statistics for each key's intervals.

    Returns per key: ``intervals``, the count; ``peak``, the maximum concurrency, first reached at
    ``peak_ms``; ``first_ms`` and ``last_ms``, the bounds of the covered span; and ``gap_ms``, the
    uncovered time within it. Intervals without a positive length are ignored, and duplicates are
    identified by the ``identity`` column and counted once.
    """
    slices = _summarize_slices(
        intervals.filter(col("to_ms") > col("from_ms")), keys, identity, slice_ms
    )
    window = Window.partitionBy(*keys).orderBy("slice")
    open_after = F.sum("change").over(window)
    with_offsets = slices.withColumns(
        {
            "open_before": open_after - col("change"),
            "previous_ms": lag("last_ms").over(window),
        }
    )

    gap_before = when(col("open_before") == 0, col("first_ms") - col("previous_ms"))
    gap_within = when(col("open_before") + col("lowest") == 0, col("low_ms"))
    peak = col("open_before") + col("highest")
    return with_offsets.groupBy(*keys).agg(
        F.sum("intervals").alias("intervals"),
        F.max(peak).alias("peak"),
        min_by("highest_ms", struct(-peak, "highest_ms")).alias("peak_ms"),
        F.min("first_ms").alias("first_ms"),
        F.max("last_ms").alias("last_ms"),
        F.sum(zeroifnull(gap_before) + zeroifnull(gap_within)).alias("gap_ms"),
    )


def _summarize_slices(
    intervals: DataFrame, keys: Sequence[str], identity: str, slice_ms: int
) -> DataFrame:
    """Explode intervals into endpoints and sweep each slice. Skewed slices are pre-aggregated per millisecond."""
    bounds = array(
        struct(
            col("from_ms").alias("at_ms"),
            lit(1).alias("change"),
            lit(1).alias("intervals"),
        ),
        struct(
            col("to_ms").alias("at_ms"),
            lit(-1).alias("change"),
            lit(0).alias("intervals"),
        ),
    )
    endpoints = intervals.select(*keys, identity, inline(bounds)).withColumn(
        "slice", floor_to("at_ms", slice_ms)
    )
    slice_keys = ["slice", *keys]

    def transform_regular(df: DataFrame) -> DataFrame:
        window = Window.partitionBy(*slice_keys).orderBy("at_ms", "change", identity)
        same_id, same_time = (
            lag(name).over(window) == col(name) for name in (identity, "at_ms")
        )
        return _sweep_slices(
            df.withColumn("copy", same_id & same_time).filter("copy IS NOT TRUE"),
            slice_keys,
            window,
        )

    def transform_skewed(df: DataFrame) -> DataFrame:
        by_timestamp = df.distinct().groupBy(*slice_keys, "at_ms")
        net_changes = by_timestamp.agg(
            F.sum("change").alias("change"), F.sum("intervals").alias("intervals")
        )
        return _sweep_slices(
            net_changes, slice_keys, Window.partitionBy(*slice_keys).orderBy("at_ms")
        )

    return transform_by_key(endpoints, slice_keys, transform_regular, transform_skewed)


def _sweep_slices(
    endpoints: DataFrame, slice_keys: Sequence[str], window: WindowSpec
) -> DataFrame:
    """Summarize each slice with a sweep line, measuring concurrency relative to the start of the slice.

    Absolute concurrency is never negative, so it can only be zero where the relative level is at its
    minimum. The time spent at that level is enough to find the gaps once the slices are combined.
    """
    level = F.sum("change").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    with_levels = endpoints.withColumns(
        {"level": level, "held_ms": lead("at_ms").over(window) - col("at_ms")}
    )
    level_stats = with_levels.groupBy(*slice_keys, "level").agg(
        F.sum("intervals").alias("intervals"),
        F.sum("change").alias("change"),
        F.min("at_ms").alias("first_ms"),
        F.max("at_ms").alias("last_ms"),
        F.sum("held_ms").alias("held_ms"),
    )
    return level_stats.groupBy(*slice_keys).agg(
        F.sum("intervals").alias("intervals"),
        F.sum("change").alias("change"),
        F.min("first_ms").alias("first_ms"),
        F.max("last_ms").alias("last_ms"),
        F.max("level").alias("highest"),
        max_by("first_ms", "level").alias("highest_ms"),
        F.min("level").alias("lowest"),
        min_by("held_ms", "level").alias("low_ms"),
    )


def sessionize(
    buckets: DataFrame, key: str, gap_ms: int, output_col: str, label: Column
) -> DataFrame:
    """Group each key's time buckets into sessions and tag each with the ``label`` of its session's first bucket.

    A bucket aggregates one key's events within one period of ``gap_ms``, from ``first_ms`` to ``last_ms``.
    Those events always belong to the same session, so session boundaries only fall between buckets.
    """
    window = Window.partitionBy(key).orderBy("first_ms")
    is_same_session = col("first_ms") - lag("last_ms").over(window) <= gap_ms
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    with_start_labels = buckets.withColumn(
        output_col, when(is_same_session, None).otherwise(label)
    )
    return with_start_labels.withColumn(
        output_col, last(output_col, ignorenulls=True).over(running_window)
    )
