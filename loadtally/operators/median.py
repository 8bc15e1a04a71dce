"""Exact medians for groups of any size. For an even count, the median is the mean of the two middle values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, get, median, shiftright, sort_array

from loadtally.operators.sequence import BLOCK, POSITION, assign_positions
from loadtally.operators.skew import DimensionTable, Transform, transform_by_key
from loadtally.sources.workspace import checkpoint


def with_median(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    output_col: str,
    prepare: Transform = lambda df: df,
) -> DataFrame:
    """Add the group median of ``value_col`` to every row. Keys and values must not be null.

    Regular groups use a window. Skewed groups are never shuffled into one partition: their medians come
    from a distributed selection and are joined back, one row per hot key. ``prepare`` reduces each
    group beforehand, for example by deduplicating, and shares the window's shuffle.
    """

    def transform_regular(groups: DataFrame) -> DataFrame:
        return prepare(groups).withColumn(
            output_col, median(value_col).over(Window.partitionBy(*keys))
        )

    def transform_skewed(groups: DataFrame) -> DataFrame:
        prepared = checkpoint(prepare(groups))
        return DimensionTable(
            _select_medians(prepared, list(keys), value_col, output_col), *keys
        ).onto(prepared)

    return transform_by_key(df, keys, transform_regular, transform_skewed)


def _select_medians(
    df: DataFrame, keys: list[str], value_col: str, output_col: str
) -> DataFrame:
    """Compute each key's median by sorting distinct values into blocks and searching only the middle blocks."""
    count = col("_count")
    cumulative = col("_through")
    total = col("_total")
    contains_median = (2 * (cumulative - count) <= total) & (2 * cumulative >= total)
    value_counts = assign_positions(
        df.groupBy(*keys, value_col).agg(F.count("*").alias("_count")),
        keys,
        [value_col],
    )

    key_window = Window.partitionBy(*keys)
    median_blocks = (
        value_counts.groupBy(*keys, BLOCK)
        .agg(F.sum(count).alias("_count"))
        .withColumn("_through", F.sum(count).over(key_window.orderBy(BLOCK)))
        .withColumn("_total", F.sum(count).over(key_window))
        .filter(contains_median)
        .select(*keys, BLOCK, total, (cumulative - count).alias("_before"))
    )
    block_window = Window.partitionBy(*keys, BLOCK).orderBy(POSITION)
    return (
        value_counts.join(median_blocks, [*keys, BLOCK])
        .withColumn("_through", col("_before") + F.sum(count).over(block_window))
        .filter(contains_median)
        .groupBy(*keys)
        .agg(avg(value_col).alias(output_col))
    )


def array_median(values: Column) -> Column:
    """Return the median of a short, non-empty array."""
    ordered = sort_array(values)
    size = F.size(values)
    lower = get(ordered, shiftright(size - 1, 1))
    upper = get(ordered, shiftright(size, 1))
    return lower / 2 + upper / 2
