"""Lookback window operators that avoid processing a hot key in a single task.

`assign_positions` sorts all rows globally and splits them into blocks of bounded size. The other
operators run their windows within blocks and pass only a few rows per block across block boundaries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    lag,
    last,
    lead,
    max_by,
    monotonically_increasing_id,
    when,
)

from loadtally.functions.times import floor_to
from loadtally.operators.skew import Transform, get_skew_threshold, transform_by_key
from loadtally.sources.workspace import checkpoint

POSITION, BLOCK = "_position", "_block"


def with_previous_value(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[Column | str],
    output_col: str,
    value: Column,
    prepare: Transform = lambda df: df,
) -> DataFrame:
    """Add the last non-null ``value`` from preceding rows with the same key, or null if there is none.

    Regular keys use a plain window; only hot keys go through `assign_positions`. ``prepare`` must leave
    no ties in ``order_cols``, for example by deduplicating, and shares the window's shuffle.
    """

    def transform_regular(groups: DataFrame) -> DataFrame:
        window = (
            Window.partitionBy(*keys)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return prepare(groups).withColumn(
            output_col, last(value, ignorenulls=True).over(window)
        )

    def transform_skewed(groups: DataFrame) -> DataFrame:
        return with_last_non_null(
            assign_positions(prepare(groups), keys, order_cols), keys, output_col, value
        ).drop(POSITION, BLOCK)

    return transform_by_key(df, keys, transform_regular, transform_skewed)


def assign_positions(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[Column | str]
) -> DataFrame:
    """Add a `POSITION` that increases with ``order_cols`` within each key, and the `BLOCK` containing it.

    Keys must not be null, and ``order_cols`` must be unique within a key. The result is checkpointed
    so that all downstream consumers see the same positions.
    """
    ordered = df.orderBy(*keys, *order_cols).withColumn(
        POSITION, monotonically_increasing_id()
    )
    return checkpoint(ordered).withColumn(
        BLOCK, floor_to(POSITION, get_skew_threshold(df.sparkSession))
    )


def with_last_non_null(
    positioned_df: DataFrame, keys: Sequence[str], output_col: str, value: Column
) -> DataFrame:
    """Add the last non-null ``value`` from preceding rows with the same key, with unbounded lookback."""

    def last_preceding_value(partition_cols: Sequence[str], order_col: str) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return last(output_col, ignorenulls=True).over(window)

    block_keys = [*keys, BLOCK]
    df = positioned_df.withColumn(output_col, value)
    last_in_block = max_by(output_col, when(col(output_col).isNotNull(), col(POSITION)))
    carryover = (
        df.groupBy(*block_keys)
        .agg(last_in_block.alias(output_col))
        .select(*block_keys, last_preceding_value(keys, BLOCK).alias("_carried"))
        .filter(col("_carried").isNotNull())
    )
    previous_value = coalesce(last_preceding_value(block_keys, POSITION), "_carried")
    return (
        df.join(carryover, block_keys, "left")
        .withColumn(output_col, previous_value)
        .drop("_carried")
    )


def with_preceding_values(
    positioned_df: DataFrame,
    keys: Sequence[str],
    output_col: str,
    value: Column,
    num_rows: int,
) -> DataFrame:
    """Add an array of the non-null ``value`` entries from up to ``num_rows`` preceding rows with the same key."""
    block_window = Window.partitionBy(*keys, BLOCK).orderBy(POSITION)
    key_window = Window.partitionBy(*keys).orderBy(POSITION)
    flagged = positioned_df.withColumns(
        {
            "_opens": lag(POSITION, num_rows).over(block_window).isNull(),
            "_closes": lead(POSITION, num_rows).over(block_window).isNull(),
        }
    )
    within_block_df = flagged.withColumn(
        output_col, collect_list(value).over(block_window.rowsBetween(-num_rows, -1))
    )
    # The lookback for a block's first rows only needs boundary rows: the first or last rows of a block.
    boundary_df = flagged.filter(col("_opens") | col("_closes")).withColumn(
        output_col, collect_list(value).over(key_window.rowsBetween(-num_rows, -1))
    )
    return (
        within_block_df.filter(~col("_opens"))
        .unionByName(boundary_df.filter("_opens"))
        .drop("_opens", "_closes")
    )
