"""Fixed-size, mergeable sketches."""

from pyspark.sql import Column
from pyspark.sql.functions import col, hll_sketch_agg, when, xxhash64

# 2 ** 14 registers: 16 kB at most, and a standard error of 0.8%.
_LOG_REGISTERS = 14


def distinct_sketch(column: str, *other_cols: str) -> Column:
    """Build a HyperLogLog sketch of distinct value combinations, skipping rows where ``column`` is null.

    Values are hashed first because the sketch supports few types natively and ignores empty strings.
    """
    return hll_sketch_agg(
        when(col(column).isNotNull(), xxhash64(column, *other_cols)), _LOG_REGISTERS
    )
