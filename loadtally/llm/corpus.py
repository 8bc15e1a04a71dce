"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable
from itertools import accumulate

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    try_divide,
    xxhash64,
)

from loadtally.llm.arrays import use_system_memory_pool
from loadtally.operators.skew import DimensionTable
from loadtally.sources.readers import create_dataframe
from loadtally.sources.workspace import get_input_files, stored_bytes

_REPARTITION_BYTES_PER_CORE = 4 << 20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
# The JVM rounds buffer sizes up to a power of two, so stay just below that boundary.
_BATCH_BYTES = 900_000


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return coalesce(make_valid_utf8("text"), lit("")).alias("text")


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, is ``fold``. False for null IDs."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition across all cores if the input is a few small files. Larger inputs are returned unchanged."""
    spark = df.sparkSession
    files = get_input_files(df)
    cores = spark.sparkContext.defaultParallelism
    is_small = (
        0 < len(files) < cores
        and sum(stored_bytes(spark, file) for file in files)
        <= cores * _REPARTITION_BYTES_PER_CORE
    )
    return df.repartition(cores) if is_small else df


def prepare_for_udf(df: DataFrame) -> DataFrame:
    """Apply `repartition_if_small` before a Python UDF and lower the session's Arrow batch size unless already set.

    Spark's default batches are 70 times as large, and both the JVM and the Python worker hold several copies of each.
    """
    if df.sparkSession.conf.get(_BATCH_BYTES_SETTING, None) is None:
        df.sparkSession.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)
    return repartition_if_small(df)


def make_batch_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Wrap ``func`` as a scalar Arrow UDF. It must return one result per input value."""

    def apply(values: pa.Array) -> pa.Array:
        use_system_memory_pool()
        return func(values)

    return arrow_udf(apply, return_type)


def prefilter_sample(
    df: DataFrame, id_column: str, sample_size: int, total_rows: Column | int
) -> DataFrame:
    """Keep about ``2 * sample_size`` of ``total_rows`` rows: those whose IDs have the lowest ``xxhash64``.

    Sample from this result. Sampling the full input would collect every partition's top rows in a single task.
    """
    fraction = try_divide(lit(2 * sample_size + 50), lit(total_rows))
    return df.filter(xxhash64(id_column) / 2.0**64 + 0.5 <= fraction)


def deterministic_sample(df: DataFrame, id_column: str, sample_size: int) -> DataFrame:
    """Return a reproducible hash-based sample of at most ``sample_size`` rows."""
    return (
        prefilter_sample(df, id_column, sample_size, df.count())
        .orderBy(xxhash64(id_column))
        .limit(sample_size)
    )


def filter_by_keys(
    df: DataFrame, keys_df: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Return the rows that match ``keys_df``, or the unmatched rows if ``how`` is ``left_anti``.

    The keys are materialized and their size is measured. If they fit the broadcast threshold, ``df`` is not shuffled.
    """
    key_table = DimensionTable(keys_df, *keys_df.columns)
    return df.join(
        F.broadcast(key_table.facts) if key_table.small else key_table.facts,
        keys_df.columns,
        how,
    )


def cache_per_worker[T](spark: SparkSession, value: T) -> Callable[[], T]:
    """Broadcast ``value`` and return a getter that deserializes it once per worker and reuses it across tasks."""
    broadcast = spark.sparkContext.broadcast({"pickled": cloudpickle.dumps(value)})

    def get_cached_value() -> T:
        if "copy" not in broadcast.value:
            broadcast.value["copy"] = cloudpickle.loads(broadcast.value["pickled"])
        return broadcast.value["copy"]

    return get_cached_value


def shard_offsets(df: DataFrame, size_expr: Column) -> DataFrame:
    """Return (``shard``, ``shard_start``), where the start is the aggregate ``size_expr`` summed over preceding shards.

    A shard is a shuffle partition, so the result has at most ``spark.sql.shuffle.partitions`` rows.
    """
    shard_sizes = dict(sorted(df.groupBy("shard").agg(size_expr).collect()))
    offsets = list(zip(shard_sizes, accumulate(shard_sizes.values(), initial=0)))
    return create_dataframe(df.sparkSession, offsets, "shard int, shard_start bigint")
