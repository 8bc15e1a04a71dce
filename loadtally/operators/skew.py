"""Skewed key detection and skew-aware joins."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)

from loadtally.functions.columns import row_fingerprint
from loadtally.sources.readers import create_dataframe
from loadtally.sources.workspace import checkpoint_and_measure

GROUP_ROWS_SETTING = "spark.loadtally.groupRows"
DEFAULT_GROUP_ROWS = 50_000
TASK_ROWS_SETTING = "spark.loadtally.taskRows"
DEFAULT_TASK_ROWS = 500_000
BROADCAST_BYTES_SETTING = "spark.loadtally.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 1024 * 1024

# Maximum number of skewed keys to broadcast. Larger sets use a shuffle join.
MAX_HEAVY_KEYS = 20_000
_NUM_BUCKETS = 4 * MAX_HEAVY_KEYS

KEY_ROW_COUNT_COLUMN = "_key_rows"

Transform = Callable[[DataFrame], DataFrame]


def get_skew_threshold(spark: SparkSession) -> int:
    """Return the row count above which a key is considered skewed and is split across tasks."""
    return int(spark.conf.get(GROUP_ROWS_SETTING, str(DEFAULT_GROUP_ROWS)))


def find_skewed_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the keys that exceed the skew threshold, with their row counts in `KEY_ROW_COUNT_COLUMN`.

    Triggers a job that reads only the key columns and counts rows in a fixed number of hash buckets.
    A bucket's count is an upper bound for its keys, so exact counts are needed only for buckets above
    the threshold. Returns None if there are no such buckets. A small result gets a broadcast hint.
    """
    return _find_skewed_keys_and_total(rows, keys)[0]


def _find_skewed_keys_and_total(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame | None, int]:
    """Return the result of `find_skewed_keys` and the total row count from the same pass."""
    bucketed = rows.select(
        *keys, pmod(xxhash64(*keys), lit(_NUM_BUCKETS)).alias("_bucket")
    )
    threshold = get_skew_threshold(rows.sparkSession)
    large_buckets_agg = collect_list(when(col("count") > threshold, col("_bucket")))
    large_buckets, total_rows = (
        bucketed.groupBy("_bucket")
        .count()
        .agg(large_buckets_agg, zeroifnull(F.sum("count")))
        .first()
    )
    if not large_buckets:
        return None, total_rows
    bucket_rows = [(bucket,) for bucket in large_buckets]
    candidates = bucketed.join(
        broadcast(create_dataframe(rows.sparkSession, bucket_rows, "_bucket bigint")),
        "_bucket",
    )
    key_counts = candidates.groupBy(*keys).agg(count("*").alias(KEY_ROW_COUNT_COLUMN))
    skewed_keys, num_skewed_keys = checkpoint_and_measure(
        key_counts.filter(col(KEY_ROW_COUNT_COLUMN) > threshold)
    )
    return (
        broadcast(skewed_keys) if num_skewed_keys <= MAX_HEAVY_KEYS else skewed_keys
    ), total_rows


def transform_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    transform: Transform,
    skew_transform: Transform | None = None,
) -> DataFrame:
    """Apply a multi-step ``transform`` that processes each key independently.

    Non-skewed keys are repartitioned once, so steps that group by them need no further shuffle. Rows with
    skewed keys are not repartitioned. They go to ``skew_transform`` (default: ``transform``), where
    each aggregation does a map-side combine before its own shuffle.

    All steps hold their task's rows at the same time, so the partition count scales with the row count.
    """
    skewed_keys, total_rows = _find_skewed_keys_and_total(rows, keys)
    if skewed_keys is None:
        return transform(_repartition_by_key(rows, keys, total_rows))
    non_skewed_rows, skewed_rows = (
        lookup_join(rows, skewed_keys, keys, how) for how in ("left_anti", "left_semi")
    )
    return transform(
        _repartition_by_key(non_skewed_rows, keys, total_rows)
    ).unionByName((skew_transform or transform)(skewed_rows))


def _repartition_by_key(
    rows: DataFrame, keys: Sequence[str], total_rows: int
) -> DataFrame:
    """Repartition by key, sized for up to ``total_rows`` rows. AQE does not coalesce an explicit partition count."""
    conf = rows.sparkSession.conf
    num_partitions = math.ceil(
        total_rows / int(conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    )
    if num_partitions <= 1:
        return rows.repartition(*keys)
    return rows.repartition(
        max(num_partitions, int(conf.get("spark.sql.shuffle.partitions"))), *keys
    )


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to ``lookup``, which has one row per key, using null-safe equality.

    Spark broadcasts the lookup table if it turns out to be small. Otherwise the null-safe comparison gives
    each side its own shuffle, which adaptive query execution (AQE) needs to split a skewed
    partition. AQE cannot split a plain join adjacent to an aggregation on the same key.
    """
    key_aliases = {key: f"_fact_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return rows.join(lookup.withColumnsRenamed(key_aliases), join_conditions, how).drop(
        *key_aliases.values()
    )


def salted_join(
    rows: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Run a null-safe inner or left join, salting the skewed keys of ``rows`` to spread them across tasks.

    Only the rows of ``right`` with those keys are replicated. If given, ``sized_by`` is used for skew
    detection; it should be an upstream version of ``rows`` that is cheaper to compute.
    """
    skewed_keys = find_skewed_keys(rows if sized_by is None else sized_by, keys)
    if skewed_keys is None:
        return lookup_join(rows, right, keys, how)

    salts_per_skewed_key = least(
        ceil(col(KEY_ROW_COUNT_COLUMN) / get_skew_threshold(rows.sparkSession)),
        lit(MAX_HEAVY_KEYS),
    )
    skewed_keys = skewed_keys.select(*keys, salts_per_skewed_key.alias("_salt"))
    num_salts = coalesce("_salt", lit(1))
    salted_left = lookup_join(rows, skewed_keys, keys).withColumn(
        "_salt", pmod(row_fingerprint(rows.schema), num_salts)
    )
    replicated_right = lookup_join(right, skewed_keys, keys).withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return lookup_join(salted_left, replicated_right, [*keys, "_salt"], how).drop(
        "_salt"
    )


class DimensionTable:
    """A lookup table with one row per key, checkpointed and sized once, for left joins onto large unaggregated tables.

    Uses a broadcast join if the table is within the broadcast threshold, and `salted_join` otherwise.
    """

    def __init__(self, lookup: DataFrame, *keys: str):
        self.keys = list(keys)
        self.facts, size_bytes = checkpoint_and_measure(
            lookup, F.sum(octet_length(to_json(struct("*"))))
        )
        broadcast_threshold = lookup.sparkSession.conf.get(
            BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)
        )
        self.small = size_bytes <= int(broadcast_threshold)

    def onto(self, rows: DataFrame, sized_by: DataFrame | None = None) -> DataFrame:
        """Left join the dimension columns onto ``rows``, with nulls for unmatched keys."""
        if self.small:
            return lookup_join(rows, broadcast(self.facts), self.keys)
        return salted_join(rows, self.facts, self.keys, "left", sized_by)
