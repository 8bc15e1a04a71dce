"""Row-level reconciliation of source and target. Matching row counts alone do not prove the data is equal."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    broadcast,
    col,
    count_if,
    greatest,
    lit,
    pmod,
    struct,
    zeroifnull,
)

from loadtally.functions.columns import named, row_fingerprint
from loadtally.ingest.load import Load
from loadtally.sources.readers import PathSource
from loadtally.sources.tables import table_path
from loadtally.sources.workspace import checkpoint_and_measure, make_unique_path
from loadtally.sources.writers import PathSink

_NUM_BUCKETS = 16_384


class TableComparison:
    """Compares two tables as multisets of rows, using the columns of ``source_df``. No key is required.

    A single scan of each table sums the row fingerprints into a fixed number of buckets, so matching
    tables need no row-level shuffle. Rows are compared individually only in buckets whose sums differ.
    """

    def __init__(self, source_df: DataFrame, target_df: DataFrame):
        row = struct(*map(named, source_df.columns)).alias("row")
        fingerprint = row_fingerprint(source_df.schema).alias("fingerprint")
        self._rows = (
            source_df.select(row, fingerprint, lit(-1).alias("side"))
            .union(target_df.select(row, fingerprint, lit(1)))
            .withColumn("bucket", pmod("fingerprint", lit(_NUM_BUCKETS)))
        )
        buckets_df = self._rows.groupBy("bucket").agg(
            count_if(col("side") < 0).alias("source_rows"),
            count_if(col("side") > 0).alias("landed_rows"),
            (F.sum(col("fingerprint").cast("decimal(20, 0)") * col("side")) != 0).alias(
                "differs"
            ),
        )
        self._buckets, mismatched_bucket_count = checkpoint_and_measure(
            buckets_df, count_if("differs")
        )
        self.equal = mismatched_bucket_count == 0

    def differences(self) -> DataFrame:
        """Return each ``row`` whose count differs. ``surplus`` is the target count minus the source count."""
        candidates_df = self._rows.join(
            broadcast(self._buckets.filter("differs")), "bucket", "left_semi"
        )
        return (
            candidates_df.filter(lit(not self.equal))
            .groupBy("fingerprint")
            .agg(any_value("row").alias("row"), F.sum("side").alias("surplus"))
            .filter(col("surplus") != 0)
            .drop("fingerprint")
        )

    def summary(self) -> DataFrame:
        """Return one row of source, target, missing and extra row counts. A changed row is both missing and extra."""
        surplus, zero = col("surplus"), lit(0)
        counts = {
            "source_rows": col("source_rows"),
            "landed_rows": col("landed_rows"),
            "missing_rows": greatest(-surplus, zero),
            "extra_rows": greatest(surplus, zero),
        }
        combined_df = self._buckets.unionByName(
            self.differences().select(surplus), allowMissingColumns=True
        )
        return combined_df.agg(
            *(zeroifnull(F.sum(count)).alias(name) for name, count in counts.items())
        )


def verify_load(
    spark: SparkSession, source: PathSource, sink: PathSink
) -> TableComparison:
    """Compare a load's target data with its source data."""
    source_df = source(spark)
    return TableComparison(source_df, sink.source(source_df.schema)(spark))


def query_ingest_verified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ``feed_records`` into Avro files and verify every value against the source."""
    source = PathSource(table_path(data_dir, "feed_records"))
    sink = PathSink(make_unique_path(spark, "feed"), "avro")
    Load(source, sink).run(spark)
    return verify_load(spark, source, sink).summary()


def query_stored_copy_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, duplicated or changed rows in the previously loaded ``feed_copy`` against ``feed_records``."""
    source_path, target_path = (
        table_path(data_dir, name) for name in ("feed_records", "feed_copy")
    )
    return verify_load(spark, PathSource(source_path), PathSink(target_path)).summary()


COPY_DIFFERENCES_SQL = """
WITH source AS (SELECT * REPLACE (list_sort(map_entries(attrs)) AS attrs) FROM feed_records),
landed AS (SELECT * REPLACE (list_sort(map_entries(attrs)) AS attrs) FROM feed_copy)
SELECT (SELECT count(*) FROM source) AS source_rows, (SELECT count(*) FROM landed) AS landed_rows,
       (SELECT count(*) FROM (FROM source EXCEPT ALL FROM landed)) AS missing_rows,
       (SELECT count(*) FROM (FROM landed EXCEPT ALL FROM source)) AS extra_rows
"""

FAITHFUL_COPY_SQL = """
SELECT count(*) AS source_rows, count(*) AS landed_rows, 0::BIGINT AS missing_rows, 0::BIGINT AS extra_rows
FROM feed_records
"""
