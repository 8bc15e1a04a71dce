"""SCD Type 2 history: every record version with its validity period, including those an upsert would overwrite."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, struct

from loadtally.operators.sequence import with_previous_value
from loadtally.sources.tables import read_table


def record_history(
    df: DataFrame, key_col: str, time_col: str, version_id_col: str
) -> DataFrame:
    """Deduplicate versions and add ``valid_until`` (the next version's ``time_col``) and ``is_current``.

    Versions are ordered by ``time_col``, nulls first, then by ``version_id_col``. Rows with the same key
    and version ID are duplicates. Rows with a null ``key_col`` are dropped. The current versions are
    the rows that an `UpsertTable` would contain.
    """
    keyed_df = df.filter(col(key_col).isNotNull())
    newest_first = [desc(time_col), desc(version_id_col)]

    def deduplicate(versions_df: DataFrame) -> DataFrame:
        return versions_df.dropDuplicates([key_col, version_id_col])

    return (
        with_previous_value(
            keyed_df,
            [key_col],
            newest_first,
            "_next",
            struct(time_col),
            prepare=deduplicate,
        )
        .withColumns(
            {"valid_until": col("_next")[time_col], "is_current": col("_next").isNull()}
        )
        .drop("_next")
    )


def query_record_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `record_history` on the names and amounts in ``feed_records``."""
    feed_df = read_table(spark, data_dir, "feed_records").select(
        "record_id", "row_id", "name", "amount", "updated_at"
    )
    return record_history(feed_df, "record_id", "updated_at", "row_id")


RECORD_HISTORY_SQL = """
SELECT *, lead(updated_at) OVER history AS valid_until, lead(row_id) OVER history IS NULL AS is_current
FROM (SELECT DISTINCT record_id, row_id, name, amount, updated_at FROM feed_records WHERE record_id IS NOT NULL)
WINDOW history AS (PARTITION BY record_id ORDER BY updated_at NULLS FIRST, row_id)
"""
