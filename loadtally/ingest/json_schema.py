"""Schema inference and daily schema drift detection for a raw JSON feed.

Every line containing a single JSON object is scanned, because sampling could miss rare fields.
"""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    min_by,
    regexp_extract,
    struct,
    when,
)

from loadtally.functions.json_lines import (
    as_text,
    field_names,
    field_value,
    value_kind,
    with_json_fields,
)
from loadtally.ingest.json_feed import FEED_OBJECTS_SQL
from loadtally.sources.readers import create_dataframe
from loadtally.sources.tables import read_table
from loadtally.sources.workspace import checkpoint

_DATE_FOLDER_PATTERN = r"(?:\A|/)([0-9]{4}-[0-9]{2}-[0-9]{2})/"


def infer_fields(lines_df: DataFrame) -> DataFrame:
    """Return each top-level field's inferred type, occurrence count, null count and first file.

    Mixed integers and doubles widen to double. Other mixed types and all-null fields fall back to string.
    """
    data_type = (
        when(F.min("kind") == F.max("kind"), F.min("kind"))
        .when(bool_and(col("kind").isin("bigint", "double")), "double")
        .otherwise("string")
    )
    return (
        _count_kinds(lines_df, "file_name")
        .groupBy("field")
        .agg(
            data_type.alias("data_type"),
            F.sum("lines").alias("lines_present"),
            F.sum(when(col("kind").isNull(), col("lines")).otherwise(0)).alias(
                "lines_null"
            ),
            F.min("file_name").alias("first_file"),
        )
    )


def detect_schema_drift(lines_df: DataFrame) -> DataFrame:
    """Return the fields ``added``, ``removed`` or ``retyped`` in each daily delivery relative to the previous one.

    A delivery is the set of files under a yyyy-MM-dd directory. A field's daily type is its most frequent
    value type, so a few bad lines are not reported as drift. All-null fields are treated as absent.
    """
    dated_df = lines_df.withColumn(
        "day", regexp_extract("file_name", _DATE_FOLDER_PATTERN, 1).try_cast("date")
    )
    most_common_type = min_by("kind", struct(-col("lines"), "kind")).alias("data_type")
    daily_types_df = checkpoint(
        _count_kinds(dated_df, "day")
        .dropna()
        .groupBy("day", "field")
        .agg(most_common_type)
    )

    # Only one value per calendar day is collected to the driver, regardless of feed size.
    days = sorted(row.day for row in daily_types_df.select("day").distinct().collect())
    day_pairs_df = create_dataframe(
        lines_df.sparkSession, list(pairwise(days)), "day date, next_day date"
    )
    previous_df = daily_types_df.join(day_pairs_df, "day").select(
        "next_day", "field", "data_type"
    )
    current_df = daily_types_df.filter(~col("day").isin(days[:1]))

    old_type = col("previous_type")
    new_type = col("data_type")
    change = (
        when(old_type.isNull(), "added")
        .when(new_type.isNull(), "removed")
        .when(old_type != new_type, "retyped")
    )
    return (
        current_df.join(
            previous_df.toDF("day", "field", "previous_type"), ["day", "field"], "full"
        )
        .select("day", "field", change.alias("change"), old_type, new_type)
        .dropna(subset="change")
    )


def _count_kinds(lines_df: DataFrame, group_col: str) -> DataFrame:
    """Count lines per ``group_col``, ``field`` and value type (``kind``), which is null for JSON nulls."""
    return (
        with_json_fields(lines_df, "line", "_fields")
        .withColumn("field", field_names(col("_fields")))
        .withColumn("value", field_value(col("_fields"), col("field")))
        .groupBy(group_col, "field", value_kind(col("value")).alias("kind"))
        .agg(count("*").alias("lines"))
        .withColumn("field", as_text(col("field")))
    )


def query_json_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `infer_fields` on ``feed_lines``."""
    return infer_fields(read_table(spark, data_dir, "feed_lines"))


def query_json_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `detect_schema_drift` on ``feed_lines``."""
    return detect_schema_drift(read_table(spark, data_dir, "feed_lines"))


FIELD_KINDS_SQL = f"""(
    SELECT DISTINCT ON (line_id, entry.key) file_name, entry.key AS field, entry.value,
        CASE WHEN entry.type IN ('BIGINT', 'UBIGINT') AND try_cast(entry.value::VARCHAR AS BIGINT) IS NOT NULL
             THEN 'bigint'
             WHEN entry.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'double'
             WHEN entry.type = 'OBJECT' THEN 'struct'
             WHEN entry.type = 'VARCHAR' THEN 'string'
             WHEN entry.type <> 'NULL' THEN lower(entry.type) END AS kind
    FROM {FEED_OBJECTS_SQL}, json_each(doc) AS entry ORDER BY entry.id)"""

INFERRED_FIELDS_SQL = f"""
SELECT field,
       CASE WHEN count(DISTINCT kind) = 1 THEN min(kind)
            WHEN bool_and(kind IN ('bigint', 'double')) THEN 'double' ELSE 'string' END AS data_type,
       count(*) AS lines_present, count(*) - count(kind) AS lines_null, min(file_name) AS first_file
FROM {FIELD_KINDS_SQL} GROUP BY field
"""

SCHEMA_DRIFT_SQL = rf"""
WITH daily AS (
    SELECT day, field, first(kind ORDER BY n DESC, kind) AS data_type
    FROM (SELECT try_cast(regexp_extract('/' || file_name, '/(\d\d\d\d-\d\d-\d\d)/', 1) AS DATE) AS day,
                 field, kind, count(*) AS n
          FROM {FIELD_KINDS_SQL} GROUP BY ALL)
    WHERE day IS NOT NULL AND kind IS NOT NULL GROUP BY ALL
), grid AS (SELECT field, unnest((SELECT list(DISTINCT day) FROM daily)) AS day FROM daily GROUP BY field)
SELECT day, field,
       CASE WHEN previous_type IS NULL THEN 'added' WHEN data_type IS NULL THEN 'removed' ELSE 'retyped' END AS change,
       previous_type, data_type
FROM (SELECT *, lag(data_type) OVER (PARTITION BY field ORDER BY day) AS previous_type
      FROM grid LEFT JOIN daily USING (field, day))
WHERE day > (SELECT min(day) FROM daily) AND previous_type IS DISTINCT FROM data_type
"""
