"""Load raw JSON lines against a declared schema, quarantining malformed and invalid lines."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, when

from loadtally.functions.json_lines import (
    IS_JSON_OBJECT_SQL,
    as_boolean,
    as_date,
    as_integer,
    as_number,
    as_text,
    field_value,
    with_json_fields,
)
from loadtally.ingest.load import Load, LoadReport
from loadtally.sources.tables import read_table
from loadtally.sources.workspace import make_unique_path
from loadtally.sources.writers import PathSink

LOADED = "loaded"
INVALID = "invalid"
MALFORMED = "malformed"

_LINE_COLUMNS = ("line_id", "file_name", "line", "status")
_READERS = {
    "string": as_text,
    "bigint": as_integer,
    "double": as_number,
    "boolean": as_boolean,
    "date": as_date,
}


@dataclass(frozen=True)
class JsonField:
    """A top-level field to load. ``name`` is case-sensitive; a ``required`` field must not be null."""

    name: str
    type: str
    required: bool = False

    def __post_init__(self) -> None:
        if self.type not in _READERS:
            raise ValueError(
                f"type must be one of {', '.join(_READERS)}, not {self.type!r}"
            )
        if self.name.lower() in _LINE_COLUMNS:
            raise ValueError(
                f"the column name {self.name!r} is taken by the line itself"
            )


FEED_FIELDS = (
    JsonField("id", "bigint", required=True),
    JsonField("name", "string"),
    JsonField("amount", "double"),
    JsonField("day", "date"),
)


def validate_lines(lines_df: DataFrame, fields: Sequence[JsonField]) -> DataFrame:
    """Validate each (``line_id``, ``file_name``, ``line``) row and add a ``status`` column.

    A line is malformed unless it is exactly one JSON object, and invalid if a field violates the schema.
    Types are not coerced: a quoted number is a string. Valid rows get their typed fields in place of
    ``line``; rejected rows keep it unchanged.
    """
    raw_cols = {}
    typed_cols = {}
    is_valid = lit(True)
    for index, field in enumerate(fields):
        raw_cols[f"_raw{index}"] = field_value(col("_fields"), field.name)
        typed_cols[f"_typed{index}"] = _READERS[field.type](col(f"_raw{index}"))
        is_allowed_null = lit(False) if field.required else col(f"_raw{index}").isNull()
        is_valid &= col(f"_typed{index}").isNotNull() | is_allowed_null
    status = (
        when(col("_fields").isNull(), MALFORMED)
        .when(is_valid, LOADED)
        .otherwise(INVALID)
    )

    is_loaded = col("status") == LOADED
    return (
        with_json_fields(lines_df, "line", "_fields")
        .withColumns(raw_cols)
        .withColumns(typed_cols)
        .withColumn("status", status)
        .select(
            "line_id",
            "file_name",
            "status",
            when(~is_loaded, col("line")).alias("line"),
            *(
                when(is_loaded, col(column)).alias(field.name)
                for field, column in zip(fields, typed_cols)
            ),
        )
    )


class JsonLanding:
    """A landing directory for a JSON feed's typed records and quarantined lines.

    Both are partitions of a single write, so each line is parsed once and they are committed together.
    """

    def __init__(self, spark: SparkSession, path: str, fields: Sequence[JsonField]):
        self.spark = spark
        self.path = path
        self.fields = fields

    def load(self, lines_df: DataFrame, mode: str = "error") -> LoadReport:
        """Validate and write ``lines_df``. The ``loaded`` and ``quarantined`` measures sum to the record count."""
        is_loaded = col("status") == LOADED
        return Load(
            read=lambda spark: validate_lines(lines_df, self.fields),
            write=PathSink(self.path, mode=mode, partition_by=["status"]),
            measures={
                "loaded": count_if(is_loaded),
                "quarantined": count_if(~is_loaded),
            },
            name="json-feed",
        ).run(self.spark)

    def read(self) -> DataFrame:
        """Read all written rows, as produced by `validate_lines`."""
        fields_ddl = ", ".join(f"`{field.name}` {field.type}" for field in self.fields)
        schema = f"line_id bigint, file_name string, line string, {fields_ddl}, status string"
        return self.spark.read.schema(schema).parquet(self.path)

    def records(self) -> DataFrame:
        """Return the valid, typed records."""
        return (
            self.read()
            .filter(col("status") == LOADED)
            .drop("file_name", "line", "status")
        )

    def quarantine(self) -> DataFrame:
        """Return the quarantined lines with their source location and status."""
        return self.read().filter(col("status") != LOADED).select(*_LINE_COLUMNS)


def query_ingest_json_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ``feed_lines`` and return each line's status and typed fields."""
    landing = JsonLanding(spark, make_unique_path(spark, "json-feed"), FEED_FIELDS)
    landing.load(read_table(spark, data_dir, "feed_lines"))
    return landing.read().select(
        "line_id", "status", *(field.name for field in FEED_FIELDS)
    )


FEED_OBJECTS_SQL = (
    f"(SELECT *, CASE WHEN {IS_JSON_OBJECT_SQL} THEN line END AS doc FROM feed_lines)"
)

LINE_STATUS_SQL = rf"""
WITH typed AS (
    SELECT line_id, doc,
        CASE WHEN json_type(doc, '$.id') IN ('BIGINT', 'UBIGINT')
             THEN try_cast(doc ->> '$.id' AS BIGINT) END AS id,
        CASE WHEN json_type(doc, '$.name') = 'VARCHAR' THEN doc ->> '$.name' END AS name,
        CASE WHEN json_type(doc, '$.amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
             THEN try_cast(doc ->> '$.amount' AS DOUBLE) END AS amount,
        CASE WHEN regexp_full_match(doc ->> '$.day', '\d\d\d\d-\d\d-\d\d') AND (doc ->> '$.day') >= '0001'
             THEN try_cast(doc ->> '$.day' AS DATE) END AS day
    FROM {FEED_OBJECTS_SQL}
), checked AS (
    SELECT *, id IS NOT NULL
        AND (name IS NULL) = ((doc ->> '$.name') IS NULL)
        AND (amount IS NULL) = ((doc ->> '$.amount') IS NULL)
        AND (day IS NULL) = ((doc ->> '$.day') IS NULL) AS fits
    FROM typed
)
SELECT line_id, CASE WHEN doc IS NULL THEN 'malformed' WHEN fits THEN 'loaded' ELSE 'invalid' END AS status,
       if(fits, id, NULL) AS id, if(fits, name, NULL) AS name,
       if(fits, amount, NULL) AS amount, if(fits, day, NULL) AS day
FROM checked
"""
