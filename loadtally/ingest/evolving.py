"""Schema evolution for schemaless JSON deliveries: columns are added and types widened as the feed changes.

Each field is stored in one Parquet column per observed type, such as ``bigint_amount`` and ``double_amount``.
On read, these are coalesced into a single column of the widest type. Adding a field or widening a type therefore
never rewrites an earlier delivery, and no value is converted more than once.
"""

import re
from collections import defaultdict
from functools import cache, partial
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    lit,
    regexp_extract,
    struct,
    try_parse_json,
    when,
)

from loadtally.functions import json_lines
from loadtally.functions.json_lines import (
    field_names,
    field_value,
    value_kind,
    with_json_fields,
)
from loadtally.ingest.json_feed import FEED_OBJECTS_SQL
from loadtally.ingest.json_schema import FIELD_KINDS_SQL, INFERRED_FIELDS_SQL
from loadtally.ingest.load import Load, LoadReport
from loadtally.sources.stored import BatchTable
from loadtally.sources.tables import read_table
from loadtally.sources.workspace import make_unique_path

# A delivery that exceeds this limit is using field names as data and needs a map column instead.
MAX_COLUMNS = 10_000

_NESTED = ("array", "struct")
_READERS = {
    "bigint": json_lines.as_integer,
    "double": json_lines.as_number,
    "boolean": json_lines.as_boolean,
    "string": json_lines.as_text,
    **dict.fromkeys(_NESTED, json_lines.as_json),
}


class EvolvingTable:
    """A table with one row per single-object JSON line, duplicates included. Other lines are quarantined unchanged."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.table = BatchTable(
            spark, path, "delivery string, bad_line string", more_columns=True
        )
        # Cache column expressions: they are slow to build and most recur in every delivery.
        self._stored_value = cache(partial(_stored_value, col("fields")))

    def load(self, delivery: str, lines_df: DataFrame) -> LoadReport:
        """Append the ``line`` column as one delivery, unless that delivery is already loaded.

        The report's ``records`` counts all lines; its ``quarantined`` measure counts the malformed ones.
        """
        parsed_df = with_json_fields(
            lines_df.select("line").fillna(""), "line", "fields"
        )
        fields = col("fields")
        names_df = parsed_df.withColumn("name", field_names(fields))
        kind = coalesce(value_kind(field_value(fields, col("name"))), lit("null"))
        columns = (
            names_df.select(json_lines.as_text(col("name")), kind)
            .distinct()
            .limit(MAX_COLUMNS + 1)
            .collect()
        )
        if len(columns) > MAX_COLUMNS:
            raise ValueError(
                f"the delivery {delivery!r} needs more than {MAX_COLUMNS} columns"
            )

        batch_df = parsed_df.select(
            lit(delivery).alias("delivery"),
            when(fields.isNull(), col("line")).alias("bad_line"),
            *(self._stored_value(field, kind) for field, kind in sorted(columns)),
        )
        measures = {"quarantined": count("bad_line")}
        # The prefix prevents delivery names from colliding with the table's internal batch names.
        load = Load(
            lambda spark: batch_df,
            lambda df: self.table.append(f"d{delivery}", df),
            measures=measures,
        )
        return load.run(self.spark)

    def data_types(self) -> dict[str, str]:
        """Return each field's type: its only observed type, double for mixed numeric types, otherwise string."""
        return {
            field: _widest_type(kinds)
            for field, kinds in _parse_field_kinds(self.table.read()).items()
        }

    def read(self) -> DataFrame:
        """Return ``_delivery`` and one column per field, with arrays and structs as variants.

        Values widened to string are rendered as JSON text. To select fields that differ only in case,
        set ``spark.sql.caseSensitive``.
        """
        df = self.table.read()
        fields = [
            _coalesce_typed_columns(field, kinds).alias(field)
            for field, kinds in _parse_field_kinds(df).items()
        ]
        return df.filter("bad_line IS NULL").select(
            col("delivery").alias("_delivery"), *fields
        )

    def quarantined(self) -> DataFrame:
        """Return each quarantined ``line`` with its ``delivery``."""
        return (
            self.table.read()
            .filter("bad_line IS NOT NULL")
            .select("delivery", col("bad_line").alias("line"))
        )

    def describe(self) -> DataFrame:
        """Profile fields per delivery: ``data_type``, ``records``, ``filled`` (non-null count), numeric ``total``."""
        types = self.data_types()
        df = self.read().toDF(
            "delivery", *(f"field{index}" for index in range(len(types)))
        )

        def build_stats(value: Column, field: str, data_type: str) -> Column:
            total = {
                "bigint": F.sum(value.cast("decimal(28, 0)")),
                "double": F.sum(value),
            }.get(data_type, lit(None))
            return struct(
                lit(field),
                lit(data_type),
                count("*"),
                count(value),
                total.cast("double"),
            )

        stats = array(
            *(
                build_stats(col(name), *spec)
                for name, spec in zip(df.columns[1:], types.items())
            )
        )
        stats = stats.cast(
            "array<struct<field string, data_type string, records bigint, filled bigint, total double>>"
        )
        return (
            df.groupBy("delivery")
            .agg(stats.alias("lines"))
            .select("delivery", inline("lines"))
        )


def _encode_column_name(field: str, kind: str) -> str:
    """Encode a field and type as a column name that is catalog-safe and case-insensitively unique."""
    return f"{kind}_" + re.sub(
        "[^a-z0-9]+", lambda match: "_" + match[0].encode().hex("_"), field
    )


def _parse_field_kinds(stored_df: DataFrame) -> dict[str, set[str]]:
    """Parse each field's observed types from the stored column names."""
    kinds_by_field = defaultdict(set)
    for name in stored_df.drop("delivery", "bad_line").columns:
        kind, _, field = name.partition("_")
        kinds_by_field[unquote(field.replace("_", "%"))] |= {kind} & _READERS.keys()
    return dict(sorted(kinds_by_field.items()))


def _widest_type(kinds: set[str]) -> str:
    return (
        min(kinds)
        if len(kinds) == 1
        else "double" if kinds == {"bigint", "double"} else "string"
    )


def _stored_value(fields: Column, field: str, kind: str) -> Column:
    """Extract the field's value where its type is ``kind``. The null-type column only records field presence."""
    value = field_value(fields, field)
    typed_value = _READERS[kind](value) if kind in _READERS else lit(False)
    return when(value_kind(value) == kind, typed_value).alias(
        _encode_column_name(field, kind)
    )


def _coalesce_typed_columns(field: str, kinds: set[str]) -> Column:
    data_type = _widest_type(kinds)
    if data_type in _NESTED:
        # Variants do not support objects with duplicate keys, so those values remain strings.
        json_text = col(_encode_column_name(field, data_type))
        return coalesce(try_parse_json(json_text), json_text.cast("variant"))
    values = [col(_encode_column_name(field, kind)) for kind in sorted(kinds)] or [
        lit(None)
    ]
    return coalesce(*(value.cast(data_type) for value in values))


def query_ingest_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each directory of ``feed_lines`` as a delivery into one table, and profile the columns per delivery."""
    df = read_table(spark, data_dir, "feed_lines")
    table = EvolvingTable(spark, make_unique_path(spark, "evolving"))
    directory = regexp_extract("file_name", r"(?s)\A(.*)/", 1)
    for delivery in sorted(row[0] for row in df.select(directory).distinct().collect()):
        # Only the prefix filter is pushed down to the scan, where it skips the files of other deliveries.
        table.load(
            delivery,
            df.filter(col("file_name").startswith(delivery) & (directory == delivery)),
        )
    return table.describe()


EVOLVED_COLUMNS_SQL = f"""
WITH deliveries AS (
    SELECT regexp_extract(file_name, '(?s)^(.*)/', 1) AS delivery, count(*) AS records
    FROM {FEED_OBJECTS_SQL} WHERE doc IS NOT NULL GROUP BY ALL
), cells AS (
    SELECT regexp_extract(file_name, '(?s)^(.*)/', 1) AS delivery, field, count(kind) AS n,
           sum(try_cast(value::VARCHAR AS DOUBLE)) AS summed
    FROM {FIELD_KINDS_SQL} GROUP BY ALL
), grid AS (
    SELECT field, data_type, unnest((SELECT list(delivery) FROM deliveries)) AS delivery FROM ({INFERRED_FIELDS_SQL})
)
SELECT delivery, field, data_type, records, coalesce(n, 0) AS filled,
       if(data_type IN ('bigint', 'double'), summed, NULL) AS total
FROM grid JOIN deliveries USING (delivery) LEFT JOIN cells USING (delivery, field)
"""
