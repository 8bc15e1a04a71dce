"""Strict parsing of JSON Lines, where each line must contain exactly one JSON object."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    btrim,
    col,
    concat,
    explode,
    explode_outer,
    from_json,
    get,
    lit,
    map_keys,
    regexp_replace,
    size,
    substr,
    try_element_at,
    when,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_SENTINEL_FIELD = "loadtally_end_of_line"
# The closing quote is optional; otherwise a truncated string would be rescanned from each of its escaped quotes.
_STRING_LITERAL = r'"((?:[^"\\]++|\\.)*+"?)'
_STRING_MARKER = "'"
_DATE_PATTERN = r"\A" + _STRING_MARKER + r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# DuckDB's parser also accepts trailing commas, NaN and Infinity, which standard JSON does not.
IS_JSON_OBJECT_SQL = r"""(
    json_valid(line) AND regexp_matches(line, '^\s*\{') AND NOT regexp_matches(
        regexp_replace(line, '"([^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf'))"""


def _with_single_json_object(
    df: DataFrame, line: Column, object_type: str, output_col: str
) -> DataFrame:
    # from_json ignores trailing content after the first value. To detect it, wrap the line in an array
    # followed by a sentinel: the line is a single object only if the sentinel is the second element.
    wrapped = concat(lit("["), line, lit(f',{{"{_SENTINEL_FIELD}":"here"}}]'))
    parsed_df = df.withColumn(
        "_pair", from_json(wrapped, f"array<{object_type}>", _STRICT_JSON_OPTIONS)
    )
    is_single_object = (size("_pair") == 2) & get("_pair", 1)[
        _SENTINEL_FIELD
    ].isNotNull()
    # The generator blocks predicate pushdown, which would duplicate the parsing in downstream filters.
    json_object = explode_outer(array(when(is_single_object, get("_pair", 0))))
    return parsed_df.withColumn(output_col, json_object).drop("_pair")


def with_json_struct(
    df: DataFrame, line_col: str, fields_ddl: str, output_col: str
) -> DataFrame:
    """Parse ``line_col`` into a struct of ``fields_ddl``; null unless the line is exactly one valid object.

    A field whose value does not match its declared type is null; the other fields are preserved.
    """
    return _with_single_json_object(
        df, col(line_col), f"struct<{fields_ddl}, {_SENTINEL_FIELD} string>", output_col
    )


def with_json_fields(df: DataFrame, line_col: str, output_col: str) -> DataFrame:
    """Parse ``line_col`` into a map of uncoerced top-level fields; null unless it is exactly one valid object.

    Access the new column with `field_names` and `field_value`. Every string in the line is prefixed
    with a marker before parsing to distinguish ``"1"`` from ``1``. A variant would also preserve
    types, but it rejects valid lines with duplicate keys.
    """
    marked_line = regexp_replace(line_col, _STRING_LITERAL, f'"{_STRING_MARKER}$1')
    return _with_single_json_object(df, marked_line, "map<string,string>", output_col)


def field_names(fields: Column) -> Column:
    """Explode the distinct field names of an object. Use `as_text` to strip their string marker."""
    return explode(array_distinct(map_keys(fields)))


def field_value(fields: Column, name: Column | str) -> Column:
    """Look up a field by literal name or by a `field_names` column; null if missing or JSON null.

    Pass the result to the functions below. Each ``as_`` function returns null on a type mismatch.
    """
    return try_element_at(
        fields, lit(_STRING_MARKER + name) if isinstance(name, str) else name
    )


def value_kind(value: Column) -> Column:
    """Return the value's type: string, struct, array, boolean, bigint or double."""
    return (
        when(value.startswith(_STRING_MARKER), "string")
        .when(value.startswith("{"), "struct")
        .when(value.startswith("["), "array")
        .when(as_boolean(value).isNotNull(), "boolean")
        .when(as_integer(value).isNotNull(), "bigint")
        .when(value.isNotNull(), "double")
    )


def as_text(value: Column) -> Column:
    """Return a JSON string with its marker stripped."""
    return when(
        value.startswith(_STRING_MARKER), substr(value, lit(len(_STRING_MARKER) + 1))
    )


def as_json(value: Column) -> Column:
    """Return an object or array as JSON text."""
    unmarked = regexp_replace(value, f'"{_STRING_MARKER}{_STRING_LITERAL[1:]}', '"$1')
    return when(value.startswith("{") | value.startswith("["), unmarked)


def as_date(value: Column) -> Column:
    """Parse a yyyy-MM-dd string as a date; null if it is not a valid calendar date."""
    return when(value.rlike(_DATE_PATTERN), as_text(value).try_cast("date"))


def as_boolean(value: Column) -> Column:
    """Parse ``true`` or ``false`` as a boolean."""
    return when(value.isin("true", "false"), value == "true")


def as_integer(value: Column) -> Column:
    """Parse a 64-bit integer literal. The JSON parser renders non-integer literals with a decimal point."""
    return when(~value.contains("."), value.try_cast("bigint"))


def as_number(value: Column) -> Column:
    """Parse any number as a double. The JSON parser quotes numbers that overflow to infinity."""
    return btrim(value, lit('"')).try_cast("double")
