"""File formats and the read and write options needed for lossless round trips."""

from collections.abc import Mapping

from pyspark.sql import Column

# Some Spark builds include the Avro data source without registering its short name.
_PROVIDERS = {"avro": "org.apache.spark.sql.avro.AvroFileFormat"}

# By default, Spark's text formats truncate timestamps to milliseconds.
_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
# CSV follows RFC 4180: quotes are doubled, and quoted values may contain line breaks. This makes files
# non-splittable, so set multiLine to false for very large files that are known to have one line per row.
_CSV_OPTIONS = {"escape": '"', "nullValue": r"\N"}
_WRITE_OPTIONS = {
    "json": _TIMESTAMP_OPTIONS,
    "csv": _TIMESTAMP_OPTIONS
    | _CSV_OPTIONS
    | {
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "lineSep": "\n",
        "quoteAll": "true",
    },
}

# Fail the load on records that don't match the schema. By default, Spark would produce a row of nulls.
_READ_OPTIONS = {
    "json": {"mode": "FAILFAST"},
    "csv": _CSV_OPTIONS | {"mode": "FAILFAST", "multiLine": "true"},
}


def get_provider(file_format: str) -> str:
    """Return the Spark data source provider name for the format."""
    return _PROVIDERS.get(file_format.lower(), file_format)


def get_read_options(file_format: str) -> dict[str, str]:
    """Return the default read options for the format."""
    return dict(_READ_OPTIONS.get(file_format.lower(), {}))


def get_write_options(file_format: str) -> dict[str, str]:
    """Return the default write options for the format."""
    return dict(_WRITE_OPTIONS.get(file_format.lower(), {}))


def is_lossy_round_trip(
    file_format: str, options: Mapping[str, str], text: Column
) -> Column | None:
    """Check whether a write/read round trip would alter ``text``. Return None if the format preserves all strings."""
    normalized_options = {key.lower(): value for key, value in options.items()}
    match file_format.lower():
        case "csv":
            return text.eqNullSafe(normalized_options["nullvalue"])
        case "text":
            return text.isNull() | (
                text.contains(normalized_options["linesep"])
                if "linesep" in normalized_options
                else text.rlike("[\\r\\n]")
            )
    return None
