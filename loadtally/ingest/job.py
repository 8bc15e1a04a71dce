"""Config-driven loads: copy data with record counts and auditing, using flat key-value settings.

read.path, write.path          required, unless the caller provides a reader or a writer
read.format, write.format      parquet (the default), avro, json, csv, orc, text, ...
read.schema                    DDL; inferred from the files if omitted
read.exact_bytes               true to count all Parquet bytes read, at some cost on object stores
write.mode                     error (the default), ignore, append, overwrite, replace_partitions
write.partition_by             comma-separated column names
write.rebalance                true to shuffle the rows into evenly sized files
read.option.*, write.option.*  passed through to Spark's reader and writer
"""

import dataclasses
import logging
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from loadtally.ingest.audit import AuditEvent, AuditTrail
from loadtally.ingest.load import LOGGING_HOOKS, Hooks, Load, log_hook
from loadtally.sources.readers import (
    PathSource,
    Reader,
    RebalancedReader,
    create_dataframe,
    strings_to_rows,
)
from loadtally.sources.tables import SCHEMAS, read_table, table_path
from loadtally.sources.workspace import make_unique_path
from loadtally.sources.writers import ConsoleSink, PathSink, Writer

logger = logging.getLogger(__name__)

_KNOWN_SETTINGS = {
    "read.path",
    "read.format",
    "read.schema",
    "read.exact_bytes",
    "write.path",
    "write.format",
    "write.mode",
    "write.partition_by",
    "write.rebalance",
}

# Parquet's vectored I/O fetches column chunks in parallel, on threads that Spark's bytes-read metric does not track.
_EXACT_BYTES_OPTIONS = {"parquet.hadoop.vectored.io.enabled": "false"}


def configured_load(
    settings: Mapping[str, str],
    read: Reader | None = None,
    write: Writer | None = None,
    hooks: Hooks = LOGGING_HOOKS,
    audit: Callable[[AuditEvent], object] | None = None,
    name: str = "load",
) -> Load:
    """Build a load from ``settings``. A missing path raises ValueError before any data is read."""
    for key in settings.keys() - _KNOWN_SETTINGS:
        if key.lower().startswith(("read.", "write.")) and not key.startswith(
            ("read.option.", "write.option.")
        ):
            logger.warning("%s: the setting %s is unknown and has no effect", name, key)
    load = Load(
        read or configured_source(settings),
        write or configured_sink(settings),
        hooks,
        audit,
        name=name,
    )
    if _is_enabled(settings, "write.rebalance"):
        return dataclasses.replace(
            load, read=RebalancedReader(load.read, _partition_columns(settings))
        )
    return load


def configured_source(settings: Mapping[str, str]) -> PathSource:
    """Build a source from the ``read.`` settings."""
    return PathSource(
        _get_required(settings, "read.path"),
        settings.get("read.format") or "parquet",
        settings.get("read.schema") or None,
        (_EXACT_BYTES_OPTIONS if _is_enabled(settings, "read.exact_bytes") else {})
        | _with_prefix(settings, "read.option."),
    )


def configured_sink(settings: Mapping[str, str]) -> PathSink:
    """Build a sink from the ``write.`` settings."""
    return PathSink(
        _get_required(settings, "write.path"),
        settings.get("write.format") or "parquet",
        settings.get("write.mode") or "error",
        _partition_columns(settings),
        _with_prefix(settings, "write.option."),
    )


def parse_settings(spark: SparkSession, text: str) -> dict[str, str]:
    """Parse the contents of a Java properties file using ``java.util.Properties``."""
    properties = spark._jvm.java.util.Properties()
    properties.load(spark._jvm.java.io.StringReader(text))
    return dict(properties)


def _get_required(settings: Mapping[str, str], key: str) -> str:
    if not (settings.get(key) or "").strip():
        raise ValueError(f"the setting {key} is missing or empty")
    return settings[key]


def _is_enabled(settings: Mapping[str, str], key: str) -> bool:
    return settings.get(key, "").strip().lower() == "true"


def _partition_columns(settings: Mapping[str, str]) -> list[str]:
    return [
        column.strip()
        for column in settings.get("write.partition_by", "").split(",")
        if column.strip()
    ]


def _with_prefix(settings: Mapping[str, str], prefix: str) -> dict[str, str]:
    return {
        key.removeprefix(prefix): value
        for key, value in settings.items()
        if key.startswith(prefix)
    }


def query_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ``lineitem`` and return the observed record count alongside the destination row count."""
    settings = {
        "read.path": table_path(data_dir, "lineitem"),
        "write.path": make_unique_path(spark, "lineitem"),
    }
    report = configured_load(settings).run(spark)
    return spark.read.parquet(settings["write.path"]).agg(
        lit(report.records).cast("bigint").alias("records_observed"),
        count("*").alias("records_landed"),
    )


def query_ingest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ``events`` with logging hooks and return the resulting audit trail."""
    source_path = table_path(data_dir, "events")
    target_path = make_unique_path(spark, "events")
    hooks = LOGGING_HOOKS + Hooks(
        [log_hook(f"reading {source_path}")], [log_hook(f"wrote {target_path}")]
    )
    audit_trail = AuditTrail(spark, make_unique_path(spark, "audit"))
    Load(PathSource(source_path), PathSink(target_path), hooks, audit_trail).run(spark)
    return audit_trail.read().select("seq", "event", "records", "elapsed_ms", "error")


def query_ingest_compacted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ``feed_records`` into evenly sized files partitioned by day, and return the row count per day."""
    settings = {
        "read.path": table_path(data_dir, "feed_records"),
        "write.path": make_unique_path(spark, "feed-by-day"),
        "write.partition_by": "delivery_day",
        "write.rebalance": "true",
    }
    configured_load(settings).run(spark)
    output_df = configured_sink(settings).source(
        configured_source(settings)(spark).schema
    )(spark)
    return output_df.groupBy("delivery_day").agg(count("*").alias("records_landed"))


def query_record_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a load of ``lineitem`` into a no-op sink and return the record count."""
    noop_sink = PathSink(make_unique_path(spark, "dry-run"), "noop", "append")
    report = Load(PathSource(table_path(data_dir, "lineitem")), noop_sink).run(spark)
    return create_dataframe(spark, [(report.records,)], "records bigint")


def query_path_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``orders`` through a `PathSource`."""
    return PathSource(table_path(data_dir, "orders"))(spark)


def query_path_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ``customer`` into a `PathSink` and read it back."""
    sink = PathSink(make_unique_path(spark, "customer"))
    Load(PathSource(table_path(data_dir, "customer")), sink).run(spark)
    return sink.source()(spark)


def query_strings_to_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each raw string in ``name_lines`` to a row with a single ``name`` column."""
    return strings_to_rows(read_table(spark, data_dir, "name_lines"))


def query_console_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print the first rows of ``name_lines`` to the console and return the displayed rows."""
    source = PathSource(
        table_path(data_dir, "name_lines"), schema=SCHEMAS["name_lines"]
    )
    report = Load(source, ConsoleSink(order_by=["line_id"])).run(spark)
    return report.result.withColumnRenamed("value", "name")


LOAD_COUNTS_SQL = (
    "SELECT count(*) AS records_observed, count(*) AS records_landed FROM lineitem"
)
DAILY_COUNTS_SQL = (
    "SELECT delivery_day, count(*) AS records_landed FROM feed_records GROUP BY ALL"
)
RECORD_COUNT_SQL = "SELECT count(*) AS records FROM lineitem"
ORDERS_READ_SQL = "SELECT * FROM orders"
CUSTOMERS_LANDED_SQL = "SELECT * FROM customer"
NAME_ROWS_SQL = "SELECT value AS name FROM name_lines"
PREVIEW_SQL = """
SELECT line_id,
       CASE WHEN length(value) > 20 THEN substring(value, 1, 17) || '...'
            ELSE coalesce(value, 'NULL') END AS name
FROM name_lines ORDER BY line_id LIMIT 20
"""
