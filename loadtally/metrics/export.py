"""Export metric history in the Graphite plaintext format to load or backfill a dashboard's metrics store."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    expr,
    lit,
    max_by,
    regexp_replace,
    split,
    struct,
    transform,
    when,
)

from loadtally.functions.times import MINUTE_MS, floor_to
from loadtally.ingest.load import Load, LoadReport
from loadtally.metrics.counters import GAUGE, NAMESPACE
from loadtally.metrics.series import compute_counter_time_series
from loadtally.sources.tables import read_table
from loadtally.sources.workspace import make_unique_path
from loadtally.sources.writers import PathSink, Writer

EMPTY_NODE = "_empty"

# Graphite may interpret other characters as path terminators, directory separators, tag delimiters or wildcards.
_UNSAFE_CHARS_PATTERN = "[^A-Za-z0-9_-]+"


def format_graphite_lines(updates: DataFrame, namespace: str = NAMESPACE) -> DataFrame:
    """Format one "path value epoch-seconds" ``line`` per metric for each minute in which it was updated.

    The path is ``<app_id>.<namespace>.<key>``, with a ``.count`` suffix for counters. The value is the
    counter's running total or the gauge's latest value. In each path node, any run of characters other than
    ASCII letters, digits, underscores and hyphens becomes a hyphen, and an empty node becomes `EMPTY_NODE`. This
    happens before aggregation, so counters whose paths collide are summed instead of overwriting each other.
    """
    key = array_join(transform(split("key", r"\."), _sanitize_node), ".")
    # Keep the original app_id in the sequence key, in case two applications map to the same path.
    sanitized = updates.withColumns(
        {
            "app_id": _sanitize_node(col("app_id")),
            "key": key,
            "seq": struct("seq", "app_id"),
        }
    )
    counters = compute_counter_time_series(sanitized).select(
        "app_id", concat("key", lit(".count")), "minute_ms", "total"
    )
    gauges = (
        sanitized.filter(col("kind") == GAUGE)
        .groupBy("app_id", "key", floor_to("sent_ms", MINUTE_MS).alias("minute_ms"))
        .agg(max_by("value", "seq").alias("value"))
    )
    path = concat_ws(".", "app_id", _sanitize_node(lit(namespace)), "key")
    return gauges.union(counters).select(
        concat_ws(" ", path, "value", expr("minute_ms div 1000")).alias("line")
    )


def _sanitize_node(text: Column) -> Column:
    return when(text == "", EMPTY_NODE).otherwise(
        regexp_replace(text, _UNSAFE_CHARS_PATTERN, "-")
    )


def export_metrics(
    updates: DataFrame, destination: Writer, namespace: str = NAMESPACE
) -> LoadReport:
    """Write the output of `format_graphite_lines` to ``destination`` and report the line count."""
    lines = format_graphite_lines(updates, namespace)
    return Load(lambda spark: lines, destination, name="metric-export").run(
        updates.sparkSession
    )


def query_metric_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export ``metric_updates`` to text files and return their lines."""
    sink = PathSink(make_unique_path(spark, "graphite"), "text")
    export_metrics(read_table(spark, data_dir, "metric_updates"), sink)
    return sink.source("line string")(spark)


GRAPHITE_LINES_SQL = r"""
WITH minutes AS (
    SELECT array_to_string([if(node = '', '_empty', regexp_replace(node, '[^A-Za-z0-9_-]+', '-', 'g'))
                            FOR node IN [app_id, 'custom_metrics'] || string_split(key, '.')], '.') AS path, kind,
           floor(sent_ms / 60000)::BIGINT * 60 AS seconds, sum(value) AS added, arg_max(value, seq) AS setting
    FROM (SELECT DISTINCT * FROM metric_updates) GROUP BY ALL
)
SELECT concat_ws(' ', path || '.count', sum(added) OVER (PARTITION BY path ORDER BY seconds), seconds) AS line
FROM minutes WHERE kind = 'counter'
UNION ALL SELECT concat_ws(' ', path, setting, seconds) FROM minutes WHERE kind = 'gauge'
"""
