"""Group failures into incidents when they are close in time and share a host or an application."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct

from loadtally.functions.outcomes import failed
from loadtally.functions.times import MINUTE_MS, floor_to
from loadtally.operators.attempts import DISTINCT_EVENTS_SQL, deduplicate_events
from loadtally.operators.graphs import connected_components
from loadtally.operators.intervals import sessionize
from loadtally.operators.skew import lookup_join
from loadtally.sources.tables import read_table
from loadtally.sources.workspace import checkpoint


def find_failure_incidents(events: DataFrame, gap_ms: int = MINUTE_MS) -> DataFrame:
    """Return one row per group of transitively linked failures, identified by its minimum ``event_id``.

    Two failures are linked if they share an application or a host and finish within ``gap_ms`` of each
    other. These pairs are never materialized. Instead, failures are sessionized by application and by
    host, each failure forms an edge between its application session and its host session, and the
    incidents are the connected components of that much smaller graph.
    """
    span_aggs = [
        F.min("event_id").alias("event_id"),
        F.min("first_ms").alias("first_ms"),
        F.max("last_ms").alias("last_ms"),
    ]
    failure_buckets = checkpoint(
        deduplicate_events(events.filter(failed()), "app_id", "host", "finish_ms")
        .withColumns({"first_ms": col("finish_ms"), "last_ms": col("finish_ms")})
        .groupBy("app_id", "host", floor_to("finish_ms", gap_ms).alias("slot"))
        .agg(count("*").alias("failures"), *span_aggs)
    )

    # A session's ID is one of its event IDs, so two sessions with the same ID share that event.
    edges = failure_buckets
    for key, endpoint_col in (("app_id", "src"), ("host", "dst")):
        key_buckets = (
            failure_buckets.filter(col(key).isNotNull())
            .groupBy(key, "slot")
            .agg(*span_aggs)
        )
        sessions = sessionize(key_buckets, key, gap_ms, endpoint_col, col("event_id"))
        edges = lookup_join(
            edges, sessions.select(key, "slot", endpoint_col), [key, "slot"]
        )
    edges = checkpoint(edges)

    components = connected_components(edges.select("src", "dst")).withColumnRenamed(
        "node", "src"
    )
    return (
        lookup_join(edges, components, ["src"])
        .groupBy(coalesce("component", "src").alias("component"))
        .agg(
            F.min("event_id").alias("incident_id"),
            F.sum("failures").alias("failures"),
            count_distinct("app_id").alias("apps"),
            count_distinct("host").alias("hosts"),
            *span_aggs[1:],
        )
        .drop("component")
    )


def query_failure_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `find_failure_incidents` on ``task_events``."""
    return find_failure_incidents(read_table(spark, data_dir, "task_events"))


INCIDENTS_SQL = f"""
WITH RECURSIVE failures AS (SELECT * FROM {DISTINCT_EVENTS_SQL} WHERE reason <> 'Success'),
neighbours AS (
    SELECT event_id AS a, lag(event_id) OVER timeline AS b
    FROM (SELECT event_id, finish_ms, unnest(['app ' || app_id, 'host ' || host]) AS shared FROM failures)
    WHERE shared IS NOT NULL
    WINDOW timeline AS (PARTITION BY shared ORDER BY finish_ms, event_id)
    QUALIFY finish_ms - lag(finish_ms) OVER timeline <= 60000
), links AS MATERIALIZED (SELECT a, b FROM neighbours UNION SELECT b, a FROM neighbours),
reached (origin, event_id) AS (
    SELECT event_id, event_id FROM failures
    UNION SELECT origin, b FROM reached JOIN links ON a = event_id WHERE b > origin
)
SELECT incident_id, count(*) AS failures, count(DISTINCT app_id) AS apps, count(DISTINCT host) AS hosts,
       min(finish_ms) AS first_ms, max(finish_ms) AS last_ms
FROM failures JOIN (SELECT event_id, min(origin) AS incident_id FROM reached GROUP BY ALL) USING (event_id)
GROUP BY incident_id
"""
