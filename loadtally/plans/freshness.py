"""Input freshness: the age of each load's input data when the load started."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit, struct, when

from loadtally.ingest.audit import SUCCESS
from loadtally.operators.sequence import assign_positions, with_last_non_null
from loadtally.operators.skew import lookup_join
from loadtally.plans.settings import (
    JOB_DEPENDENCIES_SQL,
    get_job_paths,
    reads_own_output,
    count_writers_per_path,
)
from loadtally.sources.tables import read_tables


def compute_input_freshness(
    settings: DataFrame, runs: DataFrame, audit: DataFrame
) -> DataFrame:
    """Return the latest successful upstream run and the input age at the start of each run of a dependent job.

    This is an as-of join. A path's writes and reads are unioned into one timeline, and each read is matched
    to the preceding write, which avoids joining every reader to every writer. If that write came from the
    reader's own job, the latest write by a different job is used instead.
    """
    paths = get_job_paths(settings)
    writer_counts = count_writers_per_path(paths).withColumnRenamed(
        "write_path", "read_path"
    )
    has_upstream = col("writers") > reads_own_output().cast("int")
    jobs = lookup_join(paths, writer_counts, ["read_path"]).select(
        "app_name",
        "write_path",
        when(has_upstream, col("read_path")).alias("read_path"),
    )
    runs_with_paths = lookup_join(runs, jobs, ["app_name"], "inner")

    successes = (
        audit.filter(col("event") == SUCCESS).select("app_id", "event_ms").distinct()
    )
    writes = lookup_join(successes, runs_with_paths, ["app_id"], "inner")
    accesses = (
        writes.select("write_path", "event_ms", lit(False), "app_id", "app_name")
        .union(
            runs_with_paths.select(
                "read_path", "start_ms", lit(True), "app_id", "app_name"
            )
        )
        .toDF("path", "at_ms", "is_read", "app_id", "app_name")
        .dropna(subset="path")
    )
    # Break ties between simultaneous writes: the smallest app_id sorts last, so reads match it.
    timeline = assign_positions(
        accesses, ["path"], ["at_ms", "is_read", desc("app_id")]
    )

    is_write = ~col("is_read")
    latest_is_other_job = col("latest.app_name") != col("app_name")
    write_info = when(is_write, struct("app_id", "app_name", "at_ms"))
    timeline = with_last_non_null(timeline, ["path"], "latest", write_info)
    timeline = with_last_non_null(
        timeline,
        ["path"],
        "relieved",
        when(is_write & latest_is_other_job, col("latest")),
    )
    upstream_write = when(latest_is_other_job, col("latest")).otherwise(col("relieved"))
    return timeline.filter("is_read").select(
        "app_id",
        "app_name",
        upstream_write["app_id"].alias("upstream_app_id"),
        (col("at_ms") - upstream_write["at_ms"]).alias("input_age_ms"),
    )


def query_load_input_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `compute_input_freshness` on ``job_settings``, ``app_runs`` and ``audit_events``."""
    return compute_input_freshness(
        *read_tables(spark, data_dir, "job_settings", "app_runs", "audit_events")
    )


INPUT_FRESHNESS_SQL = f"""
WITH feeds AS {JOB_DEPENDENCIES_SQL},
offered AS (
    SELECT fed, app_id AS upstream_app_id, event_ms
    FROM audit_events JOIN app_runs USING (app_id) JOIN feeds ON feeder = app_name WHERE event = 'success'
)
SELECT app_id, app_name, upstream_app_id, start_ms - event_ms AS input_age_ms
FROM app_runs LEFT JOIN offered ON fed = app_name AND event_ms <= start_ms
WHERE app_name IN (SELECT fed FROM feeds)
QUALIFY row_number() OVER (PARTITION BY app_id ORDER BY event_ms DESC, upstream_app_id) = 1
"""
