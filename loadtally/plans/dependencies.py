"""Job dependency analysis. A job is upstream of every other job that reads the path it writes.

The graph uses paths as nodes and jobs as edges, so it has at most one edge per job. Using jobs as
nodes would require an edge for every writer-reader pair of a widely shared path.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, lit, when

from loadtally.operators.graphs import (
    find_cycle_edges,
    compute_longest_paths,
    compute_shortest_paths,
)
from loadtally.operators.skew import lookup_join, salted_join
from loadtally.plans.settings import (
    JOB_DEPENDENCIES_SQL,
    JOB_PATHS_SQL,
    get_job_paths,
    reads_own_output,
)
from loadtally.sources.tables import read_table
from loadtally.sources.workspace import checkpoint


def find_downstream_jobs(settings: DataFrame) -> DataFrame:
    """Return each job's direct and transitive downstream jobs, with the minimum number of hops to each."""
    jobs = checkpoint(get_job_paths(settings)).toDF("app_name", "src", "dst")
    zero_hop_paths = (
        jobs.select(col("dst").alias("src"), "dst", lit(0).alias("hops"))
        .dropna()
        .distinct()
    )
    shortest_paths = compute_shortest_paths(jobs.select("src", "dst")).unionByName(
        zero_hop_paths
    )
    writers = jobs.select("app_name", col("dst").alias("src")).dropna()
    readers = jobs.select(
        col("app_name").alias("downstream_name"), col("src").alias("dst")
    ).dropna()
    return (
        salted_join(
            readers,
            salted_join(writers, shortest_paths, ["src"], "inner"),
            ["dst"],
            "inner",
        )
        .filter(col("app_name") != col("downstream_name"))
        .select("app_name", "downstream_name", (col("hops") + 1).alias("hops"))
    )


def compute_job_run_order(settings: DataFrame) -> DataFrame:
    """Topologically sort jobs into waves for a full rerun, so each runs after all its upstream jobs.

    A job is ``in_loop`` if it is part of a dependency cycle, and ``blocked`` if it is downstream of one.
    Neither gets a wave. A job reading its own output is not a cycle, unless two jobs do so on the same path.
    """
    jobs = checkpoint(
        get_job_paths(settings).withColumn("in_place", reads_own_output())
    )
    jobs = jobs.withColumnsRenamed({"read_path": "src", "write_path": "dst"})

    # A path is complete one wave after its last writer starts. A job that rewrites the path in place
    # runs after the other writers, which adds a wave. Two such jobs on one path form a cycle.
    in_place_counts = jobs.filter("in_place").groupBy("dst").count()
    write_edges = lookup_join(
        jobs.filter(~col("in_place")), in_place_counts, ["dst"]
    ).select("src", "dst", when(col("count").isNull(), 1).otherwise(2).alias("length"))
    edges = write_edges.union(
        in_place_counts.select(when(col("count") > 1, col("dst")), "dst", lit(1))
    )
    completion_waves = compute_longest_paths(edges).toDF("src", "complete_at")

    unresolved_edges = lookup_join(
        edges.dropna(), completion_waves, ["src"], "left_anti"
    )
    cycle_edges = find_cycle_edges(unresolved_edges.select("src", "dst"))
    cycle_flags = cycle_edges.select(
        "src", explode(array("src", "dst")).alias("dst"), lit(True).alias("loops")
    )

    wave = when(col("src").isNull(), 0).otherwise(
        col("complete_at") - col("in_place").cast("int")
    )
    status = (
        when(wave.isNotNull(), "ready")
        .when(col("loops"), "in_loop")
        .otherwise("blocked")
    )
    enriched_jobs = lookup_join(
        lookup_join(jobs, completion_waves, ["src"]),
        cycle_flags.distinct(),
        ["src", "dst"],
    )
    return enriched_jobs.select(
        "app_name", status.alias("status"), wave.cast("int").alias("wave")
    )


def query_downstream_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `find_downstream_jobs` on ``job_settings``."""
    return find_downstream_jobs(read_table(spark, data_dir, "job_settings"))


def query_job_run_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `compute_job_run_order` on ``job_settings``."""
    return compute_job_run_order(read_table(spark, data_dir, "job_settings"))


DOWNSTREAM_JOBS_SQL = f"""
WITH RECURSIVE feeds AS MATERIALIZED {JOB_DEPENDENCIES_SQL},
chains (app_name, downstream_name, hops) USING KEY (app_name, downstream_name) AS (
    SELECT feeder, fed, 1 FROM feeds
    UNION ALL
    SELECT DISTINCT chains.app_name, fed, chains.hops + 1
    FROM chains JOIN feeds ON feeder = chains.downstream_name
    ANTI JOIN recurring.chains AS known ON known.app_name = chains.app_name AND known.downstream_name = fed
)
SELECT * FROM chains WHERE app_name <> downstream_name
"""

RUN_ORDER_SQL = f"""
WITH RECURSIVE feeds AS MATERIALIZED {JOB_DEPENDENCIES_SQL},
chains (origin, job) AS (
    SELECT feeder, fed FROM feeds UNION SELECT origin, fed FROM chains JOIN feeds ON feeder = job
), looping AS (SELECT job FROM chains WHERE origin = job),
statuses AS MATERIALIZED (
    SELECT app_name,
           CASE WHEN app_name IN (FROM looping) THEN 'in_loop'
                WHEN app_name IN (SELECT job FROM chains WHERE origin IN (FROM looping)) THEN 'blocked'
                ELSE 'ready' END AS status
    FROM {JOB_PATHS_SQL}
), waves (app_name, wave) AS (
    SELECT app_name, 0 FROM statuses WHERE status = 'ready'
    UNION
    SELECT fed, wave + 1 FROM waves JOIN feeds ON feeder = waves.app_name
    JOIN statuses ON statuses.app_name = fed AND status = 'ready'
)
SELECT app_name, status, max(wave) AS wave FROM statuses LEFT JOIN waves USING (app_name) GROUP BY ALL
"""
