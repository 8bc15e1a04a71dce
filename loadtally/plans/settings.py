"""Resolve and validate each job's effective read and write paths. Strings are compared without normalization."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    max_by,
    nullif,
    when,
    zeroifnull,
)

from loadtally.operators.skew import lookup_join
from loadtally.sources.tables import read_tables


def get_job_paths(settings: DataFrame) -> DataFrame:
    """Return (``app_name``, ``read_path``, ``write_path``) from each setting's last line. Empty values become null."""

    def get_effective_value(setting: str) -> Column:
        return nullif(
            max_by("value", when(col("setting") == setting, col("line_no"))), lit("")
        )

    return settings.groupBy("app_name").agg(
        get_effective_value("read.path").alias("read_path"),
        get_effective_value("write.path").alias("write_path"),
    )


def count_writers_per_path(paths: DataFrame) -> DataFrame:
    """Count the jobs that write to each path, returning (``write_path``, ``writers``)."""
    return (
        paths.dropna(subset="write_path")
        .groupBy("write_path")
        .agg(count("*").alias("writers"))
    )


def reads_own_output() -> Column:
    """Return a non-null boolean column that is true if the job reads and writes the same path."""
    return coalesce(col("read_path") == col("write_path"), lit(False))


def job_settings_check(settings: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the path validation result and run count for every job that is configured or has run."""
    paths = get_job_paths(settings)
    run_counts = runs.dropna(subset="app_name").groupBy("app_name").count()
    verdict = (
        when(col("read_path").isNull() | col("write_path").isNull(), "missing_path")
        .when(reads_own_output(), "reads_own_output")
        .when(col("writers") > 1, "shared_output")
        .otherwise("ok")
    )
    return lookup_join(
        paths.join(run_counts, "app_name", "full"),
        count_writers_per_path(paths),
        ["write_path"],
    ).select(
        "app_name",
        "read_path",
        "write_path",
        verdict.alias("verdict"),
        zeroifnull("count").alias("runs"),
    )


def query_job_settings_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `job_settings_check` on ``job_settings`` and ``app_runs``."""
    return job_settings_check(*read_tables(spark, data_dir, "job_settings", "app_runs"))


JOB_PATHS_SQL = """(
    SELECT app_name, nullif(arg_max(value, line_no) FILTER (setting = 'read.path'), '') AS read_path,
           nullif(arg_max(value, line_no) FILTER (setting = 'write.path'), '') AS write_path
    FROM job_settings GROUP BY app_name)"""

JOB_DEPENDENCIES_SQL = f"""(
    SELECT writer.app_name AS feeder, reader.app_name AS fed
    FROM {JOB_PATHS_SQL} AS writer JOIN {JOB_PATHS_SQL} AS reader ON writer.write_path = reader.read_path
    WHERE feeder <> fed)"""

SETTINGS_CHECK_SQL = f"""
SELECT app_name, read_path, write_path,
       CASE WHEN read_path IS NULL OR write_path IS NULL THEN 'missing_path'
            WHEN read_path = write_path THEN 'reads_own_output'
            WHEN count(*) OVER (PARTITION BY write_path) > 1 THEN 'shared_output' ELSE 'ok' END AS verdict,
       coalesce(runs, 0) AS runs
FROM {JOB_PATHS_SQL}
FULL JOIN (SELECT app_name, count(*) AS runs FROM app_runs WHERE app_name IS NOT NULL GROUP BY ALL)
USING (app_name)
"""
