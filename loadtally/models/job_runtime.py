"""Linear regression of each job's runtime on the number of records it loads."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, regr_intercept, regr_r2, regr_slope, when

from loadtally.reports.loads import MEASURED_RUNS_SQL, get_measured_runs
from loadtally.sources.tables import read_tables


def fit_job_runtime(audit: DataFrame, runs: DataFrame, min_runs: int = 5) -> DataFrame:
    """Fit a least-squares line per job, returning intercept ``base_ms``, slope ``ms_per_record`` and ``r_squared``.

    A job needs at least ``min_runs`` measured runs, not all with the same record count. The fit is
    a plain aggregation.
    """

    def has_variance(column: str) -> Column:
        return F.min(column) < F.max(column)

    return (
        get_measured_runs(audit, runs)
        .groupBy("app_name")
        .agg(
            count("*").alias("runs"),
            regr_intercept("elapsed_ms", "records").alias("base_ms"),
            regr_slope("elapsed_ms", "records").alias("ms_per_record"),
            when(has_variance("elapsed_ms"), regr_r2("elapsed_ms", "records")).alias(
                "r_squared"
            ),
            has_variance("records").alias("sizes_differ"),
        )
        .filter((col("runs") >= min_runs) & col("sizes_differ"))
        .drop("sizes_differ")
    )


def query_job_runtime_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `fit_job_runtime` on ``audit_events`` and ``app_runs``."""
    return fit_job_runtime(*read_tables(spark, data_dir, "audit_events", "app_runs"))


RUNTIME_FIT_SQL = f"""
SELECT app_name, count(*) AS runs, regr_intercept(elapsed_ms, records) AS base_ms,
       regr_slope(elapsed_ms, records) AS ms_per_record,
       if(count(DISTINCT elapsed_ms) > 1, corr(elapsed_ms, records) ** 2, NULL) AS r_squared
FROM {MEASURED_RUNS_SQL} GROUP BY app_name HAVING runs >= 5 AND count(DISTINCT records) > 1
"""
