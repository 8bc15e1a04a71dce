"""Cluster hosts by behaviour to separate faulty and slow machines from healthy ones."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, lit, stddev_pop, when

from loadtally.functions.outcomes import duration_ms, is_other_failure, threw
from loadtally.operators.attempts import ATTEMPTS_SQL, attempts
from loadtally.sources.tables import read_table
from loadtally.sources.workspace import checkpoint_and_measure

HOST_FEATURES = ("exception_share", "other_share", "mean_ms")

# Retry with another seed if a fit leaves more than this fraction of the variance unexplained.
_GOOD_ENOUGH, _SEEDS = 0.5, 5


def compute_host_features(events: DataFrame, min_attempts: int = 20) -> DataFrame:
    """Return each host's exception rate, rate of other failures and mean attempt duration."""
    metrics = threw().cast("int"), is_other_failure().cast("int"), duration_ms()
    feature_cols = (metric.alias(name) for name, metric in zip(HOST_FEATURES, metrics))
    return (
        attempts(events.filter(col("host").isNotNull()), "host", *feature_cols)
        .groupBy("host")
        .agg(
            count("*").alias("attempts"),
            *(avg(name).alias(name) for name in HOST_FEATURES),
        )
        .filter(col("attempts") >= min_attempts)
        .drop("attempts")
    )


def cluster_hosts(events: DataFrame, k: int = 4) -> DataFrame:
    """Add a k-means ``cluster`` to `compute_host_features`. Features are standardised for equal weighting."""
    hosts, num_hosts = checkpoint_and_measure(compute_host_features(events))
    stddevs = hosts.agg(
        *(when(F.min(name) < F.max(name), stddev_pop(name)) for name in HOST_FEATURES)
    ).first()
    scaled = [
        col(name) / stddev for name, stddev in zip(HOST_FEATURES, stddevs) if stddev
    ]
    if not scaled:
        return hosts.withColumn("cluster", lit(0))
    features_df = hosts.withColumn("features", array_to_vector(array(scaled)))
    return (
        _fit_kmeans(features_df, k, total_variance=num_hosts * len(scaled))
        .transform(features_df)
        .drop("features")
    )


def _fit_kmeans(features_df: DataFrame, k: int, total_variance: float) -> KMeansModel:
    def evaluate_fit(model: KMeansModel) -> tuple[int, float]:
        num_empty_clusters = k - sum(size > 0 for size in model.summary.clusterSizes)
        return num_empty_clusters, model.summary.trainingCost / total_variance

    models = []
    for seed in range(_SEEDS):
        models.append(
            KMeans(k=k, seed=seed, maxIter=100, predictionCol="cluster").fit(
                features_df
            )
        )
        if evaluate_fit(models[-1]) <= (0, _GOOD_ENOUGH):
            break
    return min(models, key=evaluate_fit)


def query_host_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `cluster_hosts` on ``task_events``."""
    return cluster_hosts(read_table(spark, data_dir, "task_events"))


HOST_FEATURES_SQL = f"""
SELECT host, avg((outcome = 'ExceptionFailure')::INT) AS exception_share,
       avg((outcome = 'TaskFailedReason')::INT) AS other_share, avg(duration_ms) AS mean_ms
FROM {ATTEMPTS_SQL} WHERE host IS NOT NULL GROUP BY host HAVING count(*) >= 20
"""
