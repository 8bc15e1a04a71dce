"""Spark sessions tuned for streaming and for folders with large numbers of files."""

from pyspark.sql import SparkSession

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# Executors may still be starting, so a cluster's current parallelism is only a lower bound.
_MIN_CLUSTER_TASKS = 200


def create_tuned_session(spark: SparkSession) -> SparkSession:
    """Return a copy of ``spark`` with tuned defaults for unset configs. ``spark`` is not modified.

    Streaming state is stored off-heap in RocksDB. Adaptive query execution does not tune state
    partitions or file listing, which uses one task per folder, so both are sized from the core
    count. A lower file open cost packs more small files into each read task.
    """
    context = spark.sparkContext
    parallelism = max(
        context.defaultParallelism,
        1 if context.master.startswith("local") else _MIN_CLUSTER_TASKS,
    )
    defaults = {
        # Must be set first so that Spark core configs, such as the shared folder, can be copied too.
        "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false",
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.sql.shuffle.partitions": str(parallelism),
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(parallelism),
        "spark.sql.files.openCostInBytes": "512k",
    }
    session = spark.newSession()
    inherited_conf = session.conf.getAll
    for key, value in (defaults | spark.conf.getAll).items():
        if inherited_conf.get(key) != value:
            session.conf.set(key, value)
    return session
