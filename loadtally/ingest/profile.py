"""Column profiling computed during a load's write."""

import dataclasses
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, hll_sketch_estimate

from loadtally.functions.sketches import distinct_sketch
from loadtally.ingest.load import Load
from loadtally.sources.readers import PathSource, create_dataframe
from loadtally.sources.tables import table_path
from loadtally.sources.workspace import make_unique_path
from loadtally.sources.writers import PathSink

PROFILE_SCHEMA = (
    "column_name string, records bigint, nulls bigint, distinct_values bigint"
)
FEED_COLUMNS = (
    "row_id",
    "record_id",
    "delivery_day",
    "updated_at",
    "name",
    "amount",
    "score",
    "active",
    "note",
)


def run_profiled(spark: SparkSession, load: Load, columns: Sequence[str]) -> DataFrame:
    """Run ``load`` and return the exact null count and approximate distinct count for each column.

    Each task reports one fixed-size HyperLogLog sketch per column alongside its record count.
    """
    measures = dict(load.measures)
    for name in columns:
        measures[f"filled {name}"] = count(name)
        measures[f"distinct {name}"] = hll_sketch_estimate(distinct_sketch(name))
    report = dataclasses.replace(load, measures=measures).run(spark)
    metrics = report.measures
    profile_rows = [
        (
            name,
            report.records,
            report.records - metrics[f"filled {name}"],
            metrics[f"distinct {name}"],
        )
        for name in columns
    ]
    return create_dataframe(spark, profile_rows, PROFILE_SCHEMA)


def query_approx_load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ``feed_records`` and profile its scalar columns in the same pass."""
    load = Load(
        PathSource(table_path(data_dir, "feed_records")),
        PathSink(make_unique_path(spark, "feed")),
    )
    return run_profiled(spark, load, FEED_COLUMNS)


EXACT_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{name}', count(*), count(*) - count({name}), count(DISTINCT {name}) FROM feed_records"
    for name in FEED_COLUMNS
)
