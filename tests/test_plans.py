"""Test the physical plan properties that keep jobs efficient on large tables."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit

from loadtally.eventlog.health import query_event_log_health
from loadtally.eventlog.metrics_job import query_event_log_message_counters
from loadtally.eventlog.root_causes import query_root_causes
from loadtally.ingest.json_schema import query_json_schema_inference
from loadtally.metrics.breakdowns import query_io_volume_by_host
from loadtally.metrics.counters import compute_metric_counters
from loadtally.metrics.families import query_successes_by_host
from loadtally.operators.skew import lookup_join
from loadtally.reports.applications import query_usage_rollup
from loadtally.reports.errors import query_top_errors_per_job
from loadtally.reports.hosts import query_host_health
from loadtally.reports.tasks import (
    query_stage_skew,
    query_straggler_tasks,
    query_task_retries,
)
from loadtally.sources.tables import read_table
from loadtally.sources.workspace import checkpoint
from tests.conftest import settings


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_counters_use_one_scan_one_shuffle_and_no_python_udfs(spark, sample_dir):
    plan = get_executed_plan(
        compute_metric_counters(read_table(spark, sample_dir, "task_events"))
    )
    assert (
        plan.count("FileScan") == plan.count("Exchange") == 1 and "Python" not in plan
    )


def test_metric_family_uses_predicate_pushdown_and_column_pruning(spark, sample_dir):
    plan = get_executed_plan(query_successes_by_host(spark, sample_dir))
    assert (
        "EqualTo(reason,Success)" in plan
        and "struct<app_id:string,host:string,reason:string>" in plan
    )


@pytest.mark.parametrize(
    "query",
    [
        query_event_log_health,
        query_event_log_message_counters,
        query_root_causes,
        query_json_schema_inference,
    ],
)
def test_each_line_is_parsed_once(spark, sample_dir, query):
    plan = get_executed_plan(query(spark, sample_dir))
    assert plan.count("from_json(") == plan.count("FileScan") == 1


@pytest.mark.parametrize(
    "query", [query_task_retries, query_straggler_tasks, query_stage_skew]
)
def test_unskewed_tasks_and_stages_are_shuffled_once(spark, sample_dir, query):
    plan = get_executed_plan(query(spark, sample_dir))
    assert plan.count("Exchange") == 1 and "exception_message" not in plan


@pytest.mark.parametrize(
    "query", [query_host_health, query_usage_rollup, query_io_volume_by_host]
)
def test_task_events_are_scanned_once_with_skewed_keys(
    spark, sample_dir, as_if_huge, query
):
    assert (
        len(
            re.findall(
                r"FileScan parquet \[[^\]]*reason",
                get_executed_plan(query(spark, sample_dir)),
            )
        )
        == 1
    )


def test_top_errors_limit_is_applied_before_shuffle(spark, sample_dir):
    assert re.search(
        r"WindowGroupLimit .* 5, Partial",
        get_executed_plan(query_top_errors_per_job(spark, sample_dir)),
    )


def test_aqe_skew_join_applies_to_lookup_between_aggregations(spark):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with settings(spark, skew_join_conf):
        df = spark.range(0, 20_000, 1, 8).withColumn("key", least("id", lit(500)))
        joined_df = lookup_join(df, df.groupBy("key").count(), ["key"])
        totals_df = joined_df.groupBy("key").agg(F.sum(col("id") * col("count")))
        totals_df.collect()
    assert "skew=true" in get_executed_plan(totals_df)


def test_checkpoint_resets_join_size_estimate(spark):
    df = spark.range(1000)
    checkpointed_df = checkpoint(
        lookup_join(lookup_join(df, df, ["id"], "inner"), df, ["id"], "inner")
    )
    assert (
        checkpointed_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        < 100_000
    )
