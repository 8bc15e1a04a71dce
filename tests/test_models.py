"""Tests for model accuracy on held-out task attempts, label leakage and edge-case inputs."""

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit

from loadtally.models.error_families import (
    MESSAGE_COUNTS_SQL,
    cluster_error_messages,
    query_error_message_clusters,
)
from loadtally.models.host_groups import (
    HOST_FEATURES_SQL,
    HOST_FEATURES,
    cluster_hosts,
    query_host_clusters,
)
from loadtally.models.task_duration import (
    DURATION_EXAMPLES_SQL,
    forecast_durations,
    query_task_duration_model,
)
from loadtally.models.task_failure import (
    FAILURE_EXAMPLES_SQL,
    forecast_failures,
    query_task_failure_model,
)
from loadtally.sources.tables import read_tables
from tests.builders import table, task_events, make_exception_fields
from tests.compare import assert_matches_sql, to_sorted_rows, run_sql


def split_by_launch_time(data_dir, sql):
    """Return train and test (event_id, label) pairs, holding out attempts in the last quarter of launch times."""
    rows = to_sorted_rows(run_sql(data_dir, sql))
    return [row[:2] for row in rows if not row[2]], [row[:2] for row in rows if row[2]]


def test_failure_forecasts_cover_test_set_and_beat_base_rate(
    spark, data_dir, sample_dir
):
    train_rows, test_rows = split_by_launch_time(data_dir, FAILURE_EXAMPLES_SQL)
    predictions = to_sorted_rows(query_task_failure_model(spark, data_dir))
    assert [row[:2] for row in predictions] == test_rows and all(
        0 < row[2] < 1 for row in predictions
    )
    if data_dir == sample_dir:
        base_rate = np.mean([failed for _, failed in train_rows])
        log_loss = sum(
            -math.log(probability if failed else 1 - probability)
            for _, failed, probability in predictions
        )
        assert log_loss < 0.93 * sum(
            -math.log(base_rate if failed else 1 - base_rate) for _, failed in test_rows
        )


def test_duration_forecasts_cover_test_set_and_beat_median_baseline(
    spark, data_dir, sample_dir
):
    train_rows, test_rows = split_by_launch_time(data_dir, DURATION_EXAMPLES_SQL)
    predictions = to_sorted_rows(query_task_duration_model(spark, data_dir))
    assert [row[:2] for row in predictions] == test_rows and all(
        0 < row[2] < math.inf for row in predictions
    )
    if data_dir == sample_dir:
        median = np.median([duration for _, duration in train_rows])
        abs_log_error = sum(
            abs(math.log(predicted / duration))
            for _, duration, predicted in predictions
        )
        assert abs_log_error < 0.6 * sum(
            abs(math.log(median / duration)) for _, duration in test_rows
        )


@pytest.mark.parametrize(
    ("forecast", "column", "changed"),
    [
        (forecast_failures, "reason", "'TaskKilled'"),
        (forecast_durations, "finish_ms", "finish_ms + 1000000"),
    ],
)
def test_forecasts_have_no_label_leakage(spark, sample_dir, forecast, column, changed):
    runs_df, events_df = read_tables(spark, sample_dir, "app_runs", "task_events")
    baseline_df = forecast(runs_df, events_df)
    flagged_df = events_df.join(
        baseline_df.select("event_id", lit(True).alias("recent")), "event_id", "left"
    )
    perturbed_df = forecast(
        runs_df, flagged_df.withColumn(column, expr(f"if(recent, {changed}, {column})"))
    )
    assert [row[::2] for row in to_sorted_rows(perturbed_df)] == [
        row[::2] for row in to_sorted_rows(baseline_df)
    ]


@pytest.mark.parametrize(
    "launches",
    [[5], [0, 100], [0, 1, 2, 100]],
    ids=["no past", "one example", "all alike"],
)
def test_forecasts_handle_empty_or_constant_training_data(spark, launches):
    events_df = task_events(
        spark,
        [
            {"launch_ms": launch_ms, "finish_ms": launch_ms + 50}
            for launch_ms in launches
        ],
    )
    runs_df = table(spark, "app_runs", [])
    assert 0 < forecast_failures(runs_df, events_df).first().probability < 1
    assert forecast_durations(runs_df, events_df).first().predicted_ms == pytest.approx(
        50 if len(launches) > 1 else 1
    )


def test_host_clusters_have_low_inertia_and_exact_features(spark, data_dir, sample_dir):
    clusters_df = query_host_clusters(spark, data_dir)
    assert_matches_sql(clusters_df.drop("cluster"), data_dir, HOST_FEATURES_SQL)
    hosts_pdf = clusters_df.toPandas()
    assert set(hosts_pdf.cluster) <= {0, 1, 2, 3}
    if data_dir == sample_dir:
        features = hosts_pdf[list(HOST_FEATURES)].to_numpy()
        scaled_features = (features - features.mean(axis=0)) / features.std(axis=0)
        centroids = np.array(
            [
                scaled_features[hosts_pdf.cluster == cluster].mean(axis=0)
                for cluster in range(4)
            ]
        )
        squared_distances = ((scaled_features[:, None] - centroids) ** 2).sum(axis=2)
        assert (squared_distances.argmin(axis=1) == hosts_pdf.cluster).all()
        assert squared_distances.min(axis=1).sum() < 0.5 * (scaled_features**2).sum()


def test_host_clustering_handles_fewer_distinct_points_than_clusters(spark):
    success_events = [{"host": host} for host in ("a", "b") for _ in range(20)]
    clusters_df = cluster_hosts(
        task_events(
            spark,
            success_events
            + [make_exception_fields("x", host="bad")] * 20
            + [{"host": "rare"}],
        )
    )
    cluster_by_host = {row.host: row.cluster for row in clusters_df.collect()}
    assert (
        cluster_by_host["a"] == cluster_by_host["b"] != cluster_by_host["bad"]
        and "rare" not in cluster_by_host
    )


def test_each_error_message_belongs_to_exactly_one_cluster(spark, data_dir):
    message_counts_df = query_error_message_clusters(spark, data_dir).select(
        "message", "failures"
    )
    assert_matches_sql(message_counts_df, data_dir, MESSAGE_COUNTS_SQL)


def test_error_clustering_ignores_paths_names_payloads_and_minor_wording_changes(spark):
    # Synthetic error messages, one list per root cause.
    names = [
        prefix + suffix
        for prefix in "bdfgkl"
        for suffix in ("ax", "eb", "ic", "od", "uf")
    ]
    expected_clusters = [
        [
            f"Missing object /lake/{name}/part-{index}.parquet"
            for index, name in enumerate(names)
        ],
        [f"User {name} is not allowed to submit to this queue" for name in names],
        [
            "Rejected payload of the record: "
            + " ".join(name + suffix for suffix in names * 20)
            for name in names
        ],
        [f"KeyError: '{name}'" for name in names[:3]],
        [
            "Call to db7.test timed out after 30 s",
            "call timed out after 5 s",
            "The call timed out after 9 s",
        ],
        ["lease.limit hit", "Lease.Limit hit"],
        [
            "Column day unreadable",
            "Column point.x unreadable",
            "Column attrs.unit.name unreadable",
        ],
        ["Missing permission for the scratch volume"],
        ["Heap exhausted while growing a buffer to 4096 bytes"],
        ["", "404"],
    ]
    actual_clusters = defaultdict(set)
    for row in cluster_error_messages(
        task_events(
            spark,
            [
                make_exception_fields(message)
                for cluster in expected_clusters
                for message in cluster
            ],
        )
    ).collect():
        actual_clusters[row.family_id, row.family_example, row.family_failures].add(
            row.message
        )
    assert set(map(frozenset, actual_clusters.values())) == set(
        map(frozenset, expected_clusters)
    )
    assert all(
        example in messages and total == len(messages)
        for (_, example, total), messages in actual_clusters.items()
    )
