"""Test the skew-safe operators against brute-force Python reference implementations."""

import random
import re
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, spark_partition_id, when

from loadtally.operators import graphs, skew
from loadtally.operators.graphs import (
    connected_components,
    find_cycle_edges,
    compute_longest_paths,
    compute_shortest_paths,
)
from loadtally.operators.intervals import find_gaps, compute_concurrency
from loadtally.operators.median import with_median
from loadtally.operators.sequence import (
    BLOCK,
    assign_positions,
    with_last_non_null,
    with_preceding_values,
)
from loadtally.operators.skew import DimensionTable, find_skewed_keys, transform_by_key
from loadtally.plans.dependencies import compute_job_run_order
from loadtally.reports.applications import compute_wasted_work
from loadtally.reports.incidents import find_failure_incidents
from tests.builders import job_settings, task_events, make_exception_fields
from tests.compare import to_sorted_rows
from tests.conftest import settings
from tests.test_plans import get_executed_plan


def generate_skewed_rows(seed):
    """Generate (key, id, value) rows with one hot key and several low-frequency keys."""
    rng = random.Random(seed)
    keys = ["hot"] * 60 + ["warm"] * 11 + ["a", "a", "b", "c", "c", "c"]
    return [
        (key, row_id, rng.randrange(-9, 30))
        for row_id, key in enumerate(rng.sample(keys, len(keys)))
    ]


def generate_random_edges(seed):
    rng = random.Random(seed)
    return sorted(
        {
            (node, max(0, node + rng.randint(-3, 5)))
            for node in rng.choices(range(40), k=55)
        }
    )


def compute_bfs_distances(edges, start):
    """Return BFS distances from ``start``, including ``start`` itself only if it is on a cycle."""
    distances, frontier, distance = {}, {start}, 0
    while frontier := {
        dst for src, dst in edges if src in frontier and dst not in distances
    }:
        distance += 1
        distances |= dict.fromkeys(frontier, distance)
    return distances


def test_only_keys_above_threshold_are_skewed(spark, as_if_huge):
    df = spark.createDataFrame(
        [(None,)] * 5 + [("four",)] * 4 + [("six",)] * 6, "key string"
    )
    assert to_sorted_rows(find_skewed_keys(df, ["key"])) == [("six", 6), (None, 5)]
    assert find_skewed_keys(df.filter("key = 'four'"), ["key"]) is None


def test_skew_threshold_applies_when_skewed_keys_exceed_broadcast_limit(
    spark, as_if_huge, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_HEAVY_KEYS", 3)
    df = spark.range(50).selectExpr("id div 5 AS key", "id AS value")
    assert to_sorted_rows(find_skewed_keys(df, ["key"])) == [
        (key, 5) for key in range(10)
    ]
    assert all(
        row.median == 5 * row.key + 2
        for row in with_median(df, ["key"], "value", "median").collect()
    )


@pytest.mark.parametrize("total", [2000, 8000])
@pytest.mark.parametrize("in_one_key", [1, 500])
def test_partition_size_stays_bounded_as_row_count_grows(spark, total, in_one_key):
    df = spark.range(total).withColumn("key", greatest("id", lit(in_one_key - 1)))
    with settings(
        spark, {"spark.loadtally.taskRows": "100", "spark.loadtally.groupRows": "50"}
    ):
        rows = transform_by_key(
            df,
            ["key"],
            lambda part_df: part_df.withColumn("task", spark_partition_id()),
        ).collect()
    assert sorted(row.id for row in rows) == list(range(total))
    assert max(Counter(row.task for row in rows if row.id >= in_one_key).values()) < 150


def test_wasted_work_partition_count_scales_with_attempts(spark):
    attempts = [{"task_index": i // 2, "finish_ms": 1 + i % 2} for i in range(100)]
    events_df = task_events(spark, attempts)
    with settings(spark, {"spark.loadtally.taskRows": "10"}):
        report_df = compute_wasted_work(events_df.union(events_df))
        assert re.search(
            r"hashpartitioning\(task_index.*, 20\), REPARTITION_BY_NUM",
            get_executed_plan(report_df),
        )
        assert to_sorted_rows(report_df) == [("app", 100, 150, 50, 50, 0, 0, 1 / 3)]


def test_large_dimension_join_spreads_skewed_key_across_partitions(spark, as_if_huge):
    df = spark.range(300).withColumn("key", when(col("id") >= 200, col("id")))
    dimension_df = spark.createDataFrame(
        [(None, "heavy"), (250, "light")], "key bigint, fact string"
    )
    joined = (
        DimensionTable(dimension_df, "key")
        .onto(df)
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert sorted((row.id, row.fact) for row in joined) == [
        (row_id, "heavy" if row_id < 200 else "light" if row_id == 250 else None)
        for row_id in range(300)
    ]
    assert len({row.task for row in joined if row.fact == "heavy"}) > 4


@pytest.mark.parametrize("seed", range(2))
def test_median_is_exact_for_skewed_and_unskewed_groups(spark, as_if_huge, seed):
    rows = generate_skewed_rows(seed)
    result_df = with_median(
        spark.createDataFrame(rows, "key string, id int, value int"),
        ["key"],
        "value",
        "median",
    )
    medians = {
        key: statistics.median(row[2] for row in rows if row[0] == key)
        for key, _, _ in rows
    }
    assert sorted(map(tuple, result_df.collect())) == sorted(
        (*row, medians[row[0]]) for row in rows
    )


def test_lookback_spans_multiple_blocks(spark, as_if_huge):
    rows = generate_skewed_rows(0)
    ordered_df = assign_positions(
        spark.createDataFrame(rows, "key string, id int, value int"), ["key"], ["id"]
    )
    assert ordered_df.groupBy("key", BLOCK).count().agg(F.max("count")).first()[0] <= 4
    result_df = with_last_non_null(
        ordered_df, ["key"], "negative", when(col("value") < -6, col("value"))
    )
    result_df = with_preceding_values(result_df, ["key"], "recent", col("value"), 6)

    expected, seen = {}, defaultdict(list)
    for key, row_id, value in rows:
        expected[row_id] = (
            next((prev for prev in reversed(seen[key]) if prev < -6), None),
            seen[key][-6:],
        )
        seen[key].append(value)
    assert {
        row.id: (row.negative, row.recent) for row in result_df.collect()
    } == expected


@pytest.mark.parametrize("slice_ms", [1, 7, 1000])
def test_concurrency_and_gaps_match_per_millisecond_counts(spark, as_if_huge, slice_ms):
    rng = random.Random(slice_ms)
    starts = [
        (key, row_id, rng.randrange(-80, 80))
        for key, row_id, _ in generate_skewed_rows(slice_ms)
    ]
    rows = [
        (key, row_id, start, start + rng.choice([-1, 0, 1, 2, 3, 3, 20]))
        for key, row_id, start in starts
    ]
    intervals_df = spark.createDataFrame(
        rows + rows[:20], "key string, id int, from_ms bigint, to_ms bigint"
    )

    expected, expected_gaps = [], set()
    for key in sorted({key for key, _, start, end in rows if end > start}):
        spans = [
            range(start, end)
            for row_key, _, start, end in rows
            if row_key == key and end > start
        ]
        first, last = min(span.start for span in spans), max(
            span.stop for span in spans
        )
        concurrency = [
            sum(instant in span for span in spans) for instant in range(first, last)
        ]
        timeline = "".join("#" if count else "_" for count in concurrency)
        expected_gaps |= {
            (key, first + gap.start(), first + gap.end())
            for gap in re.finditer("_+", timeline)
        }
        peak = max(concurrency)
        expected.append(
            (
                key,
                len(spans),
                peak,
                first + concurrency.index(peak),
                first,
                last,
                concurrency.count(0),
            )
        )
    assert (
        to_sorted_rows(compute_concurrency(intervals_df, ["key"], "id", slice_ms))
        == expected
    )
    assert sorted(to_sorted_rows(find_gaps(intervals_df, ["key"], slice_ms))) == sorted(
        expected_gaps
    )


@pytest.mark.parametrize("seed", range(2))
def test_connected_components_and_shortest_paths_match_bfs(spark, seed):
    edges = generate_random_edges(seed)
    edges_df = spark.createDataFrame(edges, "src bigint, dst bigint")
    nodes = {node for edge in edges for node in edge}
    assert set(to_sorted_rows(compute_shortest_paths(edges_df))) == {
        (start, end, hops)
        for start in nodes
        for end, hops in compute_bfs_distances(edges, start).items()
        if end != start
    }

    members = defaultdict(set)
    for node, component in connected_components(edges_df).collect():
        members[component].add(node)
    undirected = [
        pair for src, dst in edges if src != dst for pair in ((src, dst), (dst, src))
    ]
    assert set(map(frozenset, members.values())) == {
        frozenset(compute_bfs_distances(undirected, src)) for src, _ in undirected
    }
    assert all(component in nodes for component, nodes in members.items())


@pytest.mark.parametrize("seed", [0, 3])
def test_cycle_edges_match_bfs_reachability(spark, seed):
    edges = generate_random_edges(seed)
    expected = [
        (src, dst) for src, dst in edges if src in compute_bfs_distances(edges, dst)
    ]
    assert any(src != dst for src, dst in expected)
    assert (
        sorted(
            to_sorted_rows(
                find_cycle_edges(spark.createDataFrame(edges, "src bigint, dst bigint"))
            )
        )
        == expected
    )


def test_longest_paths_use_max_length_and_exclude_nodes_reachable_from_cycles(spark):
    edges = [
        ("a", "b", 1),
        ("b", "c", 2),
        ("a", "c", 1),
        (None, "d", 9),
        ("c", "d", 1),
        ("c", "e", 1),
    ]
    edges += [
        ("e", "x", 1),
        ("x", "y", 1),
        ("y", "x", 1),
        ("y", "z", 1),
        ("a", "z", 1),
        ("self", "self", 1),
    ]
    lengths_df = compute_longest_paths(
        spark.createDataFrame(edges, "src string, dst string, length int")
    )
    assert to_sorted_rows(lengths_df) == [
        ("a", 0),
        ("b", 1),
        ("c", 3),
        ("d", 9),
        ("e", 4),
    ]


def test_job_run_order_handles_in_place_rewrites_and_long_chains(spark):
    jobs = {f"step {i}": (f"/s{i}", f"/s{i + 1}") for i in range(1000)}
    jobs |= {"fill": ("", "/p"), "tidy": ("/p", "/p"), "use": ("/p", "")}
    jobs |= {
        "rival 1": ("/q", "/q"),
        "rival 2": ("/q", "/q"),
        "waiting": ("/q", "/r"),
        "tidy later": ("/r", "/r"),
    }
    order = {
        row.app_name: (row.status, row.wave)
        for row in compute_job_run_order(job_settings(spark, jobs)).collect()
    }
    assert order == {
        **{f"step {i}": ("ready", i) for i in range(1000)},
        **{"fill": ("ready", 0), "tidy": ("ready", 1), "use": ("ready", 2)},
        **dict.fromkeys(["rival 1", "rival 2"], ("in_loop", None)),
        **dict.fromkeys(["waiting", "tidy later"], ("blocked", None)),
    }


def test_deep_branching_dag_converges_in_few_iterations(spark, monkeypatch):
    calls = []
    original_checkpoint = graphs.checkpoint_and_measure
    monkeypatch.setattr(
        graphs,
        "checkpoint_and_measure",
        lambda *args: calls.append(1) or original_checkpoint(*args),
    )
    jobs = {
        f"{level}+{step}": (f"/p{level}", f"/p{level + step}")
        for level in range(60)
        for step in (1, 2)
    }
    order = compute_job_run_order(job_settings(spark, jobs)).collect()
    assert {row.app_name: row.wave for row in order} == {
        name: int(name.partition("+")[0]) for name in jobs
    }
    assert len(calls) <= 12


def test_incident_spanning_hosts_and_applications_is_not_split(spark):
    failures = [
        make_exception_fields(
            "x", app_id=f"a{n // 2}", host=f"h{(n + 1) // 2}", finish_ms=n * 60_000
        )
        for n in range(3000)
    ]
    incidents_df = find_failure_incidents(task_events(spark, failures))
    assert to_sorted_rows(incidents_df) == [(0, 3000, 1500, 1501, 0, 2999 * 60_000)]
