"""Check that approximate aggregates and samples stay within their error bounds relative to exact results."""

import math
from bisect import bisect_left, bisect_right

from pyspark.sql.functions import desc

from loadtally.ingest.profile import EXACT_PROFILE_SQL, query_approx_load_profile
from loadtally.metrics.series import (
    EXACT_KEY_CARDINALITY_SQL,
    estimate_key_cardinality,
    query_approx_key_cardinality,
)
from loadtally.reports.hosts import (
    SORTED_DURATIONS_SQL,
    query_approx_duration_quantiles,
)
from loadtally.reports.sample import (
    SAMPLED_POPULATION_SQL,
    query_task_event_sample,
    sample_task_events,
)
from loadtally.sources.tables import read_table
from tests.compare import to_sorted_rows, run_sql


def close_enough(estimate, exact):
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def test_duration_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    durations = dict(to_sorted_rows(run_sql(data_dir, SORTED_DURATIONS_SQL)))
    estimates = to_sorted_rows(query_approx_duration_quantiles(spark, data_dir))
    assert {row[0]: row[1] for row in estimates} == {
        host: len(values) for host, values in durations.items()
    }
    for host, count, *quantiles in estimates:
        assert quantiles == sorted(quantiles) and set(quantiles) <= set(durations[host])
        for probability, value in zip((0.5, 0.95, 0.99), quantiles):
            assert (
                bisect_left(durations[host], value) <= (probability + 0.005) * count + 1
            )
            assert (
                bisect_right(durations[host], value)
                >= (probability - 0.005) * count - 1
            )


def test_daily_and_overall_key_cardinality_are_within_tolerance(spark, data_dir):
    estimates = to_sorted_rows(query_approx_key_cardinality(spark, data_dir))
    for estimate, exact in zip(
        estimates,
        to_sorted_rows(run_sql(data_dir, EXACT_KEY_CARDINALITY_SQL)),
        strict=True,
    ):
        assert estimate[:3] == exact[:3] and all(
            map(close_enough, estimate[3:], exact[3:])
        )


def test_estimates_are_within_tolerance_for_high_cardinality_metric_family(spark):
    column_exprs = [
        "string(id % 2) AS app_id",
        "'f.' || (id div 2) AS key",
        "id * 400 AS sent_ms",
    ]
    overall = (
        estimate_key_cardinality(spark.range(600_000).selectExpr(column_exprs))
        .filter("period = 'all'")
        .first()
    )
    assert close_enough(overall.distinct_keys, 300_000) and close_enough(
        overall.distinct_series, 600_000
    )


def test_load_profile_has_exact_null_counts_and_approx_distinct_counts(spark, data_dir):
    profile = to_sorted_rows(query_approx_load_profile(spark, data_dir))
    for estimate, exact in zip(
        profile, to_sorted_rows(run_sql(data_dir, EXACT_PROFILE_SQL)), strict=True
    ):
        assert estimate[:3] == exact[:3] and close_enough(estimate[3], exact[3])


def test_sample_includes_all_failures_and_about_five_percent_of_successes(
    spark, data_dir
):
    events = to_sorted_rows(run_sql(data_dir, SAMPLED_POPULATION_SQL))
    weighted = {(*event, 20 if event[2] == "Success" else 1) for event in events}
    sample = to_sorted_rows(query_task_event_sample(spark, data_dir))
    assert (
        len(sample) == len(set(sample))
        and {row for row in weighted if row[3] == 1} <= set(sample) <= weighted
    )
    for app_id in {None, *(event[1] for event in events)}:
        total_successes, sampled_successes = (
            sum(row[3] == 20 and app_id in (None, row[1]) for row in rows)
            for rows in (weighted, sample)
        )
        assert abs(sampled_successes - total_successes / 20) <= 5 + 6 * math.sqrt(
            total_successes / 20
        )


def test_sample_is_independent_of_row_order_and_duplicates(spark, sample_dir):
    events_df = read_table(spark, sample_dir, "task_events")
    shuffled_df = (
        events_df.union(events_df).repartition(5).sortWithinPartitions(desc("host"))
    )
    assert to_sorted_rows(sample_task_events(shuffled_df)) == to_sorted_rows(
        sample_task_events(events_df)
    )
