"""Test reports on small inputs against hand-computed expected results."""

import datetime

import pytest

from loadtally.functions.times import DAY_MS, MINUTE_MS
from loadtally.ingest.history import record_history
from loadtally.metrics.export import format_graphite_lines
from loadtally.reports.collection import compute_event_lateness
from loadtally.reports.diagnosis import (
    diagnose_failed_loads,
    compute_retry_effectiveness,
)
from tests.builders import table, task_events, make_exception_fields
from tests.compare import to_sorted_rows
from tests.conftest import LARGE_SCALE_CONF, settings


def make_task_attempt(task_index, launch_ms, finish_ms, host="w1"):
    return {
        "task_index": task_index,
        "launch_ms": launch_ms,
        "finish_ms": finish_ms,
        "host": host,
    }


@pytest.mark.parametrize("sizes", [{}, LARGE_SCALE_CONF])
def test_only_attempts_launched_after_failure_count_as_retries(spark, sizes):
    events = [
        # A speculative attempt finishes first, so the original attempt is killed.
        make_task_attempt(0, 0, 51)
        | {"reason": "TaskKilled", "error_string": "beaten"},
        make_task_attempt(0, 30, 50, "w2"),
        # Two retries: the one on the same host fails, and the one on another host succeeds.
        make_task_attempt(1, 0, 10) | make_exception_fields("flaky"),
        make_task_attempt(1, 10, 20) | make_exception_fields("flaky"),
        make_task_attempt(1, 25, 30, "w2"),
        # An attempt that was already running is not a retry, and a zero-duration attempt is not its own retry.
        make_task_attempt(2, 0, 10) | make_exception_fields("fatal"),
        make_task_attempt(2, 5, 15) | make_exception_fields("fatal"),
        make_task_attempt(3, 7, 7) | make_exception_fields("fatal"),
    ]
    with settings(spark, sizes):
        assert to_sorted_rows(
            compute_retry_effectiveness(task_events(spark, events))
        ) == [
            ("beaten", 1, 1, 0, 0, 0, 0, None),
            ("fatal", 3, 0, 0, 0, 0, 0, None),
            ("flaky", 2, 0, 2, 1, 1, 0, 0.5),
        ]


def test_failed_load_diagnosis_reports_phase_and_most_common_failure(spark):
    end_events = [
        ("tasks", 2, "error", "aborted"),
        ("reader", 2, "error", "no path"),
        ("good", 2, "success", None),
    ]
    end_events += [("hook", 2, "success", None), ("hook", 3, "error", "no mail")]
    audit_df = table(
        spark,
        "audit_events",
        [dict(zip(("app_id", "seq", "event", "error"), row)) for row in end_events],
    )
    message_hosts = [("a.b", "w1"), ("a.b", "w2"), ("c", "w2")]
    failures = [
        make_exception_fields(message, app_id="tasks", host=host)
        for message, host in message_hosts
    ]
    events_df = task_events(
        spark,
        [
            *failures,
            make_exception_fields("survived", app_id="good"),
            {"app_id": "hook"},
        ],
    )
    assert to_sorted_rows(
        diagnose_failed_loads(audit_df, events_df.union(events_df))
    ) == [
        ("hook", "after_write", "no mail", 0, None, 0, None, 0),
        ("reader", "outside_tasks", "no path", 0, None, 0, None, 0),
        ("tasks", "in_tasks", "aborted", 3, "a_b", 2, "w2", 2),
    ]


def test_lateness_deduplicates_events_and_counts_duplicates_separately(spark):
    delays = [MINUTE_MS, MINUTE_MS + 1, 2 * DAY_MS]
    events_df = task_events(
        spark, [{"finish_ms": 0, "received_ms": delay} for delay in delays]
    )
    assert to_sorted_rows(
        compute_event_lateness(events_df.union(events_df.filter("event_id = 2")))
    ) == [
        (
            datetime.date(1970, 1, 1),
            3,
            1,
            2,
            1,
            1,
            2 * DAY_MS,
            datetime.date(1970, 1, 3),
        )
    ]


def test_version_is_valid_until_next_version(spark):
    versions = [
        (1, 20, 5),
        (1, None, 9),
        (1, 10, 7),
        (1, 10, 7),
        (1, 20, 6),
        (2, None, 1),
        (None, 30, 2),
    ]
    history_df = record_history(
        spark.createDataFrame(versions, "key int, time int, id int"),
        "key",
        "time",
        "id",
    )
    assert {
        row.id: (row.valid_until, row.is_current) for row in history_df.collect()
    } == {
        9: (10, False),
        7: (20, False),
        5: (20, False),
        6: (None, True),
        1: (None, True),
    }
    assert history_df.count() == 5


def test_graphite_paths_have_no_empty_nodes_or_special_characters(spark):
    updates = [
        ("a.1", 1, "counter", "Msg.", 2, 0),
        ("a.1", 2, "counter", "Msg./tmp/x (a, b); [*]", 3, 0),
        ("a.1", 3, "counter", "Msg.{tmp}x a b?", 4, MINUTE_MS),
        ("a.1", 4, "gauge", "time.w 1", 9, MINUTE_MS),
    ]
    assert sorted(
        row.line
        for row in format_graphite_lines(
            table(spark, "metric_updates", updates * 2)
        ).collect()
    ) == [
        "a-1.custom_metrics.Msg.-tmp-x-a-b-.count 3 0",
        "a-1.custom_metrics.Msg.-tmp-x-a-b-.count 7 60",
        "a-1.custom_metrics.Msg._empty.count 2 0",
        "a-1.custom_metrics.time.w-1 9 60",
    ]
