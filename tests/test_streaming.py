"""Test streaming jobs with late data, restarts and mid-batch crashes."""

import pytest
from pyspark.errors import StreamingQueryException

from loadtally.sources.sessions import create_tuned_session
from loadtally.sources.workspace import SHARED_FOLDER_SETTING, get_shared_folder
from loadtally.streaming.alerts import FailureAlerts, FailureBursts, OverdueLoads
from loadtally.streaming.counters import RunningCounters
from loadtally.streaming.landing import (
    FEED_COUNTS_SQL,
    StreamIngest,
    TaskEventLanding,
    query_stream_ingest,
)
from tests.builders import table, task_events, make_exception_fields
from tests.compare import to_sorted_rows, run_sql


def process_batch(job, df):
    """Write ``df`` as one input file, process all available data, and return the job's sorted output."""
    df.coalesce(1).write.parquet(f"{job.folder}/inbox", "append")
    job.catch_up(f"{job.folder}/inbox")
    return to_sorted_rows(job.read())


def crash_before_commit(job, df):
    """Process ``df``, injecting a failure after the job stores the batch but before Spark commits it."""
    original_store = job.store

    def store_then_fail(batch_df, batch_id):
        original_store(batch_df, batch_id)
        raise OSError("planted for the test")

    job.store = store_then_fail
    with pytest.raises(StreamingQueryException, match="planted"):
        process_batch(job, df)


def test_replayed_batch_is_not_double_counted(spark, tmp_path):
    success_df = task_events(spark, [{}])
    process_batch(RunningCounters(spark, str(tmp_path)), success_df)
    crash_before_commit(RunningCounters(spark, str(tmp_path)), success_df)
    assert process_batch(RunningCounters(spark, str(tmp_path)), success_df) == [
        ("app", "TaskStatus_Success.w1", 3)
    ]


def test_running_query_discovers_new_files(spark, tmp_path):
    job = RunningCounters(spark, f"{tmp_path}/job")
    input_dir = f"{tmp_path}/inbox"
    task_events(spark, [{}]).write.parquet(input_dir)
    query = job.start(job.source(input_dir), every="100 milliseconds")
    try:
        query.processAllAvailable()
        task_events(spark, [{}]).write.parquet(f"{input_dir}/later")
        query.processAllAvailable()
    finally:
        query.stop()
    assert job.read().first().value == 2


def test_notification_contains_only_changed_counters(spark, tmp_path):
    job = RunningCounters(spark, f"{tmp_path}/job")
    input_dir = f"{tmp_path}/inbox"
    sent = []
    for events in ([{}, {"host": "w2"}], [{"host": "w2"}]):
        task_events(spark, events).write.parquet(input_dir, "append")
        job.start(
            job.source(input_dir),
            None,
            notify=lambda df: sent.append(to_sorted_rows(df)),
        ).awaitTermination()
    assert len(sent[0]) == 2 and sent[1] == [("app", "TaskStatus_Success.w2", 2)]


def test_late_successes_retract_alert(spark, tmp_path):
    job = FailureAlerts(spark, str(tmp_path))
    assert process_batch(job, task_events(spark, [make_exception_fields("x")] * 3)) == [
        ("w1", -300_000, 3, 3),
        ("w1", 0, 3, 3),
    ]
    assert process_batch(job, task_events(spark, [{"finish_ms": 300_000}] * 3)) == [
        ("w1", -300_000, 3, 3)
    ]


def test_failed_alert_notification_is_retried_after_restart(spark, tmp_path):
    job = FailureAlerts(spark, f"{tmp_path}/job")
    input_dir = f"{tmp_path}/inbox"
    sent = []
    task_events(spark, [make_exception_fields("x")] * 3).write.parquet(input_dir)
    with pytest.raises(StreamingQueryException, match="ZeroDivisionError"):
        job.start(
            job.source(input_dir), None, notify=lambda df: 1 / 0
        ).awaitTermination()
    job.start(
        job.source(input_dir), None, notify=lambda df: sent.append(to_sorted_rows(df))
    ).awaitTermination()
    assert sent == [[("w1", -300_000, 3, 3), ("w1", 0, 3, 3)]]


def test_failure_alerts_accept_custom_thresholds(spark, tmp_path):
    job = FailureAlerts(
        spark, str(tmp_path), window="1 minute", slide="1 minute", min_failures=1
    )
    assert process_batch(
        job, task_events(spark, [make_exception_fields("x", finish_ms=61_000)])
    ) == [("w1", 60_000, 1, 1)]


def test_late_failure_merges_two_bursts(spark, tmp_path):
    job = FailureBursts(spark, str(tmp_path))
    initial_events = [
        make_exception_fields("x", finish_ms=ms)
        for ms in (0, 1, 2, 120_002, 120_003, 120_004)
    ]
    assert process_batch(job, task_events(spark, initial_events)) == [
        ("app", 0, 2, 3, 3),
        ("app", 120_002, 120_004, 3, 3),
    ]
    late_events = [{"reason": "TaskKilled", "finish_ms": 60_002}]
    assert process_batch(job, task_events(spark, late_events)) == [
        ("app", 0, 120_004, 7, 6)
    ]


def test_load_becomes_overdue_as_other_loads_advance_event_time(spark, tmp_path):
    job = OverdueLoads(spark, str(tmp_path))

    def process_events(*events):
        return process_batch(job, table(spark, "audit_events", events))

    assert process_events(("a", 1, "start", 0), ("b", 2, "error", 600_000)) == []
    assert process_events(("c", 1, "start", 600_001)) == [
        ("a", "silent", 0, None, 600_001)
    ]
    assert process_events(("a", 2, "success", 5)) == []


def test_ingests_events_exactly_once_and_quarantines_null_reasons(spark, tmp_path):
    events_df = task_events(
        spark, [{}, {"task_id": 0, "received_ms": 10**9}, {"reason": None}]
    )
    crash_before_commit(
        TaskEventLanding(spark, str(tmp_path)), events_df.filter("event_id <> 1")
    )
    job = TaskEventLanding(spark, str(tmp_path))
    assert process_batch(job, events_df.filter("event_id < 2")) == to_sorted_rows(
        events_df.filter("event_id < 2")
    )
    assert to_sorted_rows(job.quarantine.read()) == to_sorted_rows(
        events_df.filter("event_id = 2")
    )


def test_missing_audit_row_is_backfilled_on_restart(spark, tmp_path):
    failing_job = StreamIngest(spark, str(tmp_path), "id bigint")
    failing_job.audit.append = lambda name, df: None
    crash_before_commit(failing_job, spark.range(3))
    job = StreamIngest(spark, str(tmp_path), "id bigint")
    assert process_batch(job, spark.range(2)) == [(0,), (0,), (1,), (1,), (2,)]
    assert to_sorted_rows(job.audit.read().select("batch_id", "records")) == [
        (0, 3),
        (1, 2),
    ]


def test_replayed_feed_is_fully_ingested_and_counted(spark, data_dir):
    expected = to_sorted_rows(run_sql(data_dir, FEED_COUNTS_SQL))[0]
    result = query_stream_ingest(spark, data_dir).first()
    assert result[:3] == expected and result.batches == (
        3 if result.records_landed else 1
    )


def test_streaming_session_inherits_caller_conf_without_modifying_it(spark, as_if_huge):
    original_conf = spark.conf.getAll
    session = create_tuned_session(spark)
    assert (
        original_conf.items() <= session.conf.getAll.items()
        and spark.conf.getAll == original_conf
    )
    assert "RocksDB" in session.conf.get("spark.sql.streaming.stateStore.providerClass")


def test_shared_folder_configured_after_startup_is_propagated(spark, tmp_path):
    session = spark.newSession()
    # Mimic how SparkSession.builder applies its options to an existing session.
    session._jsparkSession.sessionState().conf().setConfString(
        SHARED_FOLDER_SETTING, str(tmp_path)
    )
    assert get_shared_folder(create_tuned_session(session)) == str(tmp_path)
