"""Check that a load's task metrics are complete, isolated from other jobs, and published while it runs."""

import threading
import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.functions import assert_true, col

from loadtally.ingest.audit import AuditTrail
from loadtally.ingest.load import Hooks, Load
from loadtally.ingest.measured import (
    measuring,
    query_ingest_with_task_metrics,
    query_live_task_metrics,
    run_measured,
    run_totals,
)
from loadtally.ingest.task_feed import TaskFeedError, TaskFeed
from loadtally.metrics.registry import MetricsRegistry
from loadtally.reports.diagnosis import diagnose_failed_loads, summarize_audited_runs
from loadtally.sources.tables import read_table, table_path
from loadtally.sources.workspace import stored_bytes
from loadtally.sources.writers import PathSink


def get_values_by_family(metrics_df):
    return {row.key.partition(".")[0]: row.value for row in metrics_df.collect()}


def test_task_io_metrics_match_observed_record_count(spark, data_dir):
    order_count = read_table(spark, data_dir, "orders").count()
    totals = query_ingest_with_task_metrics(spark, data_dir).first()
    assert (
        totals.records_observed
        == totals.records_read
        == totals.records_written
        == order_count
    )
    assert (
        totals.failed_attempts == 0
        and totals.successful_attempts > 0
        and totals.elapsed_ms > 0
    )
    assert not order_count or (totals.bytes_read > 0 and totals.bytes_written > 0)


def test_successful_run_publishes_all_metric_families(spark, sample_dir):
    metrics_df = query_live_task_metrics(spark, sample_dir)
    assert {row.namespace for row in metrics_df.collect()} == {"custom_metrics"}
    assert set(get_values_by_family(metrics_df)) == {
        "TaskStatus_Success",
        "Task_input_bytesRead",
        "Task_input_recordsRead",
        "Task_output_bytesWritten",
        "Task_output_recordsWritten",
        "applicationElapsedTimeInSecs",
    }


def test_counters_are_published_before_stage_completes(spark, tmp_path):
    registry = MetricsRegistry(spark, f"{tmp_path}/metrics")
    release_marker = tmp_path / "gate"

    def block_last_task(batches):
        for batch in batches:
            while batch["id"][0].as_py() > 0 and not release_marker.exists():
                time.sleep(0.05)
            yield batch

    def read(spark):
        return spark.range(0, 200, 1, 2).mapInArrow(block_last_task, "id bigint")

    load_thread = threading.Thread(
        target=run_measured,
        args=(spark, Load(read, PathSink(f"{tmp_path}/out")), registry),
    )
    load_thread.start()
    try:
        deadline = time.monotonic() + 60
        while not registry.entries.batches() and time.monotonic() < deadline:
            time.sleep(0.1)
        partial_metrics = get_values_by_family(registry.read())
    finally:
        release_marker.touch()
        load_thread.join()
    assert (
        partial_metrics["Task_output_recordsWritten"] == 100
        and "applicationElapsedTimeInSecs" not in partial_metrics
    )
    assert get_values_by_family(registry.read())["Task_output_recordsWritten"] == 200


def test_metrics_exclude_other_jobs_in_same_session(spark, tmp_path):
    def write_with_concurrent_job(df):
        background_thread = threading.Thread(
            target=PathSink(f"{tmp_path}/other"), args=(spark.range(999),)
        )
        background_thread.start()
        PathSink(f"{tmp_path}/out")(df)
        background_thread.join()

    registry = MetricsRegistry(spark, f"{tmp_path}/metrics")
    report = run_measured(
        spark,
        Load(lambda spark: spark.range(0, 30, 1, 3), write_with_concurrent_job),
        registry,
    )
    totals = run_totals(registry, report).first()
    assert (totals.records_written, totals.successful_attempts) == (30, 3)


def test_failed_load_publishes_failure_metrics_before_raising(spark, tmp_path):
    def read(spark):
        return spark.range(0, 1, 1, 1).filter(
            assert_true(col("id") > 0, "planted").isNull()
        )

    registry = MetricsRegistry(spark, f"{tmp_path}/metrics")
    with pytest.raises(Exception, match="planted"):
        run_measured(spark, Load(read, PathSink(f"{tmp_path}/out")), registry)
    metrics = get_values_by_family(registry.read())
    assert (
        metrics["TaskStatus_ExceptionFailure"]
        == metrics["TaskStatus_ExceptionFailureMsg"]
        == 1
    )
    assert "applicationElapsedTimeInSecs" in metrics


def test_context_manager_collects_metrics_for_arbitrary_jobs(spark, tmp_path):
    registry = MetricsRegistry(spark, f"{tmp_path}/metrics")
    with measuring(spark, registry, "report"):
        for num_rows in (10, 200):
            spark.range(num_rows).write.parquet(f"{tmp_path}/out", "append")
    assert get_values_by_family(registry.read())["Task_output_recordsWritten"] == 210


def test_registry_failure_does_not_mask_original_error(spark, tmp_path):
    (tmp_path / "a file").touch()
    with pytest.raises(KeyError) as exc_info, measuring(
        spark, MetricsRegistry(spark, f"{tmp_path}/a file"), "run"
    ):
        raise KeyError("planted for the test")
    assert "another occurred" in exc_info.value.__notes__[0]


def test_concurrent_loads_share_registry(spark, tmp_path):
    def run_load(num_rows):
        load = Load(
            lambda spark: spark.range(num_rows),
            PathSink(f"{tmp_path}/{num_rows}"),
            name=str(num_rows),
        )
        return run_measured(spark, load, MetricsRegistry(spark, f"{tmp_path}/metrics"))

    with ThreadPoolExecutor(6) as pool:
        reports = list(pool.map(run_load, range(10, 16)))
    records_written_df = (
        MetricsRegistry(spark, f"{tmp_path}/metrics")
        .read()
        .filter("key LIKE 'Task_output_recordsWritten.%'")
    )
    assert dict(records_written_df.select("app_id", "value").collect()) == {
        report.run_id: report.records for report in reports
    }


def test_slow_sink_receives_exact_totals_in_coalesced_batches(spark, tmp_path):
    class SlowRegistry(MetricsRegistry):
        def publish(self, batch, updates):
            write_finished.wait()
            super().publish(batch, updates)

    write_finished = threading.Event()
    registry = SlowRegistry(spark, f"{tmp_path}/metrics")
    completion_hooks = [
        lambda spark: time.sleep(0.5),
        lambda spark: write_finished.set(),
    ]
    load = Load(
        lambda spark: spark.range(0, 4000, 1, 200),
        PathSink(f"{tmp_path}/out"),
        Hooks([], completion_hooks, completion_hooks),
    )
    totals = run_totals(
        registry, run_measured(spark, load, registry, every=0.05)
    ).first()
    assert (totals.records_written, totals.successful_attempts) == (4000, 200)
    assert len(registry.entries.batches()) <= 4


def test_spooling_avoids_per_event_py4j_calls(spark, monkeypatch):
    client = spark.sparkContext._gateway._gateway_client
    command_types = []
    original_send = client.send_command
    with TaskFeed(spark) as feed:
        with feed.watching():
            spark.range(0, 1000, 1, 1000).write.format("noop").mode("append").save()
        feed.end()
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        with monkeypatch.context() as patch:
            patch.setattr(
                client,
                "send_command",
                lambda command, **kwargs: command_types.append(command[0])
                or original_send(command, **kwargs),
            )
            path = feed.spool()
        assert (
            feed.finished
            and command_types.count("c") < 100
            and spark.read.text(path).count() == 1000
        )


def test_dropped_listener_events_raise_after_load_completes(spark, tmp_path):
    def simulate_dropped_event(spark):
        metrics = spark.sparkContext._jsc.sc().listenerBus().metrics().metricRegistry()
        metrics.getCounters()["queue.shared.numDroppedEvents"].inc()

    load = Load(
        lambda spark: spark.range(5),
        PathSink(f"{tmp_path}/out"),
        Hooks([simulate_dropped_event]),
    )
    with pytest.raises(TaskFeedError):
        run_measured(spark, load, MetricsRegistry(spark, f"{tmp_path}/metrics"))
    assert spark.read.parquet(f"{tmp_path}/out").count() == 5


def test_metrics_exclude_hook_and_audit_writes_and_tables_share_run_id(spark, tmp_path):
    audit_trail = AuditTrail(spark, f"{tmp_path}/audit")
    registry = MetricsRegistry(spark, f"{tmp_path}/metrics")
    hooks = Hooks([lambda spark: spark.range(9).write.parquet(f"{tmp_path}/hook")])
    load = Load(
        lambda spark: spark.range(50),
        PathSink(f"{tmp_path}/out"),
        hooks,
        audit_trail,
        name="team/job 1",
    )
    report = run_measured(spark, load, registry)
    assert run_totals(registry, report).first().records_written == 50
    assert summarize_audited_runs(
        audit_trail.read(), audit_trail.task_events()
    ).collect() == [(report.run_id, "success", 50, 50, False, None)]


def test_failed_load_records_task_attempts_and_stack_trace(spark, tmp_path, caplog):
    def write_and_wrap(df):
        try:
            PathSink(f"{tmp_path}/out")(
                df.filter(assert_true(col("id") > 0, "planted").isNull())
            )
        except Exception as error:
            raise OSError("wrapped") from error

    audit_trail = AuditTrail(spark, f"{tmp_path}/audit")
    with pytest.raises(OSError):
        run_measured(
            spark,
            Load(
                lambda spark: spark.range(0, 1, 1, 1), write_and_wrap, audit=audit_trail
            ),
        )
    run = summarize_audited_runs(audit_trail.read(), audit_trail.task_events()).first()
    assert run.tasks_threw
    assert all(
        fragment in run.trace
        for fragment in ("write_and_wrap", "planted", "wrapped", "at org.apache")
    )
    assert (
        diagnose_failed_loads(audit_trail.read(), audit_trail.task_events())
        .first()
        .phase
        == "in_tasks"
    )
    assert "write_and_wrap" in caplog.text


def test_bytes_read_matches_input_file_size(spark, sample_dir):
    size_bytes = stored_bytes(spark, table_path(sample_dir, "orders"))
    assert query_ingest_with_task_metrics(
        spark, sample_dir
    ).first().bytes_read == pytest.approx(size_bytes, rel=0.02)
