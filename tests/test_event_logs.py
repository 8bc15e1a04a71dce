"""Tests for jobs that read event log directories. Log lines are synthetic, and some are intentionally malformed."""

import bz2
import gzip
import json

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from loadtally.eventlog.metrics_job import (
    message_counters,
    publish_log_metrics,
    read_log_metrics,
)
from loadtally.eventlog.parse import parse_task_ends
from loadtally.eventlog.utilization import executor_utilization
from loadtally.sources import event_logs, small_files
from loadtally.streaming.counters import ApplicationMonitor
from tests.builders import table
from tests.compare import to_sorted_rows
from tests.conftest import settings

ENVIRONMENT_EVENT = {
    "Event": "SparkListenerEnvironmentUpdate",
    "Spark Properties": {"spark.driver.host": "d0.example.org"},
}
APP_START_EVENT = {
    "Event": "SparkListenerApplicationStart",
    "App Name": "demo",
    "Timestamp": 1000,
}
APP_END_EVENT = {"Event": "SparkListenerApplicationEnd", "Timestamp": 5500}


def make_task_end_event(reason, details=None):
    return {
        "Event": "SparkListenerTaskEnd",
        "Task End Reason": {"Reason": reason} | (details or {}),
        "Task Info": {"Task ID": 1, "Host": "w1.example.org"},
        "Task Metrics": {"Input Metrics": {"Records Read": 10}},
    }


def write_log(log_dir, app_id, file_index, *events, compressed=False):
    path = (
        log_dir
        / f"eventlog_v2_{app_id}"
        / f"events_{file_index}_{app_id}{'.gz' if compressed else ''}"
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    content = "".join(
        f"{event if isinstance(event, str) else json.dumps(event)}\n"
        for event in events
    ).encode()
    path.write_bytes(gzip.compress(content) if compressed else content)


def test_job_publishes_all_metrics_and_overwrites_on_rerun(spark, tmp_path):
    log_dir = tmp_path / "logs"
    output_dir = str(tmp_path / "metrics")
    chained_exception = {
        "Class Name": "a.B",
        "Description": "outer",
        "Full Stack Trace": "a.B\nCaused by: c.D: disk.full\n",
    }
    write_log(
        log_dir,
        "app 1+",
        1,
        ENVIRONMENT_EVENT,
        APP_START_EVENT,
        make_task_end_event("Success"),
        "",
        '{"Event":',
    )
    write_log(
        log_dir,
        "app 1+",
        2,
        make_task_end_event("ExceptionFailure", chained_exception),
        compressed=True,
    )
    (log_dir / "README").write_text("not a log\n")
    first_run = publish_log_metrics(spark, str(log_dir), output_dir)
    assert (
        first_run.unreadable_lines == 2
        and first_run.metrics.filter("kind = 'gauge'").isEmpty()
    )

    write_log(log_dir, "app 1+", 3, APP_END_EVENT)
    publish_log_metrics(spark, str(log_dir), output_dir)
    assert [row[1:] for row in to_sorted_rows(read_log_metrics(spark, output_dir))] == [
        ("app 1+", "counter", "TaskStatus_ExceptionFailure.w1", 1),
        ("app 1+", "counter", "TaskStatus_ExceptionFailureMsg.disk_full", 1),
        ("app 1+", "counter", "TaskStatus_Success.w1", 1),
        ("app 1+", "counter", "Task_input_recordsRead.w1", 20),
        ("app 1+", "gauge", "applicationElapsedTimeInSecs.d0", 4500),
    ]


def test_single_file_logs_are_read_only_when_enabled(spark, tmp_path):
    log_dir = tmp_path / "logs"
    write_log(log_dir, "rolled", 1, make_task_end_event("Success"))
    (log_dir / "app-1").write_text(json.dumps(make_task_end_event("Success")))
    (log_dir / "app-2.inprogress").write_text(
        json.dumps(make_task_end_event("Success"))
    )
    for single_files, expected_app_ids in (
        (False, {"rolled"}),
        (True, {"rolled", "app-1", "app-2"}),
    ):
        published = publish_log_metrics(
            spark, str(log_dir), f"{tmp_path}/metrics", single_files
        )
        assert {row.app_id for row in published.metrics.collect()} == expected_app_ids


def test_non_exception_error_strings_are_reconstructed_from_event_fields(spark):
    events_by_tag = {
        "TaskKilled (queue_night)": make_task_end_event(
            "TaskKilled", {"Kill Reason": "queue.night"}
        ),
        "TaskKilled ()": make_task_end_event("TaskKilled"),
        "ExecutorLostFailure (executor ": make_task_end_event(
            "ExecutorLostFailure", {"Executor ID": "7"}
        ),
        "FetchFailed(BlockManagerId(7, ": make_task_end_event(
            "FetchFailed", {"Block Manager Address": {"Executor ID": "7"}}
        ),
        "FetchFailed(BlockManagerId(, w": make_task_end_event(
            "FetchFailed", {"Block Manager Address": {"Host": "w2"}}
        ),
        "FetchFailed(BlockManagerId(, ": make_task_end_event("FetchFailed"),
        "TaskCommitDenied (Driver denie": make_task_end_event("TaskCommitDenied"),
        "TaskResultLost (result lost fr": make_task_end_event("TaskResultLost"),
        "Resubmitted (resubmitted due t": make_task_end_event("Resubmitted"),
        "UnknownReason": make_task_end_event("UnknownReason")
        | {"Task Info": ["of", "the wrong type"]},
    }
    lines = [
        ("eventlog_v2_a/events_1_a", 1, json.dumps(event))
        for event in events_by_tag.values()
    ]
    counters_df = message_counters(table(spark, "event_log_lines", lines))
    assert {row.key for row in counters_df.collect()} == {
        f"TaskStatus_TaskFailedReasonMsg.{tag}" for tag in events_by_tag
    }


@pytest.mark.parametrize(
    "ending",
    [
        {"Reason": "TaskKilled", "Kill Reason": "drain"},
        {"Reason": "ExecutorLostFailure", "Executor ID": "7"},
        {
            "Reason": "FetchFailed",
            "Block Manager Address": {"Executor ID": "7", "Host": "w2", "Port": 1},
        },
        *(
            {"Reason": reason}
            for reason in (
                "TaskCommitDenied",
                "TaskResultLost",
                "Resubmitted",
                "UnknownReason",
            )
        ),
    ],
    ids=lambda ending: ending["Reason"],
)
def test_reconstructed_error_string_prefix_matches_spark(spark, ending):
    task_info = dict.fromkeys(
        ["Task ID", "Index", "Launch Time", "Getting Result Time", "Finish Time"], 1
    )
    task_info |= {"Executor ID": "1", "Host": "w1", "Locality": "ANY", "Failed": True}
    details = ending | dict.fromkeys(["Shuffle ID", "Map ID", "Reduce ID"], 0)
    event = make_task_end_event(None, details) | {
        "Stage ID": 0,
        "Task Type": "",
        "Task Info": task_info,
        "Task Metrics": None,
    }
    protocol = spark._jvm.org.apache.spark.util.JsonProtocol
    jvm_event = protocol.sparkEventFromJson(json.dumps(event))
    lines_df = table(
        spark,
        "event_log_lines",
        [("eventlog_v2_a/events_1_a", 1, protocol.sparkEventToJsonString(jvm_event))],
    )
    assert (
        parse_task_ends(lines_df).first().error_string[:30]
        == jvm_event.reason().toErrorString()[:30]
    )


def test_monitor_handles_out_of_order_files(spark, tmp_path):
    def write_and_process_log(file_index, *events):
        write_log(tmp_path / "logs", "a", file_index, *events)
        monitor = ApplicationMonitor(spark, str(tmp_path / "job"))
        monitor.catch_up(str(tmp_path / "logs"))
        return to_sorted_rows(monitor.read())

    assert write_and_process_log(
        2, make_task_end_event("Success"), make_task_end_event(None), "{"
    ) == [("a", "running", None, 1, 0, 10, 0)]
    assert write_and_process_log(3, APP_END_EVENT) == [
        ("a", "ended", None, 1, 0, 10, 0)
    ]
    assert write_and_process_log(
        1, APP_START_EVENT, make_task_end_event("TaskKilled")
    ) == [("a", "ended", 4500, 1, 1, 20, 0)]


def test_monitor_defers_committing_in_progress_file(spark, tmp_path):
    def poll_monitor():
        monitor = ApplicationMonitor(spark, str(tmp_path / "job"))
        monitor.catch_up(str(log_dir))
        return to_sorted_rows(
            monitor.read().select("state", "successes")
        ), to_sorted_rows(monitor.table.read().select("successes"))

    log_dir = tmp_path / "logs"
    success_event = make_task_end_event("Success")
    marker = log_dir / "eventlog_v2_a" / "appstatus_a.inprogress"
    write_log(log_dir, "a", 9, APP_START_EVENT, success_event)
    marker.touch()
    assert poll_monitor() == ([("running", 1)], [])
    write_log(log_dir, "a", 9, APP_START_EVENT, *[success_event] * 4)
    write_log(log_dir, "a", 10, success_event)
    assert poll_monitor() == ([("running", 5)], [(4,)])
    write_log(log_dir, "a", 10, *[success_event] * 6, APP_END_EVENT)
    marker.rename(marker.with_suffix(""))
    assert poll_monitor() == poll_monitor() == ([("ended", 10)], [(10,)])


def test_monitor_processes_initially_empty_file(spark, tmp_path):
    monitor = ApplicationMonitor(spark, str(tmp_path / "job"))
    app_dir = tmp_path / "logs" / "eventlog_v2_a"
    app_dir.mkdir(parents=True)
    for name in ("events_1_a", "appstatus_a.inprogress"):
        (app_dir / name).touch()
    monitor.catch_up(str(app_dir.parent))
    write_log(app_dir.parent, "a", 1, make_task_end_event("Success"), APP_END_EVENT)
    (app_dir / "appstatus_a.inprogress").rename(app_dir / "appstatus_a")
    monitor.catch_up(str(app_dir.parent))
    assert to_sorted_rows(monitor.read().select("state", "successes")) == [("ended", 1)]


def test_monitor_handles_special_characters_in_log_path(spark, tmp_path):
    write_log(tmp_path / "logs", "a [1]+{b}%20*", 1, APP_END_EVENT)
    monitor = ApplicationMonitor(spark, str(tmp_path / "job"))
    monitor.catch_up(str(tmp_path / "logs"))
    assert to_sorted_rows(monitor.read().select("app_id", "state")) == [
        ("a [1]+{b}%20*", "ended")
    ]


def test_completed_log_paths_are_not_collected_to_driver(spark, tmp_path, monkeypatch):
    def collect_spy(df):
        result = original_collect(df)
        row_counts.append(len(result))
        return result

    log_dir = tmp_path / "logs"
    dataframe_cls = type(spark.range(0))
    row_counts = []
    for app_index in range(100):
        write_log(log_dir, f"a{app_index}", 1, make_task_end_event("Success"))
    original_collect = dataframe_cls.collect
    monkeypatch.setattr(dataframe_cls, "collect", collect_spy)
    monitor = ApplicationMonitor(spark, str(tmp_path / "job"))
    monitor.catch_up(str(log_dir))
    assert to_sorted_rows(monitor.read().select("successes")) == [(1,)] * 100
    assert sum(row_counts) < 10
    # Spark's file source would checkpoint its in-memory file listing in this directory.
    assert not list((tmp_path / "job").glob("*/sources"))
    lines_df = event_logs.read_log_lines(spark, str(log_dir))
    assert lines_df.count() == 100 and not any(
        "eventlog_v2_" in path for path in lines_df.inputFiles()
    )


def test_executor_side_reader_matches_spark_text_reader(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(small_files, "SMALL_FILE_BYTES", 100_000)
    contents = {
        "plain": b"\xef\xbb\xbfone\r\n\n\xff\x00two\rthree",
        "a b+%20[1]/deep/er/file.1": b"nested\n",
        "members.gz": gzip.compress(b"one\ntw") + gzip.compress(b"o\n"),
        "frames.zstd": b"".join(
            pa.compress(part, "zstd", asbytes=True) for part in (b"one\ntw", b"o\n")
        ),
        "long.gz": gzip.compress(b"x" * 3_000_000 + b"\nshort" * 20_000),
        "other.bz2": bz2.compress(b"other codec\n"),
        "large": (b"y" * 999 + b"\n") * 200,
        "_day=1/file": b"partitioned\n",
        "empty": b"",
    } | dict.fromkeys([".hidden", "_temporary/file", "half._COPYING_"], b"skipped\n")
    for name, content in contents.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(content)
    comparison_cols = ["log_path", col("line").cast("binary")]
    expected = to_sorted_rows(
        event_logs.read_log_files(
            spark, [str(tmp_path)], recursiveFileLookup="true"
        ).select(comparison_cols)
    )
    assert len({path for path, _ in expected}) == 8
    assert (
        to_sorted_rows(
            event_logs.read_log_lines(spark, str(tmp_path)).select(comparison_cols)
        )
        == expected
    )


def test_monitor_counts_files_exactly_once_after_mid_batch_failure(
    spark, tmp_path, monkeypatch
):
    def fail_merge(*_):
        raise OSError("made-up failure")

    log_dir = tmp_path / "logs"
    job_dir = str(tmp_path / "job")
    for file_index in (1, 3):
        write_log(log_dir, "a", file_index, make_task_end_event("Success"))
        failing_monitor = ApplicationMonitor(spark, job_dir)
        monkeypatch.setattr(failing_monitor.table, "merge", fail_merge)
        with pytest.raises(Exception, match="made-up failure"):
            failing_monitor.catch_up(str(log_dir))
        write_log(log_dir, "a", file_index + 1, make_task_end_event("Success"))
        monitor = ApplicationMonitor(spark, job_dir)
        monitor.catch_up(str(log_dir))
        assert to_sorted_rows(monitor.read().select("successes")) == [(file_index + 1,)]
    batches = monitor.table.batches()
    monitor.catch_up(str(log_dir))
    assert monitor.table.batches() == batches


def test_monitor_counts_files_exactly_once_when_options_change(spark, tmp_path):
    for file_index, options in enumerate([{}, {"maxFilesPerTrigger": "1"}, {}], 1):
        write_log(tmp_path / "logs", "a", file_index, make_task_end_event("Success"))
        monitor = ApplicationMonitor(spark, str(tmp_path / "job"))
        monitor.catch_up(str(tmp_path / "logs"), **options)
        assert to_sorted_rows(monitor.read().select("successes")) == [(file_index,)]


def test_reads_logs_from_hadoop_only_filesystem(spark, tmp_path):
    log_dir = tmp_path / "logs"
    viewfs_uri = "viewfs://cluster/logs"
    for file_index in (1, 2):
        write_log(log_dir, "a", file_index, make_task_end_event("Success"))
    (log_dir / "eventlog_v2_a" / "appstatus_a.inprogress").touch()
    with settings(spark, {"fs.viewfs.mounttable.cluster.link./logs": log_dir.as_uri()}):
        monitor = ApplicationMonitor(spark, str(tmp_path / "job"))
        monitor.catch_up(viewfs_uri)
        assert (
            monitor.read().first().successes,
            monitor.table.read().first().successes,
        ) == (2, 1)
        assert event_logs.read_log_lines(spark, viewfs_uri).count() == 2


def executor(action, executor_id, timestamp_ms, cores=None):
    event = {
        "Event": f"SparkListenerExecutor{action}",
        "Executor ID": executor_id,
        "Timestamp": timestamp_ms,
    }
    return event | {"Executor Info": {"Total Cores": cores}}


def attempt(task_id, executor_id, launch_ms, finish_ms):
    task_info = {
        "Task ID": task_id,
        "Executor ID": executor_id,
        "Launch Time": launch_ms,
        "Finish Time": finish_ms,
    }
    return {"Event": "SparkListenerTaskEnd", "Task Info": task_info}


def compute_utilization(spark, events):
    lines_df = table(
        spark,
        "event_log_lines",
        [("eventlog_v2_a/events_1_a", 1, json.dumps(event)) for event in events],
    )
    return to_sorted_rows(executor_utilization(lines_df))


def test_executors_stay_allocated_until_removal_or_end_of_log(spark):
    events = [
        ENVIRONMENT_EVENT | {"Spark Properties": {"spark.executor.cores": "2"}},
        APP_END_EVENT,
    ]
    events += [executor("Added", "1", 1500)] * 2 + [executor("Added", "2", 2000)]
    events += [executor("Removed", "2", 3000), executor("Removed", "2", 3500)]
    events += [attempt(0, "1", 2000, 4000)] * 2 + [attempt(1, "1", 2000, 2500)]
    assert compute_utilization(spark, events) == [
        ("a", 2, 1, 4, 10_000, 2500, False, 0.25)
    ]


def test_utilization_is_weighted_by_executor_cores_and_task_cpus(spark):
    events = [
        ENVIRONMENT_EVENT | {"Spark Properties": {"spark.task.cpus": "4"}},
        APP_END_EVENT,
        attempt(0, "2", 4500, 5350),
    ]
    events += [
        executor("Added", "1", 4500, cores=1),
        executor("Added", "2", 4500, cores=16),
    ]
    assert compute_utilization(spark, events) == [
        ("a", 2, 1, 17, 17_000, 3400, False, 0.2)
    ]


def test_utilization_includes_attempts_without_executor_added_event(spark):
    events = [
        APP_END_EVENT,
        attempt(0, "never added", 3500, 4400),
        attempt(1, None, 0, 100),
    ]
    assert compute_utilization(spark, events) == [("a", 1, 0, 1, 2000, 1000, True, 0.5)]
