"""Check counter keys and values against hand-computed results."""

from loadtally.functions.outcomes import VOLUMES
from loadtally.metrics.counters import (
    export_increments,
    compute_elapsed_gauges,
    compute_metric_counters,
)
from tests.builders import table, task_events, make_exception_fields
from tests.compare import to_sorted_rows


def make_io_volumes(*values):
    return dict(zip(VOLUMES, values))


EVENTS = [
    {"host": "w1.example.org"} | make_io_volumes(100, 10, 80, 10),
    {"host": "w1.example.net"} | make_io_volumes(50, 5, 40, 5),
    make_exception_fields("outer", has_cause=True, cause_message="disk.full")
    | make_io_volumes(7, 1, 0, 0),
    make_exception_fields("Cannot parse field a.b.c in record 42", host="10.0.0.7")
    | make_io_volumes(3, 1, 0, 0),
    make_exception_fields(None, has_exception=False, host="10.0.0.8")
    | make_io_volumes(0, 0, 0, 0),
    make_exception_fields("outer", has_cause=True, host="10.0.0.8")
    | make_io_volumes(0, 0, 0, 0),
    {"reason": "TaskKilled", "error_string": "TaskKilled (another attempt succeeded)"}
    | make_io_volumes(20, 2, 0, 0),
    {
        "host": "w2",
        "reason": "ExecutorLostFailure",
        "error_string": "ExecutorLostFailure (executor 7 exited)",
    },
    {"host": "w3", "reason": None} | make_io_volumes(9, 9, 9, 9),
]

EXPECTED_COUNTERS = {
    "TaskStatus_Success.w1": 2,
    "TaskStatus_ExceptionFailure.w1": 1,
    "TaskStatus_ExceptionFailure.10": 3,
    "TaskStatus_ExceptionFailureMsg.disk_full": 1,
    "TaskStatus_ExceptionFailureMsg.Cannot parse field a_b_c in re": 1,
    "TaskStatus_ExceptionFailureMsg.UNKNOWN": 1,
    "TaskStatus_ExceptionFailureMsg.": 1,
    "TaskStatus_TaskFailedReason.w1": 1,
    "TaskStatus_TaskFailedReason.w2": 1,
    "TaskStatus_TaskFailedReasonMsg.TaskKilled (another attempt su": 1,
    "TaskStatus_TaskFailedReasonMsg.ExecutorLostFailure (executor ": 1,
    "Task_input_bytesRead.w1": 177,
    "Task_input_bytesRead.10": 3,
    "Task_input_recordsRead.w1": 18,
    "Task_input_recordsRead.10": 1,
    "Task_output_bytesWritten.w1": 120,
    "Task_output_bytesWritten.10": 0,
    "Task_output_recordsWritten.w1": 15,
    "Task_output_recordsWritten.10": 0,
}


def test_computes_counters_for_all_task_outcomes(spark):
    assert {
        row.key: row.value
        for row in compute_metric_counters(task_events(spark, EVENTS)).collect()
    } == EXPECTED_COUNTERS


def test_custom_sink_receives_all_increments_unaggregated(spark):
    report = export_increments(task_events(spark, EVENTS), lambda df: df.collect())
    status_count = 8
    message_count = 6
    volume_count = 7 * 4
    assert (
        report.records
        == len(report.result)
        == status_count + message_count + volume_count
    )
    assert {
        key: sum(row.value for row in report.result if row.key == key)
        for key in EXPECTED_COUNTERS
    } == EXPECTED_COUNTERS


def test_elapsed_gauge_uses_untruncated_short_hostname_and_milliseconds(spark):
    runs = [
        ("a", None, "d" * 40 + ".example.org", 1000, 5500),
        ("b", None, None, 7, None),
        ("c", None, "", 9, 8),
    ]
    assert to_sorted_rows(compute_elapsed_gauges(table(spark, "app_runs", runs))) == [
        ("a", "applicationElapsedTimeInSecs." + "d" * 40, 4500),
        ("b", "applicationElapsedTimeInSecs.UNKNOWN", None),
        ("c", "applicationElapsedTimeInSecs.", -1),
    ]
