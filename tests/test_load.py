"""Tests for load record counts, lifecycle hooks, audit trail and configuration."""

from datetime import datetime

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import array, assert_true, col, lit, unix_seconds

from loadtally.ingest.audit import AuditTrail
from loadtally.ingest.job import configured_load, parse_settings, query_ingest_audit
from loadtally.ingest.load import Hooks, Load
from loadtally.ingest.many import load_tables
from loadtally.reports.loads import load_run_status
from loadtally.sources.readers import LiteralSource, PathSource, TextSource
from loadtally.sources.tables import read_table
from loadtally.sources.writers import ConsoleSink, PathSink
from tests.compare import to_sorted_rows
from tests.conftest import settings as session_settings


def discard(rows):
    rows.write.format("noop").mode("append").save()


class RecordingLoad:
    """A load that records the call order of its steps and raises in any step listed in ``failing_steps``."""

    def __init__(self, *failing_steps):
        self.failing = failing_steps
        self.calls = []
        self.events = []
        hooks = Hooks(
            *(
                [self.step(f"{phase} 1"), self.step(f"{phase} 2")]
                for phase in ("start", "success", "error")
            )
        )
        read = self.step("read", lambda spark: spark.range(5))
        write = self.step("write", discard)
        self.load = Load(read, write, hooks, self.events.append)

    def step(self, name, action=lambda arg: None):
        def run(arg):
            self.calls.append(name)
            if name in self.failing:
                raise RuntimeError(name)
            return action(arg)

        return run


def test_hooks_run_once_before_read_and_after_write(spark):
    recorder = RecordingLoad()
    report = recorder.load.run(spark)
    assert recorder.calls == [
        "start 1",
        "start 2",
        "read",
        "write",
        "success 1",
        "success 2",
    ]
    assert [(row.seq, row.event, row.records) for row in recorder.events] == [
        (1, "start", None),
        (2, "success", 5),
    ]
    assert (report.status, report.records) == ("success", 5) and report.elapsed_ms >= 0


@pytest.mark.parametrize(
    ("failing", "before_error_hooks", "records"),
    [
        ("start 1", ["start 1"], None),
        ("read", ["start 1", "start 2", "read"], None),
        ("write", ["start 1", "start 2", "read", "write"], None),
        ("success 1", ["start 1", "start 2", "read", "write", "success 1"], 5),
    ],
)
def test_failure_runs_error_hooks_and_is_audited_and_reraised(
    spark, failing, before_error_hooks, records
):
    recorder = RecordingLoad(failing)
    with pytest.raises(RuntimeError, match=failing):
        recorder.load.run(spark)
    assert recorder.calls == [*before_error_hooks, "error 1", "error 2"]
    last_event = recorder.events[-1]
    assert (last_event.seq, last_event.event, last_event.records, last_event.error) == (
        2,
        "error",
        records,
        f"RuntimeError: {failing}",
    )


def test_failing_error_hook_preserves_original_error_and_audit_event(spark):
    recorder = RecordingLoad("write", "error 1")
    with pytest.raises(RuntimeError) as exc_info:
        recorder.load.run(spark)
    assert (
        exc_info.value.args == ("write",) and "error 1" in exc_info.value.__notes__[0]
    )
    assert recorder.calls[-1] == "error 2" and recorder.events[-1].event == "error"


def test_failed_write_commits_no_rows_and_reports_partial_count(spark, tmp_path):
    sink = PathSink(str(tmp_path / "out"))

    def write_and_fail_on_last_row(rows):
        sink(rows.filter(assert_true(col("id") < 799).isNull()))

    report = Load(
        lambda spark: spark.range(0, 800, 1, 8), write_and_fail_on_last_row
    ).attempt(spark)
    assert report.status == "error" and 0 <= report.records < 800
    assert spark.read.schema("id bigint").parquet(sink.path).count() == 0


def test_failed_write_commits_no_rows_when_cluster_uses_v2_committer(spark, tmp_path):
    # There are more tasks than cores, so some have finished before the last one starts and fails.
    num_tasks = 2 * spark.sparkContext.defaultParallelism
    sink = PathSink(str(tmp_path / "out"))
    df = spark.range(0, num_tasks, 1, num_tasks).filter(
        assert_true(col("id") < num_tasks - 1).isNull()
    )
    with session_settings(
        spark, {"mapreduce.fileoutputcommitter.algorithm.version": "2"}
    ):
        report = Load(lambda spark: df, sink).attempt(spark)
    assert (
        report.status == "error"
        and report.records > 0
        and sink.source("id bigint")(spark).isEmpty()
    )


def test_record_count_is_none_when_writer_triggers_no_action(spark):
    assert (
        Load(lambda spark: spark.range(5), lambda rows: None).run(spark).records is None
    )


def test_literal_source_is_previewed_and_counted(spark, capsys):
    report = Load(LiteralSource(["bob", "alice"]), ConsoleSink()).run(spark)
    assert report.records == 2 and to_sorted_rows(report.result) == [
        ("alice",),
        ("bob",),
    ]
    assert "alice" in capsys.readouterr().out


def test_literal_source_timestamps_are_independent_of_session_timezone(
    spark, as_if_huge
):
    timestamps = [
        datetime.fromisoformat(text)
        for text in ("1970-01-01T02:00+02:00", "1970-01-01T00:00")
    ]
    assert to_sorted_rows(
        LiteralSource(timestamps, "at timestamp")(spark).select(unix_seconds("at"))
    ) == [(0,), (0,)]


def test_empty_literal_source_preserves_schema(spark):
    report = Load(LiteralSource([]), ConsoleSink()).run(spark)
    assert report.records == 0 and report.result.dtypes == [("name", "string")]


def test_preview_handles_complex_types_and_special_column_names(spark):
    df = spark.range(50).select(
        array("id", lit(None)).alias("a.`b`"), lit("x" * 21).alias("long")
    )
    preview_df = ConsoleSink(rows=1)(df.filter("`a.``b```[0] = 7"))
    assert to_sorted_rows(preview_df) == [("[7, null]", "x" * 17 + "...")]


def test_text_source_reads_lines_verbatim(spark, tmp_path):
    (tmp_path / "names.txt").write_bytes(' a \n\nnull\r\n"q",x\né'.encode())
    assert {row.name for row in TextSource(str(tmp_path))(spark).collect()} == {
        " a ",
        "",
        "null",
        '"q",x',
        "é",
    }


@pytest.mark.parametrize(
    "settings", [{}, {"read.path": "/in"}, {"read.path": " ", "write.path": "/out"}]
)
def test_rejects_missing_path_setting(settings):
    with pytest.raises(ValueError, match=r"(read|write)\.path"):
        configured_load(settings)


@pytest.mark.parametrize(
    "source", ["/lake/orders", "/lake/orders/", "/lake/orders/day=1"]
)
def test_rejects_overwriting_source_path(source):
    with pytest.raises(ValueError, match="would delete"):
        configured_load(
            {
                "read.path": source,
                "write.path": "/lake/orders",
                "write.mode": "overwrite",
            }
        )
    assert configured_load(
        {"read.path": source, "write.path": "/lake/order", "write.mode": "overwrite"}
    )


def test_unknown_setting_logs_warning(caplog):
    configured_load(
        {
            "read.path": "/in",
            "write.path": "/out",
            "Write.Mode": "append",
            "read.option.x": "",
            "team": "",
        }
    )
    assert caplog.messages == [
        "load: the setting Write.Mode is unknown and has no effect"
    ]


def test_settings_configure_formats_schema_partitioning_and_options(spark, tmp_path):
    (tmp_path / "in.csv").write_text("1;a\n2;b\n")
    config_text = f"""
        # a comment
        read.path = {tmp_path}/in.csv
        read.format: csv
        read.schema = id int, \\
                      part string
        read.option.sep = ;
        write.path = /overridden
        write.path = {tmp_path}/out
        write.format = orc
        write.partition_by = part
    """
    assert configured_load(parse_settings(spark, config_text)).run(spark).records == 2
    assert to_sorted_rows(spark.read.orc(f"{tmp_path}/out/part=b")) == [(2,)]


def test_missing_source_does_not_block_other_loads_and_status_report_reflects_audit(
    spark, tmp_path
):
    audit_trail = AuditTrail(spark, str(tmp_path / "audit"))
    sources = {
        f"t{size}": lambda spark, size=size: spark.range(size) for size in (3, 40, 500)
    }
    reports = load_tables(
        spark,
        {"gone": PathSource(str(tmp_path / "gone"))} | sources,
        str(tmp_path / "out"),
        audit_trail,
    )
    assert {name: report.records for name, report in reports.items()} == {
        "gone": None,
        "t3": 3,
        "t40": 40,
        "t500": 500,
    }
    assert isinstance(reports["gone"].error, AnalysisException)

    status_df = load_run_status(audit_trail.read(), audit_trail.runs())
    assert {
        row.app_name: (row.app_id, row.status, row.records)
        for row in status_df.collect()
    } == {
        name: (report.run_id, "failed" if report.error else "succeeded", report.records)
        for name, report in reports.items()
    }


def test_successful_run_persists_start_and_success_audit_events(spark, data_dir):
    event_count = read_table(spark, data_dir, "events").count()
    start, success = to_sorted_rows(query_ingest_audit(spark, data_dir))
    assert start == (1, "start", None, None, None)
    assert (
        success[:3] == (2, "success", event_count)
        and success[3] >= 0
        and success[4] is None
    )
