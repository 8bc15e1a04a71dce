"""Test the CLI end to end, from running a load to reporting on its Spark event log."""

import os
import subprocess
import sys
from pathlib import Path

import pytest

import loadtally
from loadtally.catalog import discover_queries
from loadtally.cli import build_parser
from loadtally.eventlog.metrics_job import read_log_metrics
from loadtally.ingest.audit import AuditTrail
from loadtally.streaming.counters import RunningCounters
from loadtally.streaming.landing import StreamIngest
from tests.compare import to_sorted_rows


def run(spark, *argv):
    args = build_parser().parse_args([str(arg) for arg in argv])
    return args.run(spark, args)


def test_subprocess_load_writes_event_log_usable_by_downstream_commands(
    spark, tmp_path
):
    log_dir = tmp_path / "logs"
    tables_dir = tmp_path / "data"
    log_dir.mkdir()
    spark.range(0, 1234, 1, 2).write.parquet(f"{tmp_path}/in")
    (tmp_path / "job.properties").write_text(
        f"read.path={tmp_path}/in\nwrite.path=/overridden\n"
    )
    options = f"--conf spark.ui.enabled=false --conf spark.eventLog.enabled=true --conf spark.eventLog.dir={log_dir}"
    load_args = [
        "load",
        "--settings",
        tmp_path / "job.properties",
        f"write.path={tmp_path}/out",
    ]
    load_args += ["--audit", tmp_path / "audit"]
    result = subprocess.run(
        [sys.executable, "-m", "loadtally", *load_args],
        cwd=Path(loadtally.__file__).parent.parent,
        env=os.environ
        | {"PYSPARK_SUBMIT_ARGS": f"--master local[2] {options} pyspark-shell"},
        capture_output=True,
        text=True,
        timeout=300,
    )
    assert result.returncode == 0 and "1234 records" in result.stdout, result.stderr

    run(spark, "log-metrics", log_dir, tmp_path / "metrics")
    metrics_df = read_log_metrics(spark, f"{tmp_path}/metrics")
    values_by_family = {
        row.key.partition(".")[0]: row.value for row in metrics_df.collect()
    }
    # The application also reads an end marker and the load's task events, then writes those events plus two audit events.
    task_attempts = AuditTrail(spark, f"{tmp_path}/audit").task_events().count()
    assert values_by_family["Task_input_recordsRead"] == 1234 + task_attempts + 1
    assert values_by_family["Task_output_recordsWritten"] == 1234 + task_attempts + 2
    assert values_by_family["applicationElapsedTimeInSecs"] > 0

    run(spark, "log-tables", log_dir, tables_dir)
    run(spark, "query", "app_summary", tables_dir, "--output", tmp_path / "summary")
    summary = spark.read.parquet(f"{tmp_path}/summary").first()
    assert (summary.app_name, summary.records_written) == (
        "loadtally load",
        1236 + task_attempts,
    )
    assert discover_queries()["event_log_health"](spark, tables_dir).first().complete
    usage = discover_queries()["executor_utilization"](spark, tables_dir).first()
    assert (usage.executors, usage.cores) == (1, 2) and 0 < usage.utilization < 1

    run(
        spark,
        "stream",
        "counters",
        tables_dir / "task_events.parquet",
        tmp_path / "stream",
    )
    counters_df = RunningCounters(spark, f"{tmp_path}/stream").read()
    assert to_sorted_rows(counters_df) == to_sorted_rows(
        metrics_df.filter("kind = 'counter'").select(counters_df.columns)
    )

    run(spark, "audit-tables", tmp_path / "audit", tables_dir)
    reconciled_df = discover_queries()["load_count_reconciliation"](spark, tables_dir)
    assert to_sorted_rows(reconciled_df.select("records_committed", "verdict")) == [
        (1234, "match")
    ]
    with pytest.raises(FileExistsError):
        run(spark, "audit-tables", tmp_path / "audit", tables_dir)


def test_preview_runs_without_write_path_and_supports_auditing(spark, tmp_path, capsys):
    (tmp_path / "in.txt").write_text("bob\nalice\n")
    run(
        spark,
        "load",
        f"read.path={tmp_path}/in.txt",
        "read.format=text",
        "--preview",
        "--audit",
        tmp_path / "audit",
    )
    assert "alice" in capsys.readouterr().out
    audit_df = AuditTrail(spark, f"{tmp_path}/audit").read()
    assert to_sorted_rows(audit_df.select("event", "records")) == [
        ("start", None),
        ("success", 2),
    ]


def test_load_all_isolates_failures_and_names_jobs_after_settings_files(
    spark, tmp_path
):
    spark.range(7).write.parquet(f"{tmp_path}/good")
    settings_files = [tmp_path / f"{name}.properties" for name in ("gone", "good")]
    for file in settings_files:
        file.write_text(
            f"read.path={tmp_path}/{file.stem}\nwrite.path={tmp_path}/out/{file.stem}\n"
        )
    assert run(spark, "load-all", *settings_files, "--audit", tmp_path / "audit") == 1
    assert spark.read.parquet(f"{tmp_path}/out/good").count() == 7

    tables_dir = tmp_path / "data"
    run(spark, "audit-tables", tmp_path / "audit", tables_dir)
    run(spark, "settings-table", *settings_files, tables_dir)
    statuses_df, checks_df = (
        discover_queries()[name](spark, tables_dir)
        for name in ("load_run_status", "job_settings_check")
    )
    assert to_sorted_rows(statuses_df.select("app_name", "status")) == [
        ("gone", "failed"),
        ("good", "succeeded"),
    ]
    assert to_sorted_rows(checks_df.select("app_name", "verdict", "runs")) == [
        ("gone", "ok", 1),
        ("good", "ok", 1),
    ]
    assert to_sorted_rows(
        discover_queries()["load_count_reconciliation"](spark, tables_dir).select(
            "verdict"
        )
    ) == [("match",)]


def test_exports_load_metrics_to_parquet(spark, tmp_path):
    spark.range(7).write.parquet(f"{tmp_path}/in")
    run(
        spark,
        "load",
        f"read.path={tmp_path}/in",
        f"write.path={tmp_path}/out",
        "--metrics",
        tmp_path / "registry",
    )
    run(spark, "metrics", tmp_path / "registry", "--output", tmp_path / "plain")
    assert (
        spark.read.parquet(f"{tmp_path}/plain")
        .filter("key LIKE 'Task_input_recordsRead.%'")
        .first()
        .value
        == 7
    )


def test_verify_fails_after_duplicate_load(spark, tmp_path):
    spark.range(7).write.parquet(f"{tmp_path}/in")
    settings = [
        f"read.path={tmp_path}/in",
        f"write.path={tmp_path}/out",
        "write.format=json",
        "write.mode=append",
    ]
    for exit_code in (0, 1):
        run(spark, "load", *settings)
        assert run(spark, "verify", *settings) == exit_code


def test_stream_load_ingests_each_file_once(spark, tmp_path):
    for row_count in (2, 3):
        spark.range(row_count).write.parquet(f"{tmp_path}/inbox", "append")
        run(spark, "stream-load", "id bigint", tmp_path / "inbox", tmp_path / "job")
    assert StreamIngest(spark, f"{tmp_path}/job", "id bigint").read().count() == 5


@pytest.mark.parametrize(
    "words", [[], ["load", "no-equals-sign"], ["query", "no_such_query", "/data"]]
)
def test_rejects_invalid_arguments_before_spark_starts(words):
    with pytest.raises(SystemExit):
        build_parser().parse_args(words)


def test_every_query_has_docstring():
    assert discover_queries() and all(
        query.__doc__ for query in discover_queries().values()
    )
