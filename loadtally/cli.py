"""Run audited loads, and compute metrics and reports on Spark jobs."""

import argparse
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

import loadtally
from loadtally.catalog import discover_queries
from loadtally.eventlog.metrics_job import publish_log_metrics
from loadtally.eventlog.parse import build_app_runs, build_task_events
from loadtally.ingest import job
from loadtally.ingest.audit import AuditTrail
from loadtally.ingest.load import Load, LoadReport, run_all
from loadtally.ingest.measured import attempt_measured, run_measured
from loadtally.ingest.verify import verify_load
from loadtally.metrics.registry import MetricsRegistry
from loadtally.sources.event_logs import read_log_lines
from loadtally.sources.readers import create_dataframe
from loadtally.sources.tables import SCHEMAS, read_table, table_path, write_table
from loadtally.sources.workspace import create_marker, names_in
from loadtally.sources.writers import ConsoleSink
from loadtally.streaming.alerts import FailureAlerts, FailureBursts, OverdueLoads
from loadtally.streaming.counters import ApplicationMonitor, RunningCounters
from loadtally.streaming.jobs import StreamJob
from loadtally.streaming.landing import StreamIngest, TaskEventLanding

STREAMS = {
    "counters": RunningCounters,
    "applications": ApplicationMonitor,
    "task-events": TaskEventLanding,
    "failure-alerts": FailureAlerts,
    "failure-bursts": FailureBursts,
    "overdue-loads": OverdueLoads,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command in its own Spark session. The master and all tuning come from the Spark configuration."""
    arguments = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(loadtally.__name__).setLevel(logging.INFO)
    builder = SparkSession.builder.appName(f"loadtally {arguments.command}").config(
        "spark.ui.enabled", arguments.ui
    )
    if getattr(arguments, "metrics", None):
        # Use fair scheduling so a load that saturates every core does not starve its own metrics jobs.
        builder = builder.config("spark.scheduler.mode", "FAIR")
    with builder.getOrCreate() as spark:
        return arguments.run(spark, arguments) or 0


def build_parser() -> ArgumentParser:
    """Build the CLI parser. Each subcommand sets ``run`` to a handler that may return an exit status."""
    parser = ArgumentParser(prog="loadtally", description=__doc__)
    parser.add_argument(
        "--ui", action="store_true", help="serve Spark's web UI while the command runs"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, *arguments: str, **parser_kwargs: object
    ) -> None:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, **parser_kwargs
        )
        subparser.set_defaults(run=handler)
        for argument in arguments:
            subparser.add_argument(argument, **argument_specs[argument])

    argument_specs = _argument_specs()
    help_opts = {
        "epilog": job.__doc__,
        "formatter_class": argparse.RawDescriptionHelpFormatter,
    }
    add_command(
        "load",
        _load,
        "overrides",
        "--settings",
        "--name",
        "--audit",
        "--metrics",
        "--preview",
        **help_opts,
    )
    add_command("load-all", _load_all, "files", "--audit")
    add_command("verify", _verify, "overrides", "--settings", **help_opts)
    add_command("metrics", _metrics, "registry", "--output")
    add_command("log-metrics", _log_metrics, "log_dir", "output_dir", "--single-files")
    add_command("log-tables", _log_tables, "log_dir", "data_dir", "--single-files")
    add_command("audit-tables", _audit_tables, "trail", "data_dir")
    add_command("settings-table", _settings_table, "files", "data_dir")
    add_command("query", _query, "query", "data_dir", "--output")
    add_command("stream", _stream, "stream", "inbox", "folder", "--every", "--output")
    add_command(
        "stream-load", _stream_load, "schema", "inbox", "folder", "--every", "--output"
    )
    return parser


def _argument_specs() -> dict[str, dict]:
    """Return the ``add_argument`` options for every subcommand argument, keyed by name."""
    return {
        "overrides": dict(
            nargs="*",
            type=_setting,
            metavar="KEY=VALUE",
            help="settings that override the file",
        ),
        "files": dict(
            nargs="+",
            type=Path,
            metavar="FILE",
            help="one properties file per job, named after it",
        ),
        "registry": dict(help="the folder of a metrics registry"),
        "trail": dict(help="the folder of an audit trail"),
        "log_dir": dict(help="a folder of Spark event logs"),
        "output_dir": dict(help="the folder of the published metrics"),
        "data_dir": dict(help="a folder of tables, each named <table>.parquet"),
        "query": dict(
            choices=discover_queries(), metavar="NAME", help="one of %(choices)s"
        ),
        "stream": dict(choices=STREAMS),
        "schema": dict(help="the columns of the arriving Parquet files, as DDL"),
        "inbox": dict(help="the folder in which files arrive"),
        "folder": dict(help="holds the job's progress and tables"),
        "--settings": dict(type=Path, metavar="FILE", help="a Java properties file"),
        "--name": dict(
            default="load", help="the job's name, which opens the id of the run"
        ),
        "--audit": dict(
            metavar="DIR", help="store audit events and task attempts here"
        ),
        "--metrics": dict(
            metavar="DIR", help="publish the run's task metrics to this registry"
        ),
        "--preview": dict(action="store_true", help="print 20 rows and write nothing"),
        "--single-files": dict(
            action="store_true", help="also read logs of one file per application"
        ),
        "--every": dict(
            metavar="INTERVAL", help="keep running, e.g. '1 minute'; else catch up once"
        ),
        "--output": dict(
            metavar="DIR",
            help="write the whole result here as plain Parquet; else print its start",
        ),
    }


def _setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form KEY=VALUE")
    return key, value


def _load_settings(
    spark: SparkSession, file: Path | None, overrides: Sequence[tuple[str, str]] = ()
) -> dict[str, str]:
    return (job.parse_settings(spark, file.read_text("utf-8")) if file else {}) | dict(
        overrides
    )


def _get_audit_trail(spark: SparkSession, arguments: Namespace) -> AuditTrail | None:
    return AuditTrail(spark, arguments.audit) if arguments.audit else None


def _print_report(report: LoadReport) -> None:
    print(
        f"{report.run_id}: {report.status}, {report.records} records in {report.elapsed_ms} ms"
    )


def _write_or_show(df: DataFrame, arguments: Namespace) -> None:
    if arguments.output:
        print(f"{write_table(df, arguments.output).count()} rows written")
    else:
        df.show(truncate=80)


def _append_to_table(name: str, df: DataFrame, arguments: Namespace) -> DataFrame:
    """Append rows to a table that other commands may also write to. Reruns are rejected to prevent duplicates."""
    spark = df.sparkSession
    path = table_path(arguments.data_dir, name)
    marker = f"_from_{arguments.command}"
    if marker in names_in(spark, path):
        raise FileExistsError(f"{path} already holds rows from {arguments.command}")
    df.write.parquet(path, "append")
    create_marker(spark, f"{path}/{marker}")
    table_df = read_table(spark, arguments.data_dir, name)
    print(f"{name}: {table_df.count()} rows")
    return table_df


def _load(spark: SparkSession, arguments: Namespace) -> None:
    """Move a table from read.path to write.path, counting its records."""
    load = job.configured_load(
        _load_settings(spark, arguments.settings, arguments.overrides),
        write=ConsoleSink() if arguments.preview else None,
        audit=_get_audit_trail(spark, arguments),
        name=arguments.name,
    )
    registry = MetricsRegistry(spark, arguments.metrics) if arguments.metrics else None
    _print_report(
        run_measured(spark, load, registry)
        if registry or load.audit
        else load.run(spark)
    )


def _load_all(spark: SparkSession, arguments: Namespace) -> int:
    """Run several independent loads. One that fails stops no other, and makes the exit status 1."""
    audit = _get_audit_trail(spark, arguments)
    loads = [
        job.configured_load(_load_settings(spark, file), audit=audit, name=file.stem)
        for file in arguments.files
    ]
    reports = run_all(spark, loads, attempt=attempt_measured if audit else Load.attempt)
    for report in reports:
        _print_report(report)
    return int(any(report.error is not None for report in reports))


def _verify(spark: SparkSession, arguments: Namespace) -> int:
    """Check that write.path holds exactly the rows of read.path. If not, the exit status is 1."""
    settings = _load_settings(spark, arguments.settings, arguments.overrides)
    comparison = verify_load(
        spark, job.configured_source(settings), job.configured_sink(settings)
    )
    comparison.summary().show()
    if not comparison.equal:
        comparison.differences().show(truncate=160)
    return int(not comparison.equal)


def _metrics(spark: SparkSession, arguments: Namespace) -> None:
    """Show or export the counters and gauges of a registry."""
    _write_or_show(MetricsRegistry(spark, arguments.registry).read(), arguments)


def _log_metrics(spark: SparkSession, arguments: Namespace) -> None:
    """Publish the counters and run time of every application in a folder of event logs."""
    published = publish_log_metrics(
        spark, arguments.log_dir, arguments.output_dir, arguments.single_files
    )
    print(
        f"{published.metrics.count()} metrics published, {published.unreadable_lines} lines unreadable"
    )


def _log_tables(spark: SparkSession, arguments: Namespace) -> None:
    """Turn a folder of event logs into the tables event_log_lines, task_events and app_runs."""
    lines_df = read_log_lines(spark, arguments.log_dir, arguments.single_files)
    lines_df = _append_to_table("event_log_lines", lines_df, arguments)
    _append_to_table("task_events", build_task_events(lines_df), arguments)
    _append_to_table("app_runs", build_app_runs(lines_df), arguments)


def _audit_tables(spark: SparkSession, arguments: Namespace) -> None:
    """Turn an audit trail into the tables audit_events, task_events and app_runs."""
    audit = AuditTrail(spark, arguments.trail)
    _append_to_table("audit_events", audit.read(), arguments)
    _append_to_table("task_events", audit.task_events(), arguments)
    _append_to_table("app_runs", audit.runs(), arguments)


def _settings_table(spark: SparkSession, arguments: Namespace) -> None:
    """Turn the jobs' properties files into the table job_settings."""
    rows = [
        (file.stem, position, *setting)
        for file in arguments.files
        for position, setting in enumerate(_load_settings(spark, file).items(), start=1)
    ]
    _append_to_table(
        "job_settings",
        create_dataframe(spark, rows, SCHEMAS["job_settings"]),
        arguments,
    )


def _query(spark: SparkSession, arguments: Namespace) -> None:
    """Run a named query over a folder of tables."""
    _write_or_show(
        discover_queries()[arguments.query](spark, arguments.data_dir), arguments
    )


def _stream(spark: SparkSession, arguments: Namespace) -> None:
    """Keep a table current from arriving files, continuing where the last run stopped."""
    _run_streaming_job(STREAMS[arguments.stream](spark, arguments.folder), arguments)


def _stream_load(spark: SparkSession, arguments: Namespace) -> None:
    """Land and count the rows of arriving files exactly once, continuing where the last run stopped."""
    _run_streaming_job(
        StreamIngest(spark, arguments.folder, arguments.schema), arguments
    )


def _run_streaming_job(stream_job: StreamJob, arguments: Namespace) -> None:
    stream_job.start(
        stream_job.source(arguments.inbox), arguments.every
    ).awaitTermination()
    _write_or_show(stream_job.read(), arguments)
