"""Load execution with lifecycle hooks, record counting and audit events."""

import logging
import posixpath
import time
import traceback
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass, field
from pathlib import PurePosixPath
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from loadtally.ingest.audit import ERROR, START, SUCCESS, AuditEvent, new_run_id
from loadtally.sources.readers import PathSource, Reader, RebalancedReader
from loadtally.sources.workspace import canonicalize_path
from loadtally.sources.writers import PathSink, Writer

logger = logging.getLogger(__name__)

Hook = Callable[[SparkSession], object]


@dataclass(frozen=True)
class Hooks:
    """Lifecycle callbacks for a load, called in order with the SparkSession."""

    on_start: Sequence[Hook] = ()
    on_success: Sequence[Hook] = ()
    on_error: Sequence[Hook] = ()

    def __add__(self, other: "Hooks") -> "Hooks":
        return Hooks(
            (*self.on_start, *other.on_start),
            (*self.on_success, *other.on_success),
            (*self.on_error, *other.on_error),
        )


def log_hook(message: str) -> Hook:
    """Return a hook that logs ``message`` at INFO level."""
    return lambda spark: logger.info(message)


LOGGING_HOOKS = Hooks(
    [log_hook("load starts")], [log_hook("load succeeded")], [log_hook("load failed")]
)


@dataclass(frozen=True)
class LoadReport:
    """The outcome of a load run. ``result`` is the writer's return value."""

    run_id: str
    records: int | None
    elapsed_ms: int
    measures: Mapping[str, Any] = field(default_factory=dict)
    result: Any = None
    error: Exception | None = None

    @property
    def status(self) -> str:
        """The run status: ``success`` or ``error``."""
        return SUCCESS if self.error is None else ERROR


@dataclass(frozen=True)
class Load:
    """Passes the DataFrame from ``read`` to ``write`` and counts its records during the write.

    The count and any extra aggregates in ``measures`` are observed on the writer's first action, with
    no second scan and no shuffle. They cover only the rows that action consumes. After a failed write,
    these are the rows of the completed tasks. A writer that stops early counts fewer rows, and one
    that sorts globally consumes the rows twice, so sort in the reader instead.

    ``audit`` receives an `AuditEvent` at the start and end of each run. ``name`` is the run ID prefix.
    ``moving`` returns a context manager that wraps the read and write, but not the hooks or audit calls.
    """

    read: Reader
    write: Writer
    hooks: Hooks = Hooks()
    audit: Callable[[AuditEvent], object] | None = None
    measures: Mapping[str, Column] = field(default_factory=dict)
    name: str = "load"
    moving: Callable[[], AbstractContextManager] = nullcontext

    def __post_init__(self) -> None:
        # Compare normalized paths now. Canonical paths need a session, so they are checked at run time.
        self._refuse_overlap(lambda path: PurePosixPath(posixpath.normpath(path)))

    def run(self, spark: SparkSession, run_id: str | None = None) -> LoadReport:
        """Run the load. Any error, including a hook's, is raised after the error hooks and audit have run."""
        report = self.attempt(spark, run_id)
        if report.error is not None:
            raise report.error
        return report

    def attempt(self, spark: SparkSession, run_id: str | None = None) -> LoadReport:
        """Like `run`, but return any error in the report instead of raising it."""
        run = _Run(run_id or new_run_id(self.name), self.audit)
        try:
            run.begin()
            for hook in self.hooks.on_start:
                hook(spark)
            self._refuse_overlap(lambda path: canonicalize_path(spark, path))
            with self.moving():
                result = self.write(run.count(self.read(spark), self.measures))
            for hook in self.hooks.on_success:
                hook(spark)
            report = run.report(result=result)
            run.end(report)
        except Exception as error:
            for hook in self.hooks.on_error:
                run_preserving_error(error, hook, spark)
            report = run.report(error=error)
            run_preserving_error(error, run.end, report)
        return report

    def _refuse_overlap(self, resolve_path: Callable[[str], PurePosixPath]) -> None:
        reader = (
            self.read.read if isinstance(self.read, RebalancedReader) else self.read
        )
        if (
            isinstance(reader, PathSource)
            and isinstance(self.write, PathSink)
            and self.write.mode == "overwrite"
        ):
            source = resolve_path(reader.path)
            target = resolve_path(self.write.path)
            if source.is_relative_to(target) or target.is_relative_to(source):
                raise ValueError(
                    f"overwriting {self.write.path} would delete all or part of the source"
                )


def run_all(
    spark: SparkSession,
    loads: Iterable[Load],
    max_workers: int = 4,
    attempt: Callable[[Load, SparkSession], LoadReport] = Load.attempt,
) -> list[LoadReport]:
    """Run independent loads concurrently with ``attempt``, wait for all, and return reports in input order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(attempt), load, spark)
            for load in loads
        ]
        return [future.result() for future in futures]


def format_stack_trace(error: BaseException) -> str:
    """Format the traceback and its chained causes, then append any JVM stack traces that PySpark omits."""
    trace = "".join(traceback.format_exception(error))
    seen = []
    while error is not None and error not in seen:
        if (jvm_trace := getattr(error, "_stackTrace", None) or "") not in trace:
            trace += f"\nIn the JVM:\n{jvm_trace}"
        seen.append(error)
        error = error.__cause__ or error.__context__
    return trace


def run_preserving_error(error: Exception, handler: Callable, *args: object) -> None:
    """Call an error handler. If it fails, log that and add a note to ``error`` instead of masking it."""
    try:
        handler(*args)
    except Exception as handler_error:
        logger.exception("handling a failed load failed as well")
        error.add_note(
            f"While this error was handled, another occurred: {handler_error!r}"
        )


class _Run:
    """Tracks the elapsed time, record count and audit events of a single run."""

    def __init__(self, run_id: str, audit: Callable[[AuditEvent], object] | None):
        self.run_id, self.audit = run_id, audit
        self.events = 0
        self.began = time.monotonic()
        self.observation = Observation()
        self.counted: DataFrame | None = None

    def begin(self) -> None:
        self._record(START)
        self.began = time.monotonic()

    def count(self, df: DataFrame, measures: Mapping[str, Column]) -> DataFrame:
        measure_exprs = (measure.alias(name) for name, measure in measures.items())
        self.counted = df.observe(
            self.observation, F.count("*").alias("_records"), *measure_exprs
        )
        return self.counted

    def report(
        self, result: object = None, error: Exception | None = None
    ) -> LoadReport:
        elapsed_ms = int((time.monotonic() - self.began) * 1000)
        measures = self._observed()
        return LoadReport(
            self.run_id,
            measures.pop("_records", None),
            elapsed_ms,
            measures,
            result,
            error,
        )

    def end(self, report: LoadReport) -> None:
        error = (
            None
            if report.error is None
            else f"{type(report.error).__name__}: {report.error}"
        )
        level = logging.INFO if error is None else logging.ERROR
        log_args = (self.run_id, report.records, report.elapsed_ms, error or SUCCESS)
        logger.log(
            level,
            "%s ended after %s records and %d ms: %s",
            *log_args,
            exc_info=report.error,
        )
        trace = None if error is None else format_stack_trace(report.error)
        self._record(
            report.status,
            records=report.records,
            elapsed_ms=report.elapsed_ms,
            error=error,
            trace=trace,
        )

    def _record(self, event: str, **details: object) -> None:
        self.events += 1
        if self.audit is not None:
            self.audit(
                AuditEvent(
                    self.run_id,
                    self.events,
                    event,
                    time.time_ns() // 1_000_000,
                    **details,
                )
            )

    def _observed(self) -> dict[str, Any]:
        if self.counted is None:
            return {}
        # Observation.get blocks forever if the writer ran no action. In that case, this zero-row action
        # completes the observation with an empty result, which raises when fetched.
        self.counted.limit(0).collect()
        try:
            return dict(self.observation.get)
        except Py4JJavaError:
            return {}
