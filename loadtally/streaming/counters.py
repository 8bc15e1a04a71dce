"""Counters and per-application statistics, updated incrementally as events arrive."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    expr,
    lit,
    regexp_replace,
    when,
    zeroifnull,
)

from loadtally.eventlog.parse import APP_END, parse_log_events
from loadtally.functions.outcomes import failed, succeeded
from loadtally.metrics.counters import compute_metric_counters
from loadtally.sources.event_logs import (
    is_running_marker,
    get_latest_log_files,
    list_in_progress_log_files,
    poll_log_files,
    read_listed_logs,
    read_log_files,
    stream_log_files,
)
from loadtally.sources.readers import create_dataframe
from loadtally.sources.small_files import is_accessible_from_executors
from loadtally.sources.stored import BatchTable, MergeTable
from loadtally.sources.tables import read_table
from loadtally.sources.workspace import (
    checkpoint,
    make_unique_path,
    qualify_path,
    names_in,
    escape_glob,
)
from loadtally.streaming.jobs import RunningAggregate, StreamJob
from loadtally.streaming.replay import replay

_OPEN, _FINISHED = "open", "finished"
_COUNT_COLUMNS = ("successes", "failures", "records_read", "records_written")


class RunningCounters(RunningAggregate):
    """Running totals of all counter families per application. They never reset and include late events."""

    input_schema = """
        app_id string, host string, reason string, has_exception boolean, exception_message string,
        has_cause boolean, cause_message string, error_string string, bytes_read bigint,
        records_read bigint, bytes_written bigint, records_written bigint"""
    state_schema = "app_id string, key string, value bigint"
    keys = ("app_id", "key")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return compute_metric_counters(stream_df)

    def news(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        return self.table.read_batches([str(batch_id)]).drop("batch_id")


@dataclass
class ApplicationMonitor(StreamJob):
    """Maintain one summary row per application from event logs that may be out of order or still in progress.

    The stream may emit a file more than once. Each file is ingested once it is finished, meaning a later file exists
    or its application has stopped. Until then it is pending, and `read` includes its current contents.
    Each micro-batch with changes creates a new *version*: it commits the file states, then aggregates finished files.
    """

    def __post_init__(self) -> None:
        counts_ddl = ", ".join(f"{name} bigint" for name in _COUNT_COLUMNS)
        schema = f"app_id string, ended boolean, start_ms bigint, end_ms bigint, {counts_ddl}"
        self.table = MergeTable(
            self.spark, f"{self.folder}/table", schema, _merge_application_stats
        )
        self.files = BatchTable(
            self.spark,
            f"{self.folder}/files",
            "log_path string, length bigint, state string",
        )
        self.counted = MergeTable(
            self.spark,
            f"{self.folder}/counted",
            "log_path string",
            lambda df: df.distinct(),
        )
        self._polled: set[str] = set()
        self._streamed: set[str] = set()

    @property
    def progress_folder(self) -> str:
        # The two source types have incompatible offsets, so each needs its own checkpoint location.
        return f"{self.folder}/polls" if self._polled else super().progress_folder

    def source(self, inbox: str, **options: str) -> DataFrame:
        """Stream the log files under ``inbox``, listing and reading them on executors to avoid a driver bottleneck.

        Falls back to Spark's file source if executors cannot access ``inbox`` or ``options`` are given. Once a
        monitor has used the file source, it always does.
        """
        use_file_source = options or names_in(self.spark, super().progress_folder)
        if not use_file_source and is_accessible_from_executors(
            self.spark, qualify_path(self.spark, inbox)
        ):
            self._polled.add(inbox)
            return poll_log_files(self.spark, inbox)
        self._streamed.add(inbox)
        return stream_log_files(self.spark, inbox, **options)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        # Recover first, in case the job stopped after committing file states but before aggregating.
        self._count_decided()
        self._decide(batch_df)
        self._count_decided()

    def read(self) -> DataFrame:
        previous_batches = None
        batches = self.table.batches()
        # Retry until consistent: a batch committed between reading the two tables would double-count a file.
        while batches != previous_batches:
            previous_batches = batches
            stats_df = self.table.read()
            batches = self.table.batches()
        if pending_paths := self._waiting(len(batches) - 1):
            # An open file may end in the middle of a compressed block.
            partial_lines_df = read_log_files(
                self.spark, pending_paths, ignoreCorruptFiles="true"
            )
            stats_df = _merge_application_stats(
                stats_df.union(_extract_application_stats(partial_lines_df))
            )
        state = when(col("ended"), "ended").otherwise("running")
        return stats_df.select(
            "app_id",
            state.alias("state"),
            expr("end_ms - start_ms AS elapsed_ms"),
            *_COUNT_COLUMNS,
        )

    def _decide(self, discovered_df: DataFrame) -> None:
        """Commit the states of unprocessed files as a new version, unless all were already open and still are."""
        version = len(self.table.batches())
        previous_df = self._decided(version - 1)
        was_open = col("state") == _OPEN
        if version:
            self.counted.merge(
                str(version - 1),
                previous_df.filter(~was_open).select("log_path"),
                folded=True,
            )
        # Force a sort-merge join: paths compress so well that Spark would otherwise broadcast a very large table.
        processed_df = self.counted.read().hint("merge")
        candidates_df = discovered_df.union(previous_df.filter(was_open).drop("state"))
        # Materialize the listing, since recomputing it could include a file opened after the markers were checked.
        new_df = checkpoint(candidates_df.join(processed_df, "log_path", "left_anti"))
        open_df = create_dataframe(
            self.spark,
            [(path, None, _OPEN) for path in self._open_files(new_df)],
            self.files.schema,
        )
        file_states_df = (
            new_df.filter(~is_running_marker())
            .unionByName(
                open_df.join(processed_df, "log_path", "left_anti"),
                allowMissingColumns=True,
            )
            .groupBy("log_path")
            .agg(
                F.max("length").alias("length"),
                coalesce(F.max("state"), lit(_FINISHED)).alias("state"),
            )
        )
        if not file_states_df.join(
            previous_df.filter(was_open), ["log_path", "state"], "left_anti"
        ).isEmpty():
            self.files.replace(str(version), file_states_df)

    def _open_files(self, new_df: DataFrame) -> set[str]:
        """Return the path of the in-progress log file for each running application."""
        running_dirs = {
            row.log_path.rpartition("/")[0]
            for row in new_df.filter(is_running_marker()).collect()
        }
        open_paths = set(get_latest_log_files(self.spark, running_dirs))
        if self._streamed:
            # Spark's file source does not emit the marker files.
            parents_df = new_df.select(
                regexp_replace("log_path", "/[^/]*/[^/]*$", "")
            ).distinct()
            for log_dir in self._streamed | {
                parent for (parent,) in parents_df.collect()
            }:
                open_paths.update(list_in_progress_log_files(self.spark, log_dir))
        return open_paths

    def _count_decided(self) -> None:
        version = len(self.table.batches())
        if str(version) in self.files.batches():
            finished_df = self._decided(version).filter(col("state") == _FINISHED)
            lines_df = read_listed_logs(
                finished_df, in_tasks=bool(self._polled) and not self._streamed
            )
            self.table.merge(str(version), _extract_application_stats(lines_df))

    def _decided(self, version: int) -> DataFrame:
        return self.files.read_batches([str(version)])

    def _waiting(self, version: int) -> list[str]:
        return [
            escape_glob(row.log_path)
            for row in self._decided(version).filter(col("state") == _OPEN).collect()
        ]


def _extract_application_stats(lines_df: DataFrame) -> DataFrame:
    has_reason = col("reason").isNotNull()
    counts = [
        succeeded(),
        failed(),
        when(has_reason, col("records_read")),
        when(has_reason, col("records_written")),
    ]
    return (
        parse_log_events(lines_df)
        .filter("readable")
        .select(
            "app_id",
            col("event").eqNullSafe(APP_END).alias("ended"),
            "start_ms",
            "end_ms",
            *(
                zeroifnull(count.cast("bigint")).alias(name)
                for name, count in zip(_COUNT_COLUMNS, counts)
            ),
        )
    )


def _merge_application_stats(facts: DataFrame) -> DataFrame:
    agg_funcs = {"ended": bool_or, "start_ms": F.min, "end_ms": F.max} | dict.fromkeys(
        _COUNT_COLUMNS, F.sum
    )
    return facts.groupBy("app_id").agg(
        *(agg_func(name).alias(name) for name, agg_func in agg_funcs.items())
    )


def query_running_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay ``task_events`` through `RunningCounters`."""
    job = RunningCounters(spark, make_unique_path(spark, "running-counters"))
    return replay(job, read_table(spark, data_dir, "task_events"), "received_ms")
