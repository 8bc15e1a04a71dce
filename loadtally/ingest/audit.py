"""Audit trail that persists the start event, end event and task attempts of each load."""

import dataclasses
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, regexp_replace, when

from loadtally.sources.readers import create_dataframe
from loadtally.sources.sessions import create_tuned_session
from loadtally.sources.tables import SCHEMAS
from loadtally.sources.workspace import has_data

START = "start"
SUCCESS = "success"
ERROR = "error"

_RUN_SUFFIX_PATTERN = r"-[0-9a-f]{32}\z"


def new_run_id(job_name: str) -> str:
    """Generate a unique run ID, prefixed with the job name so that the name can be recovered."""
    return f"{job_name}-{uuid.uuid4().hex}"


@dataclass(frozen=True)
class AuditEvent:
    """An ``audit_events`` row plus an error ``trace``. ``app_id`` identifies the run; ``seq`` orders its events."""

    app_id: str
    seq: int
    event: str
    event_ms: int
    records: int | None = None
    elapsed_ms: int | None = None
    error: str | None = None
    trace: str | None = None


class AuditTrail:
    """A Parquet directory of audit events, in the schema expected by the load reports and monitors.

    Each event is written immediately, so a load whose process crashes still shows as started. Every
    event gets its own subdirectory, so any number of loads can share one trail.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self.schema = f"{SCHEMAS['audit_events']}, trace string"
        # The leading underscore makes Spark skip this directory when reading audit events.
        self._tasks = f"{self.path}/_task_events"

    def __call__(self, event: AuditEvent) -> None:
        event_df = create_dataframe(
            self.spark, [dataclasses.astuple(event)], self.schema
        )
        event_df.write.parquet(f"{self.path}/{uuid.uuid4().hex}")

    def read(self) -> DataFrame:
        """Read all audit events written so far."""
        return (
            create_tuned_session(self.spark)
            .read.schema(self.schema)
            .parquet(self.path, recursiveFileLookup=True)
        )

    def add_task_events(self, events_df: DataFrame) -> None:
        """Append ``task_events`` rows whose ``app_id`` is a run ID."""
        events_df.write.parquet(f"{self._tasks}/{uuid.uuid4().hex}")

    def task_events(self) -> DataFrame:
        """Read the task attempts of all traced runs, using the ``task_events`` schema."""
        paths = [f"{self._tasks}/*"] if has_data(self.spark, self._tasks) else []
        return (
            create_tuned_session(self.spark)
            .read.schema(SCHEMAS["task_events"])
            .parquet(*paths)
        )

    def runs(self) -> DataFrame:
        """Return one row per run in the ``app_runs`` schema, for reports that group runs by job."""
        return (
            self.read()
            .groupBy("app_id")
            .agg(
                regexp_replace("app_id", _RUN_SUFFIX_PATTERN, "").alias("app_name"),
                lit(None).cast("string").alias("driver_host"),
                F.min("event_ms").alias("start_ms"),
                F.max(when(col("event") != START, col("event_ms"))).alias("end_ms"),
            )
        )
