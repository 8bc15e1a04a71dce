"""Load history reports, built from the audit trail."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    desc,
    max_by,
    size,
    struct,
    when,
    zeroifnull,
)

from loadtally.ingest.audit import ERROR, START, SUCCESS
from loadtally.operators.attempts import TASK_RECENCY_RANK_SQL, committed
from loadtally.operators.median import array_median
from loadtally.operators.sequence import (
    assign_positions,
    with_last_non_null,
    with_preceding_values,
)
from loadtally.sources.tables import read_tables


def get_latest_success_reports(audit: DataFrame) -> DataFrame:
    """Return ``records`` and ``elapsed_ms`` from the latest success event of each run that has one."""
    successes = audit.filter(col("event") == SUCCESS).groupBy("app_id")
    return successes.agg(
        *(max_by(name, "seq").alias(name) for name in ("records", "elapsed_ms"))
    )


def get_measured_runs(audit: DataFrame, runs: DataFrame) -> DataFrame:
    """Return successful runs of known jobs that have both a record count and an elapsed time."""
    return (
        get_latest_success_reports(audit)
        .join(runs.select("app_id", "app_name", "start_ms"), "app_id")
        .dropna()
    )


def load_run_status(audit: DataFrame, runs: DataFrame) -> DataFrame:
    """Return one status row per run. ``failed_after_write`` means the write succeeded but a later hook failed."""
    event = col("event")
    terminal_seq = when(event.isin(SUCCESS, ERROR), col("seq"))
    terminal_event = struct(
        col("event_ms").alias("ended_ms"), "records", "elapsed_ms", "error"
    )
    has_success = bool_or(event == SUCCESS)
    has_error = bool_or(event == ERROR)
    status = (
        when(has_success & has_error, "failed_after_write")
        .when(has_error, "failed")
        .when(has_success, "succeeded")
        .otherwise("unfinished")
    )
    return (
        audit.groupBy("app_id")
        .agg(
            status.alias("status"),
            F.min(when(event == START, col("event_ms"))).alias("started_ms"),
            max_by(terminal_event, terminal_seq).alias("ending"),
        )
        .join(runs, "app_id", "left")
        .select("app_id", "app_name", "status", "started_ms", "ending.*")
    )


def load_count_reconciliation(audit: DataFrame, events: DataFrame) -> DataFrame:
    """Reconcile each successful load's reported record count with the records its tasks committed."""
    committed_counts = (
        committed(events, "records_written")
        .groupBy("app_id")
        .agg(
            F.sum("records_written").alias("committed"),
            count_if(col("records_written").isNull()).alias("unmeasured"),
        )
    )
    difference = col("records") - zeroifnull("committed")
    verdict = (
        when(difference == 0, "match")
        .when(difference > 0, "over")
        .when(difference < 0, "under")
    )
    return (
        get_latest_success_reports(audit)
        .join(committed_counts, "app_id", "left")
        .select(
            "app_id",
            col("records").alias("records_reported"),
            zeroifnull("committed").alias("records_committed"),
            zeroifnull("unmeasured").alias("unmeasured_tasks"),
            difference.alias("difference"),
            verdict.otherwise("unknown").alias("verdict"),
        )
    )


def detect_load_drift(
    audit: DataFrame, runs: DataFrame, lookback_runs: int = 5, min_runs: int = 3
) -> DataFrame:
    """Compare each run with the rolling medians of its job's previous ``lookback_runs`` runs.

    Runs with fewer than ``min_runs`` runs in that window are excluded. ``volume_alert`` flags a record
    count below half or above twice the median; ``slow_alert`` flags an elapsed time above twice the median.
    """
    history = assign_positions(
        get_measured_runs(audit, runs), ["app_name"], ["start_ms", "app_id"]
    )
    median_records = array_median(col("past.records"))
    median_elapsed = array_median(col("past.elapsed_ms"))
    return (
        with_preceding_values(
            history,
            ["app_name"],
            "past",
            struct("records", "elapsed_ms"),
            lookback_runs,
        )
        .filter(size("past") >= min_runs)
        .select(
            "app_id",
            "app_name",
            "records",
            "elapsed_ms",
            median_records.alias("usual_records"),
            median_elapsed.alias("usual_elapsed_ms"),
            (
                (col("records") < median_records / 2)
                | (col("records") > median_records * 2)
            ).alias("volume_alert"),
            (col("elapsed_ms") > median_elapsed * 2).alias("slow_alert"),
        )
    )


def find_load_outages(audit: DataFrame, runs: DataFrame) -> DataFrame:
    """Return each sequence of consecutive failed runs of a job and the time until a successful run started.

    Failed runs belong to the same outage if and only if they share the same next successful run.
    Runs without a terminal event neither extend nor end an outage.
    """
    terminal_events = audit.filter(col("event").isin(SUCCESS, ERROR)).groupBy("app_id")
    finished_runs = terminal_events.agg(bool_or(col("event") == ERROR).alias("failed"))
    finished_runs = finished_runs.join(
        runs.select("app_id", "app_name", "start_ms").dropna(), "app_id"
    )

    newest_first = assign_positions(
        finished_runs, ["app_name"], [desc("start_ms"), desc("app_id")]
    )
    run_key = struct("start_ms", "app_id")
    return (
        with_last_non_null(
            newest_first, ["app_name"], "recovery", when(~col("failed"), run_key)
        )
        .filter("failed")
        .groupBy("app_name", "recovery")
        .agg(F.min(run_key).alias("first"), count("*").alias("failed_runs"))
        .select(
            "app_name",
            col("first.app_id").alias("first_app_id"),
            col("first.start_ms").alias("began_ms"),
            "failed_runs",
            col("recovery.start_ms").alias("recovered_ms"),
            (col("recovery.start_ms") - col("first.start_ms")).alias("outage_ms"),
        )
    )


def query_load_run_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `load_run_status` on ``audit_events`` and ``app_runs``."""
    return load_run_status(*read_tables(spark, data_dir, "audit_events", "app_runs"))


def query_load_count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `load_count_reconciliation` on ``audit_events`` and ``task_events``."""
    return load_count_reconciliation(
        *read_tables(spark, data_dir, "audit_events", "task_events")
    )


def query_load_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `detect_load_drift` on ``audit_events`` and ``app_runs``."""
    return detect_load_drift(*read_tables(spark, data_dir, "audit_events", "app_runs"))


def query_load_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `find_load_outages` on ``audit_events`` and ``app_runs``."""
    return find_load_outages(*read_tables(spark, data_dir, "audit_events", "app_runs"))


REPORTED_SUCCESSES_SQL = """(
    SELECT * FROM audit_events WHERE event = 'success'
    QUALIFY row_number() OVER (PARTITION BY app_id ORDER BY seq DESC) = 1)"""

MEASURED_RUNS_SQL = f"""(
    SELECT * FROM {REPORTED_SUCCESSES_SQL} JOIN app_runs USING (app_id)
    WHERE records IS NOT NULL AND elapsed_ms IS NOT NULL AND app_name IS NOT NULL)"""

RUN_STATUS_SQL = """
WITH seen AS (
    SELECT app_id, bool_or(event = 'success') AS wrote, bool_or(event = 'error') AS erred,
           min(event_ms) FILTER (event = 'start') AS started_ms
    FROM audit_events GROUP BY app_id
), endings AS (
    SELECT * FROM audit_events WHERE event IN ('success', 'error')
    QUALIFY row_number() OVER (PARTITION BY app_id ORDER BY seq DESC) = 1
)
SELECT app_id, app_name,
       CASE WHEN wrote AND erred THEN 'failed_after_write' WHEN erred THEN 'failed'
            WHEN wrote THEN 'succeeded' ELSE 'unfinished' END AS status,
       started_ms, event_ms AS ended_ms, records, elapsed_ms, error
FROM seen LEFT JOIN endings USING (app_id) LEFT JOIN app_runs USING (app_id)
"""

COUNT_RECONCILIATION_SQL = f"""
SELECT app_id, records AS records_reported, coalesce(sum(records_written), 0)::BIGINT AS records_committed,
       count(event_id) - count(records_written) AS unmeasured_tasks, records - records_committed AS difference,
       coalesce(['under', 'match', 'over'][sign(difference) + 2], 'unknown') AS verdict
FROM {REPORTED_SUCCESSES_SQL}
LEFT JOIN (SELECT * FROM task_events WHERE reason = 'Success' QUALIFY {TASK_RECENCY_RANK_SQL}) USING (app_id)
GROUP BY app_id, records
"""

LOAD_DRIFT_SQL = f"""
SELECT app_id, app_name, records, elapsed_ms,
       median(records) OVER past AS usual_records, median(elapsed_ms) OVER past AS usual_elapsed_ms,
       records < usual_records / 2 OR records > usual_records * 2 AS volume_alert,
       elapsed_ms > usual_elapsed_ms * 2 AS slow_alert
FROM {MEASURED_RUNS_SQL}
WINDOW past AS (PARTITION BY app_name ORDER BY start_ms, app_id ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER past >= 3
"""

LOAD_OUTAGES_SQL = """
WITH ended AS (
    SELECT app_id, app_name, start_ms, bool_or(event = 'error') AS failed
    FROM audit_events JOIN app_runs USING (app_id)
    WHERE event IN ('success', 'error') AND app_name IS NOT NULL GROUP BY ALL
), numbered AS (
    SELECT *, count(*) FILTER (NOT failed) OVER history AS good_so_far, lead(start_ms) OVER history AS next_ms
    FROM ended WINDOW history AS (PARTITION BY app_name ORDER BY start_ms, app_id)
)
SELECT app_name, first(app_id ORDER BY start_ms, app_id) AS first_app_id, min(start_ms) AS began_ms,
       count(*) AS failed_runs, last(next_ms ORDER BY start_ms, app_id) AS recovered_ms,
       recovered_ms - began_ms AS outage_ms
FROM numbered WHERE failed GROUP BY app_name, good_so_far
"""
