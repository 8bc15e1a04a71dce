"""Compare every query that has a SQL equivalent with DuckDB on realistic, edge-case and empty tables."""

import pytest

from loadtally.eventlog import health, metrics_job, parse, root_causes, utilization
from loadtally.ingest import (
    convert,
    evolving,
    history,
    job,
    json_feed,
    json_schema,
    quality,
    verify,
)
from loadtally.metrics import (
    breakdowns,
    counters,
    daily_totals,
    event_views,
    export,
    families,
    series,
)
from loadtally.models import job_runtime
from loadtally.plans import dependencies, freshness, settings
from loadtally.reports import (
    applications,
    collection,
    diagnosis,
    errors,
    hosts,
    incidents,
    loads,
    tasks,
)
from loadtally.streaming import alerts, landing
from loadtally.streaming.counters import query_running_counters
from tests.compare import assert_matches_sql

REFERENCE_SQL_BY_QUERY = {
    job.query_ingest_job: job.LOAD_COUNTS_SQL,
    job.query_ingest_compacted: job.DAILY_COUNTS_SQL,
    job.query_record_count: job.RECORD_COUNT_SQL,
    job.query_path_source: job.ORDERS_READ_SQL,
    job.query_path_sink: job.CUSTOMERS_LANDED_SQL,
    job.query_strings_to_rows: job.NAME_ROWS_SQL,
    job.query_console_sink: job.PREVIEW_SQL,
    convert.query_ingest_parquet: convert.FEED_UNCHANGED_SQL,
    convert.query_ingest_avro: convert.FEED_UNCHANGED_SQL,
    convert.query_ingest_json: convert.FEED_UNCHANGED_SQL,
    verify.query_ingest_verified: verify.FAITHFUL_COPY_SQL,
    verify.query_stored_copy_check: verify.COPY_DIFFERENCES_SQL,
    evolving.query_ingest_schema_evolution: evolving.EVOLVED_COLUMNS_SQL,
    quality.query_ingest_quality_gate: quality.FEED_RULE_RESULTS_SQL,
    history.query_record_history: history.RECORD_HISTORY_SQL,
    json_feed.query_ingest_json_quarantine: json_feed.LINE_STATUS_SQL,
    json_schema.query_json_schema_drift: json_schema.SCHEMA_DRIFT_SQL,
    json_schema.query_json_schema_inference: json_schema.INFERRED_FIELDS_SQL,
    parse.query_task_event_source: parse.TASK_ENDS_SQL,
    parse.query_app_run_source: parse.APP_RUNS_SQL,
    metrics_job.query_event_log_message_counters: metrics_job.LOG_MESSAGE_COUNTERS_SQL,
    health.query_event_log_health: health.LOG_HEALTH_SQL,
    utilization.query_executor_utilization: utilization.UTILIZATION_SQL,
    utilization.query_dynamic_executor_utilization: utilization.DYNAMIC_UTILIZATION_SQL,
    root_causes.query_root_causes: root_causes.ROOT_CAUSES_SQL,
    counters.query_metric_counters: counters.COUNTERS_SQL,
    counters.query_metric_sink: counters.INCREMENTS_SQL,
    counters.query_app_elapsed: counters.ELAPSED_GAUGES_SQL,
    event_views.query_tagged_task_events: event_views.TAGGED_EVENTS_SQL,
    event_views.query_valid_task_events: event_views.EVENTS_WITH_REASON_SQL,
    event_views.query_task_outcome: event_views.EVENT_OUTCOMES_SQL,
    event_views.query_host_tag: event_views.EVENT_HOST_TAGS_SQL,
    event_views.query_message_tag: event_views.EVENT_MESSAGE_TAGS_SQL,
    event_views.query_error_message: event_views.EXCEPTION_MESSAGES_SQL,
    families.query_successes_by_host: families.SUCCESSES_BY_HOST_SQL,
    families.query_exceptions_by_host: families.EXCEPTIONS_BY_HOST_SQL,
    families.query_other_failures_by_host: families.OTHER_FAILURES_BY_HOST_SQL,
    families.query_bytes_read_by_host: families.BYTES_READ_BY_HOST_SQL,
    families.query_records_read_by_host: families.RECORDS_READ_BY_HOST_SQL,
    families.query_bytes_written_by_host: families.BYTES_WRITTEN_BY_HOST_SQL,
    families.query_records_written_by_host: families.RECORDS_WRITTEN_BY_HOST_SQL,
    breakdowns.query_outcomes_by_host: breakdowns.OUTCOMES_BY_HOST_SQL,
    breakdowns.query_io_volume_by_host: breakdowns.IO_VOLUME_BY_HOST_SQL,
    breakdowns.query_exceptions_by_message: breakdowns.EXCEPTIONS_BY_MESSAGE_SQL,
    breakdowns.query_other_failures_by_message: breakdowns.OTHER_FAILURES_BY_MESSAGE_SQL,
    breakdowns.query_tag_collisions: breakdowns.TAG_COLLISIONS_SQL,
    daily_totals.query_daily_host_totals_merge: daily_totals.DAILY_HOST_TOTALS_SQL,
    export.query_metric_export: export.GRAPHITE_LINES_SQL,
    series.query_counter_time_series: series.COUNTER_TIME_SERIES_SQL,
    applications.query_app_summary: applications.APP_SUMMARY_SQL,
    applications.query_app_idle_time: applications.APP_IDLE_TIME_SQL,
    applications.query_wasted_work: applications.WASTED_WORK_SQL,
    applications.query_usage_rollup: applications.USAGE_ROLLUP_SQL,
    hosts.query_host_health: hosts.HOST_HEALTH_SQL,
    hosts.query_host_peak_concurrency: hosts.HOST_PEAK_CONCURRENCY_SQL,
    hosts.query_fetch_failure_sources: hosts.FETCH_FAILURE_SOURCES_SQL,
    errors.query_top_errors_per_job: errors.TOP_ERRORS_SQL,
    errors.query_error_signatures: errors.ERROR_SIGNATURES_SQL,
    errors.query_approx_frequent_errors: errors.FREQUENT_ERRORS_SQL,
    tasks.query_task_retries: tasks.TASK_RETRIES_SQL,
    tasks.query_straggler_tasks: tasks.STRAGGLERS_SQL,
    tasks.query_stage_skew: tasks.STAGE_SKEW_SQL,
    incidents.query_failure_incidents: incidents.INCIDENTS_SQL,
    diagnosis.query_failed_load_causes: diagnosis.FAILED_LOAD_CAUSES_SQL,
    diagnosis.query_retry_effectiveness: diagnosis.RETRY_EFFECTIVENESS_SQL,
    collection.query_event_lateness: collection.EVENT_LATENESS_SQL,
    loads.query_load_run_status: loads.RUN_STATUS_SQL,
    loads.query_load_count_reconciliation: loads.COUNT_RECONCILIATION_SQL,
    loads.query_load_drift: loads.LOAD_DRIFT_SQL,
    loads.query_load_outages: loads.LOAD_OUTAGES_SQL,
    settings.query_job_settings_check: settings.SETTINGS_CHECK_SQL,
    dependencies.query_downstream_jobs: dependencies.DOWNSTREAM_JOBS_SQL,
    dependencies.query_job_run_order: dependencies.RUN_ORDER_SQL,
    freshness.query_load_input_age: freshness.INPUT_FRESHNESS_SQL,
    query_running_counters: counters.COUNTERS_SQL,
    landing.query_stream_task_dedup: landing.INGESTED_EVENTS_SQL,
    alerts.query_stream_failure_alerts: alerts.FAILURE_ALERTS_SQL,
    alerts.query_stream_failure_bursts: alerts.FAILURE_BURSTS_SQL,
    alerts.query_stream_overdue_loads: alerts.OVERDUE_LOADS_SQL,
    job_runtime.query_job_runtime_fit: job_runtime.RUNTIME_FIT_SQL,
}


@pytest.mark.parametrize(
    "query",
    REFERENCE_SQL_BY_QUERY,
    ids=lambda query: query.__name__.removeprefix("query_"),
)
def test_query_matches_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), data_dir, REFERENCE_SQL_BY_QUERY[query])


@pytest.mark.parametrize(
    "query",
    [
        applications.query_usage_rollup,
        applications.query_wasted_work,
        dependencies.query_downstream_jobs,
        diagnosis.query_retry_effectiveness,
        history.query_record_history,
        hosts.query_host_health,
        hosts.query_host_peak_concurrency,
        tasks.query_stage_skew,
        tasks.query_straggler_tasks,
        tasks.query_task_retries,
    ],
)
def test_edge_case_keys_match_sql_without_key_splitting(spark, awkward_dir, query):
    assert_matches_sql(
        query(spark, awkward_dir), awkward_dir, REFERENCE_SQL_BY_QUERY[query]
    )
