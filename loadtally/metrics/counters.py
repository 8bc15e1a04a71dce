"""The nine counter families and the elapsed time gauge.

Keys have the form ``<family>.<tag>``. Every event with a non-null reason, including duplicates, adds:

* 1 to ``TaskStatus_<outcome>.<host tag>``;
* 1 to ``TaskStatus_<outcome>Msg.<message tag>`` if it failed;
* each reported I/O volume, including zero, to that volume's family under the event's host tag. Failed
  attempts are included, so these measure work done rather than rows committed.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    create_map,
    explode,
    inline,
    lit,
    struct,
    try_element_at,
    when,
)

from loadtally.functions.outcomes import (
    EXCEPTION,
    OTHER_FAILURE,
    SUCCESS,
    UNKNOWN,
    error_message,
    failed,
    outcome,
    volume_sums,
)
from loadtally.functions.tags import first_label, host_tag, message_tag
from loadtally.ingest.load import Load, LoadReport
from loadtally.operators.attempts import VALID_EVENTS_SQL, filter_valid_task_events
from loadtally.sources.tables import read_table, write_table
from loadtally.sources.workspace import make_unique_path
from loadtally.sources.writers import PathSink, Writer

# Metric names that dashboards depend on. The gauge is in milliseconds despite its name.
NAMESPACE = "custom_metrics"
STATUS_FAMILIES = {
    SUCCESS: "TaskStatus_Success",
    EXCEPTION: "TaskStatus_ExceptionFailure",
    OTHER_FAILURE: "TaskStatus_TaskFailedReason",
}
MESSAGE_FAMILIES = {
    EXCEPTION: "TaskStatus_ExceptionFailureMsg",
    OTHER_FAILURE: "TaskStatus_TaskFailedReasonMsg",
}
VOLUME_FAMILIES = {
    "bytes_read": "Task_input_bytesRead",
    "records_read": "Task_input_recordsRead",
    "bytes_written": "Task_output_bytesWritten",
    "records_written": "Task_output_recordsWritten",
}
ELAPSED_FAMILY = "applicationElapsedTimeInSecs"

COUNTER, GAUGE = "counter", "gauge"
TAG_COLUMNS = ("outcome", "host_tag", "message_tag")


def with_tags(events: DataFrame) -> DataFrame:
    """Add ``outcome`` and ``host_tag``, plus ``error_message`` and ``message_tag`` for failures."""
    enriched = events.withColumns(
        {"outcome": outcome(), "host_tag": host_tag(), "error_message": error_message()}
    )
    return enriched.withColumn(
        "message_tag", when(failed(), message_tag("error_message"))
    )


def tag_valid_task_events(events: DataFrame) -> DataFrame:
    """Filter to valid task events and add their tags."""
    return with_tags(filter_valid_task_events(events))


def build_outcome_key(families: Mapping[str, str], tag_column: str) -> Column:
    """Build a tagged row's metric key from its outcome's family, or null if the outcome has no family."""
    prefixes = create_map(
        *(
            lit(text)
            for name, family in families.items()
            for text in (name, f"{family}.")
        )
    )
    return concat(try_element_at(prefixes, "outcome"), tag_column)


def increments(
    tagged_events: DataFrame, passthrough_columns: Sequence[str] = ()
) -> DataFrame:
    """Explode tagged events into (``key``, ``value``) counter increments, retaining ``passthrough_columns``."""
    pairs = array(
        _pair(build_outcome_key(STATUS_FAMILIES, "host_tag"), lit(1)),
        _pair(build_outcome_key(MESSAGE_FAMILIES, "message_tag"), lit(1)),
        *_build_counter_pairs(VOLUME_FAMILIES, "host_tag"),
    )
    return tagged_events.select(*passthrough_columns, inline(pairs)).dropna(
        subset=["key", "value"]
    )


def sum_counters(tagged_events: DataFrame, attempts: Column | int = 1) -> DataFrame:
    """Sum the `increments` per ``app_id`` and ``key``. ``attempts`` is the number of attempts each row represents.

    All families for a tag are summed as separate columns, and keys are built from the totals. This needs a single
    aggregation with about one input row per event, and works on both streaming and batch DataFrames.
    """
    by_message = col("by_message")
    grouping_flags = when(col("outcome") == SUCCESS, lit([False])).otherwise(
        lit([False, True])
    )
    tag = when(by_message, col("message_tag")).otherwise(col("host_tag"))
    outcome_aggs = (
        F.sum(when(col("outcome") == name, attempts)).alias(name)
        for name in STATUS_FAMILIES
    )
    totals = (
        tagged_events.withColumn("by_message", explode(grouping_flags))
        .groupBy("app_id", "by_message", tag.alias("tag"))
        .agg(*outcome_aggs, *volume_sums())
    )
    message_pairs = _build_counter_pairs(MESSAGE_FAMILIES, "tag")
    host_pairs = _build_counter_pairs(STATUS_FAMILIES | VOLUME_FAMILIES, "tag")
    pairs = when(by_message, array(message_pairs)).otherwise(array(host_pairs))
    return totals.select("app_id", inline(pairs)).dropna(subset="value")


def _build_counter_pairs(families: Mapping[str, str], tag_column: str) -> list[Column]:
    """Build one key-value struct per family, taking the value from the column mapped to that family."""
    return [
        _pair(concat(lit(f"{family}."), tag_column), col(column))
        for column, family in families.items()
    ]


def _pair(key: Column, value: Column) -> Column:
    return struct(key.alias("key"), value.cast("bigint").alias("value"))


def compute_metric_counters(events: DataFrame) -> DataFrame:
    """Compute all counters for each application with one scan and one shuffle."""
    return sum_counters(tag_valid_task_events(events))


def export_increments(events: DataFrame, destination: Writer) -> LoadReport:
    """Write the unaggregated increments to ``destination`` with their ``event_id`` and ``app_id``."""
    pairs = increments(tag_valid_task_events(events), ["event_id", "app_id"])
    return Load(lambda spark: pairs, destination, name="metric-increments").run(
        events.sparkSession
    )


def compute_elapsed_gauges(runs: DataFrame) -> DataFrame:
    """Compute each application's elapsed time, keyed by the untruncated first label of its ``driver_host``."""
    key = concat(
        lit(f"{ELAPSED_FAMILY}."), coalesce(first_label("driver_host"), lit(UNKNOWN))
    )
    return runs.select(
        "app_id",
        key.alias("key"),
        (col("end_ms") - col("start_ms")).alias("elapsed_ms"),
    )


def query_metric_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the counters for ``task_events`` to a table and return it."""
    counters = compute_metric_counters(read_table(spark, data_dir, "task_events"))
    return write_table(counters, make_unique_path(spark, "counters"))


def query_metric_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the increments for ``task_events`` to a file sink and read them back."""
    sink = PathSink(make_unique_path(spark, "increments"))
    export_increments(read_table(spark, data_dir, "task_events"), sink)
    return sink.source()(spark)


def query_app_elapsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `compute_elapsed_gauges` on ``app_runs``."""
    return compute_elapsed_gauges(read_table(spark, data_dir, "app_runs"))


INCREMENTS_SQL = f"""
SELECT event_id, app_id, pair.key, pair.value::BIGINT AS value
FROM (
    SELECT event_id, app_id, unnest([
        {{key: 'TaskStatus_' || outcome || '.' || host_tag, value: 1}},
        {{key: 'TaskStatus_' || outcome || 'Msg.' || message_tag, value: if(outcome = 'Success', NULL, 1)}},
        {{key: 'Task_input_bytesRead.' || host_tag, value: bytes_read}},
        {{key: 'Task_input_recordsRead.' || host_tag, value: records_read}},
        {{key: 'Task_output_bytesWritten.' || host_tag, value: bytes_written}},
        {{key: 'Task_output_recordsWritten.' || host_tag, value: records_written}}]) AS pair
    FROM {VALID_EVENTS_SQL})
WHERE pair.value IS NOT NULL
"""
COUNTERS_SQL = f"SELECT app_id, key, sum(value)::BIGINT AS value FROM ({INCREMENTS_SQL}) GROUP BY ALL"
ELAPSED_GAUGES_SQL = """
SELECT app_id, 'applicationElapsedTimeInSecs.' || split_part(coalesce(driver_host, 'UNKNOWN'), '.', 1) AS key,
       end_ms - start_ms AS elapsed_ms
FROM app_runs
"""
