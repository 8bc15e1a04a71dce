"""Parse raw event log lines into the ``task_events`` and ``app_runs`` tables.

Logs may contain blank, truncated or non-JSON lines. These never fail a job: they are flagged as unreadable
and produce no event.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    regexp_extract_all,
    substr,
    substring_index,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from loadtally.functions.json_lines import IS_JSON_OBJECT_SQL, with_json_struct
from loadtally.functions.outcomes import VOLUMES
from loadtally.sources.event_logs import FOLDER_PREFIX
from loadtally.sources.tables import SCHEMAS, read_table, write_table
from loadtally.sources.workspace import make_unique_path

# Supported event types and their schema, using the names in Spark's event log.
APP_START = "SparkListenerApplicationStart"
APP_END = "SparkListenerApplicationEnd"
ENVIRONMENT = "SparkListenerEnvironmentUpdate"
EXECUTOR_ADDED = "SparkListenerExecutorAdded"
EXECUTOR_REMOVED = "SparkListenerExecutorRemoved"
TASK_START = "SparkListenerTaskStart"
TASK_END = "SparkListenerTaskEnd"
EVENT_FIELDS = """
    `Event` string, `App Name` string, `Timestamp` bigint, `Stage ID` bigint,
    `Spark Properties` struct<`spark.driver.host` string>,
    `Task Info` struct<
        `Task ID` bigint, `Index` int, `Attempt` int, `Speculative` boolean, `Executor ID` string,
        `Host` string, `Launch Time` bigint, `Finish Time` bigint>,
    `Task End Reason` struct<
        `Reason` string, `Class Name` string, `Description` string, `Full Stack Trace` string,
        `Kill Reason` string, `Executor ID` string, `Loss Reason` string,
        `Block Manager Address` struct<`Executor ID` string, `Host` string, `Port` string>>,
    `Task Metrics` struct<
        `Input Metrics` struct<`Bytes Read` bigint, `Records Read` bigint>,
        `Output Metrics` struct<`Bytes Written` bigint, `Records Written` bigint>>"""

# Expressions that flatten the parsed ``logged`` struct into top-level columns.
_LOGGED_COLUMNS = {
    "readable": "logged IS NOT NULL",
    "event": "logged.Event",
    "app_name": f"if(logged.Event = '{APP_START}', logged.`App Name`, NULL)",
    "start_ms": f"if(logged.Event = '{APP_START}', logged.`Timestamp`, NULL)",
    "end_ms": f"if(logged.Event = '{APP_END}', logged.`Timestamp`, NULL)",
    "driver_host": f"if(logged.Event = '{ENVIRONMENT}', logged.`Spark Properties`.`spark.driver.host`, NULL)",
    "reason": f"if(logged.Event = '{TASK_END}', logged.`Task End Reason`.Reason, NULL)",
    "ending": "logged.`Task End Reason`",
    "stage_id": "logged.`Stage ID`",
    "task_id": "logged.`Task Info`.`Task ID`",
    "task_index": "logged.`Task Info`.`Index`",
    "attempt": "logged.`Task Info`.Attempt",
    "speculative": "logged.`Task Info`.Speculative",
    "executor_id": "logged.`Task Info`.`Executor ID`",
    "host": "logged.`Task Info`.Host",
    "launch_ms": "logged.`Task Info`.`Launch Time`",
    "finish_ms": "logged.`Task Info`.`Finish Time`",
    "bytes_read": "logged.`Task Metrics`.`Input Metrics`.`Bytes Read`",
    "records_read": "logged.`Task Metrics`.`Input Metrics`.`Records Read`",
    "bytes_written": "logged.`Task Metrics`.`Output Metrics`.`Bytes Written`",
    "records_written": "logged.`Task Metrics`.`Output Metrics`.`Records Written`",
}

# Event logs store neither the exception object nor Spark's one-line error string for other failures. Both are
# reconstructed from the fields in ``ending`` and from ``causes``, the "class: message" lines of its stack trace.
_CAUSE_LINE = r"(?dm)^Caused by: (.*)"
_FAILURE_COLUMNS = {
    "exception_class": "ending.`Class Name`",
    "has_exception": "ending.`Class Name` IS NOT NULL",
    "exception_message": "if(ending.`Class Name` IS NULL, NULL, ending.Description)",
    "has_cause": "get(causes, 0) IS NOT NULL",
    "cause_message": "get(split(get(causes, 0), ': ', 2), 1)",
    "error_string": """reason || CASE reason
        WHEN 'Success' THEN NULL
        WHEN 'ExceptionFailure' THEN NULL
        WHEN 'TaskKilled' THEN concat_ws('', ' (', ending.`Kill Reason`, ')')
        WHEN 'ExecutorLostFailure' THEN concat_ws(
            '', ' (executor ', ending.`Executor ID`, ' exited)', ' Reason: ' || ending.`Loss Reason`)
        WHEN 'FetchFailed' THEN concat_ws(
            '', '(BlockManagerId(', ending.`Block Manager Address`.`Executor ID`, ', ',
            nullif(ending.`Block Manager Address`.Host, '')
                || concat_ws('', ', ', ending.`Block Manager Address`.Port, '))'))
        WHEN 'TaskCommitDenied' THEN ' (Driver denied task commit)'
        WHEN 'TaskResultLost' THEN ' (result lost from block manager)'
        WHEN 'Resubmitted' THEN ' (resubmitted due to lost executor)'
        ELSE '' END""",
}


def parse_log_lines(
    lines_df: DataFrame, schema: str, mentioning: tuple[str, ...] = ()
) -> DataFrame:
    """Filter to lines in application log directories, add ``app_id``, and parse them into ``logged`` using ``schema``.

    ``logged`` is null unless the line is a single JSON object. Parsing dominates the cost, so ``mentioning`` is an
    optional prefilter: lines containing none of its keywords are treated as unreadable without being parsed.
    """
    parent_dir = substring_index(
        substring_index(concat(lit("/"), "log_path"), "/", -2), "/", 1
    )
    app_lines_df = lines_df.filter(parent_dir.startswith(FOLDER_PREFIX))
    app_lines_df = app_lines_df.withColumn(
        "app_id", substr(parent_dir, lit(len(FOLDER_PREFIX) + 1))
    )
    if mentioning:
        # Also parse lines with Unicode escapes, which could encode any of the keywords.
        should_parse = col("line").contains("\\u00")
        for keyword in mentioning:
            should_parse |= col("line").contains(keyword)
        app_lines_df = app_lines_df.withColumn("line", when(should_parse, col("line")))
    return with_json_struct(app_lines_df, "line", schema, "logged")


def parse_log_events(
    lines_df: DataFrame, mentioning: tuple[str, ...] = ()
) -> DataFrame:
    """Parse lines with `parse_log_lines` and flatten the result. Fields missing from an event are null.

    ``readable`` indicates whether the line is a single JSON object, and ``event`` is the event type.
    """
    stack_trace = F.expr(
        "if(ending.`Class Name` IS NULL, '', coalesce(ending.`Full Stack Trace`, ''))"
    )
    return (
        parse_log_lines(lines_df, EVENT_FIELDS, mentioning)
        .selectExpr(
            "* EXCEPT (logged)",
            *(f"{expr} AS {name}" for name, expr in _LOGGED_COLUMNS.items()),
        )
        .withColumn("causes", regexp_extract_all(stack_trace, lit(_CAUSE_LINE)))
        .selectExpr(
            "* EXCEPT (ending)",
            *(f"{expr} AS {name}" for name, expr in _FAILURE_COLUMNS.items()),
        )
    )


def parse_task_ends(lines_df: DataFrame) -> DataFrame:
    """Return the task-end events from `parse_log_events`, including duplicates and events with no end reason."""
    return parse_log_events(lines_df, mentioning=(TASK_END,)).filter(
        col("event") == TASK_END
    )


def build_task_events(lines_df: DataFrame) -> DataFrame:
    """Convert task-end events to the ``task_events`` schema used by the reports.

    ``event_id`` is a hash of the application ID and the raw line, so duplicate events share an ID.
    Events missing task identifiers or timestamps are dropped because the table requires them.
    """
    valid_df = parse_task_ends(lines_df).dropna(
        subset=["task_id", "stage_id", "task_index", "launch_ms", "finish_ms"]
    )
    return (
        valid_df.fillna({"attempt": 0, "speculative": False})
        .withColumns(
            {"event_id": xxhash64("app_id", "line"), "received_ms": col("finish_ms")}
        )
        .select(StructType.fromDDL(SCHEMAS["task_events"]).names)
    )


def app_run_aggregates() -> list[Column]:
    """Return aggregates that reduce parsed events to an ``app_runs`` row. They can be reapplied to their own output."""
    return [
        F.min("app_name").alias("app_name"),
        F.min("driver_host").alias("driver_host"),
        F.min("start_ms").alias("start_ms"),
        F.max("end_ms").alias("end_ms"),
    ]


def build_app_runs(lines_df: DataFrame) -> DataFrame:
    """Return one row per application log directory, with nulls for fields missing from the log."""
    events_df = parse_log_events(lines_df, mentioning=(APP_START, APP_END, ENVIRONMENT))
    return events_df.groupBy("app_id").agg(*app_run_aggregates())


def query_task_event_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the task-end events in ``event_log_lines``, with their source paths and line numbers."""
    task_ends_df = parse_task_ends(
        read_table(spark, data_dir, "event_log_lines")
    ).select(
        "log_path",
        "line_no",
        "app_id",
        "task_id",
        "host",
        "reason",
        "has_exception",
        "exception_message",
        "has_cause",
        "cause_message",
        "error_string",
        *VOLUMES,
    )
    return write_table(task_ends_df, make_unique_path(spark, "task-events"))


def query_app_run_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the application runs in ``event_log_lines``."""
    app_runs_df = build_app_runs(read_table(spark, data_dir, "event_log_lines"))
    return write_table(app_runs_df, make_unique_path(spark, "app-runs"))


LOG_EVENTS_SQL = f"""(
    SELECT *, doc ->> 'Event' AS event,
        if(event = 'SparkListenerApplicationStart', doc ->> 'App Name', NULL) AS app_name,
        if(event = 'SparkListenerApplicationStart', doc ->> 'Timestamp', NULL)::BIGINT AS start_ms,
        if(event = 'SparkListenerApplicationEnd', doc ->> 'Timestamp', NULL)::BIGINT AS end_ms,
        if(event = 'SparkListenerEnvironmentUpdate', doc ->> '/Spark Properties/spark.driver.host', NULL)
            AS driver_host,
        if(event = 'SparkListenerTaskEnd', doc ->> '/Task End Reason/Reason', NULL) AS reason,
        (doc ->> '/Task Info/Task ID')::BIGINT AS task_id,
        doc ->> '/Task Info/Host' AS host,
        doc ->> '/Task End Reason/Class Name' AS exception_class,
        [substring(text, 12)
         FOR text IN string_split(coalesce(doc ->> '/Task End Reason/Full Stack Trace', ''), chr(10))
         IF starts_with(text, 'Caused by: ')] AS causes,
        exception_class IS NOT NULL AS has_exception,
        if(has_exception, doc ->> '/Task End Reason/Description', NULL) AS exception_message,
        has_exception AND len(causes) > 0 AS has_cause,
        if(has_cause AND contains(causes[1], ': '), substring(causes[1], instr(causes[1], ': ') + 2), NULL)
            AS cause_message,
        (doc ->> '/Task Metrics/Input Metrics/Bytes Read')::BIGINT AS bytes_read,
        (doc ->> '/Task Metrics/Input Metrics/Records Read')::BIGINT AS records_read,
        (doc ->> '/Task Metrics/Output Metrics/Bytes Written')::BIGINT AS bytes_written,
        (doc ->> '/Task Metrics/Output Metrics/Records Written')::BIGINT AS records_written,
        doc -> 'Task End Reason' AS ending,
        ending -> 'Block Manager Address' AS server,
        reason || CASE reason
            WHEN 'Success' THEN NULL
            WHEN 'ExceptionFailure' THEN NULL
            WHEN 'TaskKilled' THEN concat(' (', ending ->> 'Kill Reason', ')')
            WHEN 'ExecutorLostFailure' THEN concat(
                ' (executor ', ending ->> 'Executor ID', ' exited)', ' Reason: ' || (ending ->> 'Loss Reason'))
            WHEN 'FetchFailed' THEN concat(
                '(BlockManagerId(', server ->> 'Executor ID', ', ',
                nullif(server ->> 'Host', '') || concat(', ', server ->> 'Port', '))'))
            WHEN 'TaskCommitDenied' THEN ' (Driver denied task commit)'
            WHEN 'TaskResultLost' THEN ' (result lost from block manager)'
            WHEN 'Resubmitted' THEN ' (resubmitted due to lost executor)'
            ELSE '' END AS error_string
    FROM (
        SELECT log_path, line_no, substring(split_part(log_path, '/', -2), 13) AS app_id,
               CASE WHEN {IS_JSON_OBJECT_SQL} THEN line END AS doc
        FROM event_log_lines WHERE starts_with(split_part(log_path, '/', -2), 'eventlog_v2_')))"""

TASK_ENDS_SQL = f"""
SELECT log_path, line_no, app_id, task_id, host, reason, has_exception, exception_message, has_cause,
       cause_message, error_string, bytes_read, records_read, bytes_written, records_written
FROM {LOG_EVENTS_SQL} WHERE event = 'SparkListenerTaskEnd'
"""

APP_RUNS_SQL = f"""
SELECT app_id, min(app_name) AS app_name, min(driver_host) AS driver_host, min(start_ms) AS start_ms,
       max(end_ms) AS end_ms
FROM {LOG_EVENTS_SQL} GROUP BY app_id
"""
