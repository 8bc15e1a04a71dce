"""Completeness checks that show whether the metrics derived from an application's event log are reliable."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    nullifzero,
    regexp_extract,
    when,
    zeroifnull,
)

from loadtally.eventlog.parse import (
    APP_END,
    APP_START,
    LOG_EVENTS_SQL,
    TASK_END,
    TASK_START,
    parse_log_events,
)
from loadtally.sources.tables import read_table


def event_log_health(lines_df: DataFrame) -> DataFrame:
    """Report gaps in the log file sequence, malformed lines and unfinished tasks for each application.

    Lines are parsed once, then aggregated by file and by task in a single pass using grouping sets.
    """
    event_types = {
        "started": TASK_START,
        "ended": TASK_END,
        "has_start": APP_START,
        "has_end": APP_END,
    }
    file_and_task_stats_df = (
        parse_log_events(lines_df)
        .groupingSets(
            [["app_id", "log_path"], ["app_id", "task_id"]],
            "app_id",
            "log_path",
            "task_id",
        )
        .agg(
            count("*").alias("lines"),
            count_if(~col("readable")).alias("broken_lines"),
            *(
                bool_or(col("event").eqNullSafe(event_type)).alias(name)
                for name, event_type in event_types.items()
            ),
        )
    )

    is_file = col("log_path").isNotNull()
    file_index = nullifzero(
        regexp_extract("log_path", r"/events_([0-9]+)_[^/]*\z", 1).try_cast("bigint")
    )
    health_df = file_and_task_stats_df.groupBy("app_id").agg(
        count_if(is_file).alias("files"),
        (zeroifnull(F.max(file_index)) - count_distinct(file_index)).alias(
            "missing_files"
        ),
        F.sum(when(is_file, col("lines"))).alias("lines"),
        F.sum(when(is_file, col("broken_lines"))).alias("broken_lines"),
        count(when(col("started") & ~col("ended"), col("task_id"))).alias(
            "unfinished_tasks"
        ),
        bool_or("has_start").alias("has_start"),
        bool_or("has_end").alias("has_end"),
    )
    has_no_issues = greatest("missing_files", "broken_lines", "unfinished_tasks") == 0
    return health_df.withColumn(
        "complete", col("has_start") & col("has_end") & has_no_issues
    )


def query_event_log_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `event_log_health` on the ``event_log_lines`` table."""
    return event_log_health(read_table(spark, data_dir, "event_log_lines"))


LOG_HEALTH_SQL = rf"""
WITH events AS (
    SELECT *, nullif(try_cast(regexp_extract(log_path, '/events_(\d+)_[^/]*$', 1) AS BIGINT), 0) AS n
    FROM {LOG_EVENTS_SQL}
), unfinished AS (
    SELECT app_id, task_id FROM events WHERE event = 'SparkListenerTaskStart' AND task_id IS NOT NULL
    EXCEPT SELECT app_id, task_id FROM events WHERE event = 'SparkListenerTaskEnd'
)
SELECT *, has_start AND has_end AND missing_files + broken_lines + unfinished_tasks = 0 AS complete
FROM (
    SELECT app_id, count(DISTINCT log_path) AS files, coalesce(max(n), 0) - count(DISTINCT n) AS missing_files,
           count(*) AS lines, count(*) - count(doc) AS broken_lines,
           (SELECT count(*) FROM unfinished WHERE unfinished.app_id = events.app_id) AS unfinished_tasks,
           count(*) FILTER (event = 'SparkListenerApplicationStart') > 0 AS has_start,
           count(*) FILTER (event = 'SparkListenerApplicationEnd') > 0 AS has_end
    FROM events GROUP BY app_id)
"""
