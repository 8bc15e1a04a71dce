"""Executor utilization: core time allocated to each application versus core time used by its tasks."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    count_if,
    greatest,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from loadtally.eventlog.parse import (
    EXECUTOR_ADDED,
    EXECUTOR_REMOVED,
    LOG_EVENTS_SQL,
    TASK_END,
    parse_log_lines,
)
from loadtally.sources.tables import read_table

# Schema of the executor and timing fields, using the names in Spark's event log.
_FIELDS = """
    `Event` string, `Timestamp` bigint, `Executor ID` string, `Executor Info` struct<`Total Cores` int>,
    `Spark Properties` struct<`spark.executor.cores` string, `spark.task.cpus` string>,
    `Task Info` struct<`Task ID` bigint, `Executor ID` string, `Launch Time` bigint, `Finish Time` bigint>"""


def executor_utilization(lines_df: DataFrame) -> DataFrame:
    """Compare allocated and used core time for each application with executors or task attempts.

    An executor's uptime runs from its first "added" event to its first "removed" event, or to the last timestamp in
    the log if there is none. Its core count falls back to ``spark.executor.cores``, then to one. Each attempt uses
    ``spark.task.cpus`` cores. ``unused_executors`` counts executors with no task-end event. Events are deduplicated.

    All attempts are included. If an executor's "added" event is missing, its uptime starts at its first task launch.
    In that case, or if an attempt has no executor ID, the result is flagged as ``estimated``.
    """
    # The window operates on one row per executor, regardless of the number of task attempts.
    app_window = Window.partitionBy("app_id")
    has_executor_id = F.col("executor_id").isNotNull()
    is_added_event_missing = F.col("added_ms").isNull()
    cores = coalesce("cores", F.max("usual_cores").over(app_window), lit(1))
    uptime_ms = coalesce("removed_ms", F.max("last_ms").over(app_window)) - coalesce(
        "added_ms", "first_launch_ms"
    )
    usage_cols = {
        "cores": when(has_executor_id, cores),
        "core_ms": when(has_executor_id, greatest(uptime_ms, lit(0)) * cores),
        "task_ms": F.col("task_ms")
        * coalesce(F.max("task_cpus").over(app_window), lit(1)),
    }
    return (
        _summarize_executors(lines_df)
        .withColumns(usage_cols)
        .filter(has_executor_id | F.col("task_ms").isNotNull())
        .groupBy("app_id")
        .agg(
            count_if(has_executor_id).alias("executors"),
            count_if(F.col("task_ms").isNull()).alias("unused_executors"),
            *(zeroifnull(F.sum(name)).alias(name) for name in usage_cols),
            bool_or(is_added_event_missing).alias("estimated"),
        )
        .withColumn("utilization", try_divide("task_ms", "core_ms"))
    )


def _summarize_executors(lines_df: DataFrame) -> DataFrame:
    """Aggregate events to one row per executor, plus one row per application for events with no executor ID."""

    def when_event(event_type: str, value: Column) -> Column:
        return when(F.col("Event") == event_type, value)

    def build_aggs(mins: dict, maxes: dict) -> list[Column]:
        return [
            agg(col).alias(name)
            for agg, cols in ((F.min, mins), (F.max, maxes))
            for name, col in cols.items()
        ]

    task = F.col("Task Info")
    properties = F.col("Spark Properties")
    executor_id = coalesce(task["Executor ID"], "Executor ID")
    executor_event_ms = when(executor_id.isNotNull(), F.col("Timestamp"))
    mins = {
        "added_ms": when_event(EXECUTOR_ADDED, executor_event_ms),
        "removed_ms": when_event(EXECUTOR_REMOVED, executor_event_ms),
        "first_launch_ms": task["Launch Time"],
    }
    maxes = {
        "cores": F.col("Executor Info")["Total Cores"],
        "usual_cores": properties["spark.executor.cores"].try_cast("int"),
        "task_cpus": properties["spark.task.cpus"].try_cast("int"),
        "last_ms": greatest("Timestamp", task["Launch Time"], task["Finish Time"]),
    }
    duration_ms = when_event(
        TASK_END, greatest(task["Finish Time"] - task["Launch Time"], lit(0))
    )
    return (
        parse_log_lines(lines_df, _FIELDS)
        .select("app_id", "logged.*")
        .groupBy(
            "app_id",
            executor_id.alias("executor_id"),
            when_event(TASK_END, task["Task ID"]).alias("task_id"),
        )
        .agg(F.max(duration_ms).alias("task_ms"), *build_aggs(mins, maxes))
        .groupBy("app_id", "executor_id")
        .agg(
            F.sum("task_ms").alias("task_ms"),
            *build_aggs(dict(zip(mins, mins)), dict(zip(maxes, maxes))),
        )
    )


def query_executor_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `executor_utilization` on the ``event_log_lines`` table."""
    return executor_utilization(read_table(spark, data_dir, "event_log_lines"))


def query_dynamic_executor_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `executor_utilization` on ``executor_log_lines``, which has dynamic allocation and mixed executor sizes."""
    return executor_utilization(read_table(spark, data_dir, "executor_log_lines"))


UTILIZATION_SQL = f"""
WITH events AS MATERIALIZED (
    SELECT app_id, event, task_id, (doc ->> 'Timestamp')::BIGINT AS at_ms,
           coalesce(doc ->> '/Task Info/Executor ID', doc ->> 'Executor ID') AS executor,
           (doc ->> '/Task Info/Launch Time')::BIGINT AS launch_ms,
           (doc ->> '/Task Info/Finish Time')::BIGINT AS finish_ms, (doc ->> '/Executor Info/Total Cores')::INT AS own,
           try_cast(doc ->> '/Spark Properties/spark.executor.cores' AS INT) AS usual,
           try_cast(doc ->> '/Spark Properties/spark.task.cpus' AS INT) AS cpus
    FROM {LOG_EVENTS_SQL}
), apps AS (
    SELECT app_id, coalesce(max(usual), 1) AS usual, coalesce(max(cpus), 1) AS cpus,
           max(greatest(at_ms, launch_ms, finish_ms)) AS last_ms
    FROM events GROUP BY ALL
), held AS (
    SELECT app_id, executor, max(own) AS own, min(launch_ms) AS first_ms,
           min(at_ms) FILTER (event = 'SparkListenerExecutorAdded') AS added_ms,
           min(at_ms) FILTER (event = 'SparkListenerExecutorRemoved') AS removed_ms
    FROM events WHERE executor IS NOT NULL GROUP BY ALL
), used AS (
    SELECT app_id, executor, sum(ms) AS ms
    FROM (SELECT app_id, executor, task_id, max(greatest(finish_ms - launch_ms, 0)) AS ms
          FROM events WHERE event = 'SparkListenerTaskEnd' GROUP BY ALL)
    GROUP BY ALL
), sized AS (
    SELECT *, if(executor IS NULL, 0, coalesce(own, usual)) AS size
    FROM held FULL JOIN used USING (app_id, executor) JOIN apps USING (app_id)
)
SELECT app_id, count(executor) AS executors, count(*) - count(ms) AS unused_executors, sum(size)::BIGINT AS cores,
       sum(greatest(coalesce(removed_ms, last_ms) - coalesce(added_ms, first_ms), 0) * size)::BIGINT AS core_ms,
       coalesce(sum(ms * cpus), 0)::BIGINT AS task_ms, bool_or(added_ms IS NULL) AS estimated,
       task_ms / nullif(core_ms, 0) AS utilization
FROM sized GROUP BY app_id
"""

DYNAMIC_UTILIZATION_SQL = UTILIZATION_SQL.replace(
    "event_log_lines", "executor_log_lines"
)
