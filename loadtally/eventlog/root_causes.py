"""Root cause analysis of logged exceptions. The counters only capture the direct cause."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    size,
    substring_index,
    try_element_at,
)

from loadtally.eventlog.parse import LOG_EVENTS_SQL, parse_log_events
from loadtally.functions.outcomes import EXCEPTION, threw
from loadtally.sources.tables import read_table


def count_root_causes(lines_df: DataFrame) -> DataFrame:
    """Count exceptions by thrown class and root cause class (the last in the exception chain)."""
    root_class = coalesce(
        substring_index(try_element_at("causes", lit(-1)), ":", 1), "exception_class"
    )
    return (
        parse_log_events(lines_df, mentioning=(EXCEPTION,))
        .filter(threw() & col("has_exception"))
        .groupBy(
            col("exception_class").alias("thrown_class"), root_class.alias("root_class")
        )
        .agg(
            count("*").alias("attempts"),
            count_distinct("app_id").alias("apps"),
            F.max(size("causes")).alias("max_depth"),
        )
    )


def query_root_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `count_root_causes` on the ``event_log_lines`` table."""
    return count_root_causes(read_table(spark, data_dir, "event_log_lines"))


ROOT_CAUSES_SQL = f"""
SELECT exception_class AS thrown_class,
       if(has_cause, split_part(causes[-1], ':', 1), exception_class) AS root_class,
       count(*) AS attempts, count(DISTINCT app_id) AS apps, max(len(causes))::INT AS max_depth
FROM {LOG_EVENTS_SQL} WHERE reason = 'ExceptionFailure' AND has_exception GROUP BY ALL
"""
