"""Predict a task attempt's failure probability from features known at launch time."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, least, lit, when

from loadtally.functions.outcomes import failed
from loadtally.models.effects import (
    IS_RECENT_SQL,
    LOGIT_LINK,
    add_effects,
    fit_effects,
    split_train_test_by_time,
)
from loadtally.operators.attempts import ATTEMPTS_SQL, is_attempt
from loadtally.sources.tables import read_tables

# A job's failures are correlated within individual bad runs, so its effect needs a stronger prior.
_PRIORS = {"host": 50, "kind_of_try": 50, "app_name": 300}


class TaskFailureModel:
    """Models the log odds of failure as a global baseline plus host, attempt type and job effects."""

    def __init__(self, train_df: DataFrame):
        """Fit on attempts with ``host``, ``attempt``, ``speculative``, ``app_name`` and ``failed``."""
        total, failures = train_df.agg(count("*"), count_if("failed")).first()
        self.base = math.log((failures + 1) / (total - failures + 1))
        outcome = col("failed").cast("int")
        self.effects = fit_effects(
            _with_attempt_type(train_df), outcome, self.base, _PRIORS, LOGIT_LINK
        )

    def predict(self, tasks: DataFrame) -> DataFrame:
        """Add each attempt's ``probability`` of failing."""
        scored = add_effects(
            _with_attempt_type(tasks).withColumn("score", lit(self.base)), self.effects
        )
        return scored.select(
            *tasks.columns, LOGIT_LINK.to_mean(col("score")).alias("probability")
        )


def _with_attempt_type(tasks: DataFrame) -> DataFrame:
    """Add ``kind_of_try``: the attempt number capped at 3, or -1 for a speculative attempt."""
    return tasks.withColumn(
        "kind_of_try", when(col("speculative"), -1).otherwise(least("attempt", lit(3)))
    )


def forecast_failures(runs: DataFrame, events: DataFrame) -> DataFrame:
    """Train on earlier attempts and return actual outcomes and failure probabilities for recent ones."""
    columns = "host", "attempt", "speculative", failed().alias("failed")
    train_df, test_df = split_train_test_by_time(
        runs, events.filter(is_attempt()), *columns
    )
    return (
        TaskFailureModel(train_df)
        .predict(test_df)
        .select("event_id", "failed", "probability")
    )


def query_task_failure_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `forecast_failures` on ``app_runs`` and ``task_events``."""
    return forecast_failures(*read_tables(spark, data_dir, "app_runs", "task_events"))


FAILURE_EXAMPLES_SQL = f"SELECT event_id, reason <> 'Success' AS failed, {IS_RECENT_SQL} AS recent FROM {ATTEMPTS_SQL}"
