"""Predict task duration from data volume, job and host."""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, exp, greatest, least, lit, log, log1p

from loadtally.functions.outcomes import VOLUMES, duration_ms, succeeded
from loadtally.models.effects import (
    DIGITS,
    IDENTITY_LINK,
    IS_RECENT_SQL,
    add_effects,
    fit_effects,
    split_train_test_by_time,
)
from loadtally.operators.attempts import ATTEMPTS_SQL
from loadtally.sources.tables import read_tables

_PRIORS = {"app_name": 5, "host": 5}
_MAX_LOG_MS = 40.0


class TaskDurationModel:
    """Models log duration as a linear regression on log volumes, plus job and host effects.

    On the log scale, a slow host multiplies the duration by the same factor regardless of task size.
    """

    def __init__(self, train_df: DataFrame):
        """Fit on attempts with the volume columns, ``host``, ``app_name`` and a positive ``duration_ms``."""
        log_ms = log("duration_ms")
        self.intercept, self.weights = 0.0, []
        if not train_df.isEmpty():
            # A small ridge penalty keeps the single-pass solution defined when volumes are collinear.
            examples = train_df.select(
                array_to_vector(array(_build_features())).alias("features"),
                log_ms.alias("label"),
            )
            regression = GeneralizedLinearRegression(regParam=1e-4).fit(examples)
            self.intercept = round(regression.intercept, DIGITS)
            self.weights = [
                round(float(weight), DIGITS) for weight in regression.coefficients
            ]
        self.effects = fit_effects(
            train_df, log_ms - self._from_volumes(), 0.0, _PRIORS, IDENTITY_LINK
        )

    def predict(self, tasks: DataFrame) -> DataFrame:
        """Add each attempt's ``predicted_ms``, which is finite and at least 1."""
        scored = add_effects(
            tasks.withColumn("score", self._from_volumes()), self.effects
        )
        clamped_score = greatest(lit(0.0), least(lit(_MAX_LOG_MS), "score"))
        return scored.select(*tasks.columns, exp(clamped_score).alias("predicted_ms"))

    def _from_volumes(self) -> Column:
        return sum(
            (weight * term for weight, term in zip(self.weights, _build_features())),
            lit(self.intercept),
        )


def _build_features() -> list[Column]:
    """Build three features per volume column: its log transform, a null indicator and a zero indicator."""
    features = []
    for volume in map(col, VOLUMES):
        features += [
            log1p(greatest(volume, lit(0))),
            volume.isNull(),
            volume.eqNullSafe(0),
        ]
    return [feature.cast("double") for feature in features]


def forecast_durations(runs: DataFrame, events: DataFrame) -> DataFrame:
    """Train on earlier successful attempts and return actual and predicted durations for recent ones."""
    successes = events.withColumn("duration_ms", duration_ms()).filter(
        succeeded() & (col("duration_ms") > 0)
    )
    train_df, test_df = split_train_test_by_time(
        runs, successes, "host", "duration_ms", *VOLUMES
    )
    return (
        TaskDurationModel(train_df)
        .predict(test_df)
        .select("event_id", "duration_ms", "predicted_ms")
    )


def query_task_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `forecast_durations` on ``app_runs`` and ``task_events``."""
    return forecast_durations(*read_tables(spark, data_dir, "app_runs", "task_events"))


DURATION_EXAMPLES_SQL = f"""
SELECT event_id, duration_ms, {IS_RECENT_SQL} AS recent
FROM {ATTEMPTS_SQL} WHERE reason = 'Success' AND duration_ms > 0
"""
