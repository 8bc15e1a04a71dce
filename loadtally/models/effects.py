"""Additive models: a base score plus a learned effect per host, job or other group.

Effects are stored as tables, fitted with aggregations and applied with joins. No coefficient vector
has to fit on one machine, regardless of the number of hosts and jobs.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    log,
    shiftright,
    zeroifnull,
)

from loadtally.operators.attempts import deduplicate_events
from loadtally.operators.skew import DimensionTable
from loadtally.sources.workspace import checkpoint, checkpoint_and_measure

# Round fitted parameters so that results do not depend on floating-point summation order.
DIGITS = 8


@dataclass(frozen=True)
class LinkFunction:
    """Converts between a group's mean outcome and the additive score scale."""

    to_score: Callable[[Column], Column]
    to_mean: Callable[[Column], Column]


def _logistic(score: Column) -> Column:
    # Clamp the score to keep the result strictly between 0 and 1.
    return 1 / (1 + exp(-greatest(lit(-25.0), least(lit(25.0), score))))


IDENTITY_LINK = LinkFunction(lambda mean: mean, lambda score: score)
LOGIT_LINK = LinkFunction(lambda p: log(p / (1 - p)), _logistic)


def fit_effects(
    examples: DataFrame,
    outcome: Column,
    base_score: float,
    priors: Mapping[str, float],
    link: LinkFunction,
) -> list[DimensionTable]:
    """Fit an effect per value of each column in ``priors``, on the residuals of the preceding columns.

    Each prior is a pseudo-count of examples with the expected outcome, which shrinks the effects of
    rare values towards zero. The examples are scanned once and aggregated to one row per combination.
    """
    group_stats = examples.groupBy(*priors).agg(
        count("*").alias("n"), F.sum(outcome).alias("total")
    )
    group_stats = checkpoint(group_stats).withColumn("score", lit(base_score))
    effects = []
    for column, prior in priors.items():
        expected = F.sum(col("n") * link.to_mean(col("score"))) / F.sum("n")
        observed = (F.sum("total") + prior * expected) / (F.sum("n") + prior)
        effect = F.round(link.to_score(observed) - link.to_score(expected), DIGITS)
        effect_df = (
            add_effects(group_stats, effects)
            .groupBy(column)
            .agg(effect.alias("_effect"))
        )
        effects.append(DimensionTable(effect_df, column))
    return effects


def add_effects(df: DataFrame, effects: list[DimensionTable]) -> DataFrame:
    """Add each row's effects to its ``score``. Joins are null-safe, and unseen values contribute zero."""
    scored = df
    updated_score = col("score") + zeroifnull("_effect")
    for effect in effects:
        scored = (
            effect.onto(scored, sized_by=df)
            .withColumn("score", updated_score)
            .drop("_effect")
        )
    return scored


def split_train_test_by_time(
    runs: DataFrame, events: DataFrame, *columns: Column | str
) -> tuple[DataFrame, DataFrame]:
    """Split deduplicated events, with ``columns`` and their job's ``app_name``, into train and test sets.

    The test set covers the last quarter of the launch time range. This evaluates a model the way it
    is used: on attempts launched after all of its training data.
    """
    examples = deduplicate_events(events, "app_id", "launch_ms", *columns)
    enriched = DimensionTable(runs.select("app_id", "app_name"), "app_id").onto(
        examples, sized_by=events
    )
    min_ms = F.min("launch_ms")
    max_ms = F.max("launch_ms")
    examples, cutoff_ms = checkpoint_and_measure(
        enriched.drop("app_id"), min_ms + shiftright((max_ms - min_ms) * 3, 2)
    )
    return examples.filter(col("launch_ms") < cutoff_ms), examples.filter(
        col("launch_ms") >= cutoff_ms
    )


IS_RECENT_SQL = "launch_ms >= min(launch_ms) OVER () + (max(launch_ms) OVER () - min(launch_ms) OVER ()) * 3 // 4"
