"""Toxicity scoring with weak supervision.

1. Lexicons learned from gold labels, if any, are added to the built-in lexicon and regex labeling functions (voters).
2. Every labeling function votes on every document. Spark counts the distinct vote patterns, and a generative label
   model estimates the functions' accuracies and dependencies from those counts.
3. A logistic regression on words and stems is trained on the label model's posteriors. Only this classifier scores
   texts, so scoring generalizes to words that co-occur with those the labeling functions match.
"""

import logging
import zlib
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, lit

from loadtally.llm.arrays import chunk_bounds
from loadtally.llm.corpus import (
    make_batch_udf,
    deterministic_sample,
    prepare_for_udf,
    in_fold,
    sanitized_text,
)
from loadtally.llm.label_model import LabelModel, fit_label_model
from loadtally.llm.terms import (
    STEM_LENGTHS,
    TermCounts,
    count_terms,
    select_predictive_terms,
)
from loadtally.llm.toxicity_voters import (
    BUILTIN_LABELING_FUNCTIONS,
    LabelingFunction,
    cast_votes,
    induce_labeling_functions,
)
from loadtally.sources.tables import read_tables
from loadtally.sources.workspace import checkpoint

log = logging.getLogger(__name__)

THRESHOLD = 0.5
# There are at most 2 ** MAX_VOTERS distinct vote patterns, regardless of corpus size.
MAX_VOTERS = 20

_MIN_TEXTS = 3
_PRICE, _RIDGE = 1.0, 0.05
_GRADIENT_STEPS = 1000


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier with one weight per ``vocabulary`` term. ``bias`` is the log odds when no term matches."""

    vocabulary: pa.Array
    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each full text is toxic."""
        logits = np.full(len(texts), self.bias)
        for bounds in chunk_bounds(texts):
            matrix = count_terms(texts[bounds], self.vocabulary)
            logits[bounds] += matrix.by_text(
                _log_count_features(matrix) * self.weights[matrix.terms]
            )
        return pa.array(_sigmoid(logits))

    def column(self, text: Column) -> Column:
        """Return `score` as a column expression."""
        return make_batch_udf(self.score, "double")(text)


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame | None = None,
    voters: Sequence[LabelingFunction] = BUILTIN_LABELING_FUNCTIONS,
    sample_rows: int = 20_000,
    max_terms: int = 4096,
) -> ToxicityModel:
    """Fit a model from the votes on all ``docs`` and optional gold ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    Lexicons are learned from at most ``sample_rows`` gold-labeled documents, and the classifier from at most as many
    with posterior labels. Both samples are selected by a hash of ``doc_id``, and each uses at most ``max_terms`` terms.

    Null labels and labels for unknown documents are ignored, and conflicting labels resolve to toxic. Rows with a
    null ``doc_id`` contribute votes but are not sampled. Samples are deduplicated by text. With no training signal,
    every text scores below `THRESHOLD`.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", sanitized_text())
    labels = (
        texts.limit(0).select("doc_id", lit(0).alias("toxic"))
        if labels is None
        else labels
    )
    labels = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id")
    labels = labels.agg(
        (F.max(col("toxic").cast("int")) > 0).cast("double").alias("target")
    )

    gold_sample = deterministic_sample(
        labels.join(docs.select("doc_id"), "doc_id", "left_semi"), "doc_id", sample_rows
    )
    voters = [
        *voters,
        *induce_labeling_functions(
            *select_predictive_terms(
                _with_texts(gold_sample, texts), max_terms, _MIN_TEXTS
            ),
            _MIN_TEXTS,
        ),
    ]
    if not 0 < len(voters) <= MAX_VOTERS:
        raise ValueError(
            f"there must be 1 to {MAX_VOTERS} voters, the learnt ones included"
        )

    vote_udf = make_batch_udf(partial(cast_votes, voters), "bigint")
    votes = checkpoint(
        prepare_for_udf(texts).select("doc_id", vote_udf("text").alias("ballot"))
    )
    label_model = _fit_vote_model(votes.join(labels, "doc_id", "left"), voters)

    vote_sample = deterministic_sample(
        votes.filter("doc_id IS NOT NULL").distinct(), "doc_id", sample_rows
    ).toArrow()
    posteriors = pa.table(
        {
            "doc_id": vote_sample["doc_id"],
            "target": label_model.posterior(_unpack_votes(vote_sample, voters)),
        }
    )
    matrix, targets = select_predictive_terms(
        _with_texts(spark.createDataFrame(posteriors), texts), max_terms, _MIN_TEXTS
    )
    return ToxicityModel(
        matrix.vocabulary,
        *_fit_logistic_regression(*_augment_with_word_dropout(matrix, targets)),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id``, full-text ``score``, and ``predicted`` (1 if the score is at least `THRESHOLD`).

    A null or empty text scores the same as a text with no vocabulary terms. All rows are returned, including
    duplicates and those with a null ``doc_id``. Other columns are ignored.
    """
    scored = prepare_for_udf(docs.select("doc_id", "text")).select(
        "doc_id", model.column(sanitized_text()).alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, preserving all columns."""
    return prepare_for_udf(docs).filter(model.column(sanitized_text()) < threshold)


def _with_texts(sample: DataFrame, texts: DataFrame) -> DataFrame:
    """Join a bounded sample of documents to their texts and return the mean ``target`` per distinct text."""
    return checkpoint(
        texts.join(broadcast(sample), "doc_id")
        .groupBy("text")
        .agg(avg("target").alias("target"))
    )


def _unpack_votes(table: pa.Table, voters: Sequence[LabelingFunction]) -> np.ndarray:
    return table["ballot"].to_numpy()[:, None] >> np.arange(len(voters)) & 1


def _fit_vote_model(votes: DataFrame, voters: Sequence[LabelingFunction]) -> LabelModel:
    vote_counts = votes.groupBy("ballot", "target").count().toArrow()
    vote_counts = vote_counts.sort_by(
        [("ballot", "ascending"), ("target", "ascending")]
    )
    prior_precisions = np.array([voter.trust for voter in voters])
    model = fit_label_model(
        _unpack_votes(vote_counts, voters),
        vote_counts["count"].to_numpy(),
        vote_counts["target"].to_numpy(),
        prior_precisions,
    )
    for voter, parent, precision, recall in zip(
        voters, model.parents, *model.accuracies()
    ):
        parent_name = (
            "no other voter" if voters[parent] is voter else voters[parent].name
        )
        log.info(
            "%s: precision %.2f, recall %.2f, depends on %s",
            voter.name,
            precision,
            recall,
            parent_name,
        )
    return model


def _augment_with_word_dropout(
    matrix: TermCounts, targets: np.ndarray
) -> tuple[TermCounts, np.ndarray]:
    """Append a copy of each text with about half its words dropped, to avoid overfitting to the voters' own terms.

    Terms that share a prefix are dropped together. The mask is a hash of the text's terms, independent of row order.
    """
    prefix_hashes = np.array(
        [
            zlib.crc32(term[: STEM_LENGTHS[0]].encode())
            for term in matrix.vocabulary.to_pylist()
        ],
        int,
    )
    entry_hashes = prefix_hashes[matrix.terms]
    keep_mask = (
        entry_hashes * (matrix.by_text(entry_hashes).astype(int)[matrix.rows] | 1)
    ) >> 24 & 1 == 0
    rows = np.append(matrix.rows, matrix.rows[keep_mask] + matrix.n_texts)
    terms, counts = (
        np.append(column, column[keep_mask]) for column in (matrix.terms, matrix.counts)
    )
    return TermCounts(
        matrix.vocabulary, 2 * matrix.n_texts, rows, terms, counts
    ), np.tile(targets, 2)


def _log_count_features(matrix: TermCounts) -> np.ndarray:
    return np.log2(1 + matrix.counts)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _fit_logistic_regression(
    matrix: TermCounts, targets: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit weights and a bias to soft ``targets`` using accelerated projected gradient descent.

    Weights are non-negative, so benign words cannot offset toxic ones. An L1 penalty drops terms that co-occur with
    toxic words only by chance, and one non-toxic pseudo-observation keeps the bias finite.
    """
    features = _log_count_features(matrix)
    # Row sums of an upper bound on the Hessian give a safe step size for each coordinate.
    row_bounds = (matrix.by_text(features) + 1) / 4
    curvature = (
        np.append(
            matrix.by_term(features * row_bounds[matrix.rows]), row_bounds.sum() + 1
        )
        + _RIDGE
    )
    lower_bounds = np.append(np.zeros(len(matrix.vocabulary)), -np.inf)
    params = lookahead = np.zeros(len(curvature))
    for step in range(_GRADIENT_STEPS):
        errors = (
            _sigmoid(matrix.by_text(features * lookahead[matrix.terms]) + lookahead[-1])
            - targets
        )
        gradient = np.append(
            matrix.by_term(features * errors[matrix.rows]) + _PRICE,
            errors.sum() + _sigmoid(lookahead[-1]),
        )
        prev_params = params
        params = np.maximum(
            lookahead - (gradient + _RIDGE * lookahead) / curvature, lower_bounds
        )
        lookahead = params + step / (step + 3) * (params - prev_params)
    return params[:-1], float(params[-1])


def held_out() -> Column:
    """Return a predicate for the 20% of documents whose labels are held out from training to measure accuracy."""
    return in_fold(5, 0)


def query_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity with a model trained using the labels of the 80% training split."""
    docs, labels = read_tables(spark, data_dir, "documents", "labels")
    scored = score_toxicity(docs, fit_toxicity_model(docs, labels.filter(~held_out())))
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")
