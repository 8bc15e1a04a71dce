"""Language identification by kernel ridge regression on a string kernel.

The blended-spectrum presence kernel counts the distinct character n-grams, of every length up to `LONGEST_GRAM`,
that two texts share, normalised by the geometric mean of their individual counts. N-grams are hashed into
`SLOTS` features, so kernel values are products of presence matrices.

The Nyström method restricts the regression to the span of a few *landmark* texts. Spark aggregates the normal
equations over the training texts, and they are solved for all languages at once, one-vs-rest.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, dense_rank, posexplode, xxhash64

from loadtally.llm.arrays import Batches, flatten, to_list_array
from loadtally.llm.corpus import (
    make_batch_udf,
    prepare_for_udf,
    in_fold,
    prefilter_sample,
    sanitized_text,
)
from loadtally.sources.readers import create_dataframe
from loadtally.sources.tables import read_table
from loadtally.sources.workspace import checkpoint

UNDETERMINED = "und"
LONGEST_GRAM, SLOTS = 4, 1 << 16

_LETTER = r"\p{L}"
_ODD_MULTIPLIER = np.uint32(0x9E3779B1)
_BATCH_TEXTS = 32


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier.

    ``weights`` is the landmark presence matrix times the coefficients, with shape (features, languages).
    """

    languages: list[str]
    weights: np.ndarray

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return a struct of ``lang_pred`` and ``score`` for each text."""
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        has_letter = pc.match_substring_regex(texts, _LETTER).to_numpy(
            zero_copy_only=False
        )
        if self.languages and has_letter.any():
            outputs = np.concatenate(
                list(kernel_products(texts.filter(has_letter), self.weights))
            )
            labels[has_letter] = np.array(self.languages, object)[
                outputs.argmax(axis=1)
            ]
            clipped = np.maximum(outputs, np.finfo(np.float32).tiny)
            scores[has_letter] = clipped.max(axis=1) / clipped.sum(axis=1)
        return pa.StructArray.from_arrays(
            [pa.array(labels, pa.string()), scores], ["lang_pred", "score"]
        )

    def column(self, text: Column) -> Column:
        """Apply `predict` to a text column as a batch UDF."""
        return make_batch_udf(self.predict, "lang_pred string, score double")(text)


def fit_language_model(
    docs: DataFrame,
    rows_per_language: int = 4096,
    landmarks: int = 256,
    ridge: float = 0.01,
) -> LanguageModel:
    """Train on the full ``text`` and the ``lang`` label of up to ``rows_per_language`` documents per language.

    Training rows and ``landmarks`` are sampled by a hash of ``doc_id``, with the landmarks split evenly across
    languages. Rows with a null id, a null language or no letters are skipped, and duplicate rows count once.
    A model with no training data always predicts ``und``.
    """
    sample = _training_sample(docs, rows_per_language, most_languages=landmarks)
    languages = sorted(row.lang for row in sample.select("lang").distinct().collect())
    if not languages:
        return LanguageModel([], np.zeros((SLOTS, 0), np.float32))
    landmark_docs = sample.join(
        broadcast(_sample_ids_per_language(sample, landmarks // len(languages))),
        "doc_id",
    )
    features = make_batch_udf(_hash_ngram_batch, "array<int>")("text").alias("slots")
    landmark_features = (
        landmark_docs.select("doc_id", features).toArrow().sort_by("doc_id")["slots"]
    )

    partial_sums = prepare_for_udf(sample).mapInArrow(
        partial(_normal_equations, landmark_features, languages), "sums array<double>"
    )
    sums = (
        partial_sums.select(posexplode("sums"))
        .groupBy("pos")
        .agg(F.sum("col").alias("sum"))
        .toArrow()
        .sort_by("pos")
    )
    gram, targets = np.hsplit(
        sums["sum"].to_numpy().reshape(len(landmark_features), -1),
        [len(landmark_features)],
    )
    basis = np.multiply(*_landmark_matrix(landmark_features))
    # Diagonal jitter keeps the system non-singular when there are duplicate landmarks.
    penalty = ridge * (basis.T @ basis) + 1e-6 * np.eye(len(landmark_features))
    return LanguageModel(
        languages, basis @ np.linalg.solve(gram + penalty, targets).astype(np.float32)
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of each row, returning ``doc_id``, ``lang_pred`` and ``score``.

    ``score`` is the predicted language's share of the positive outputs. Texts are not truncated. A text that is
    null or has no letters gets ``und`` and a score of 0. Ties go to the first language in code point order.
    Every row is returned, including duplicates and rows with a null id. Other columns are ignored.
    """
    predictions = prepare_for_udf(docs.select("doc_id", "text")).select(
        "doc_id", model.column(sanitized_text()).alias("guess")
    )
    return predictions.select("doc_id", "guess.lang_pred", "guess.score")


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    wanted: list[str] | None = None,
    min_score: float = 0.4,
) -> DataFrame:
    """Keep rows whose predicted language is in ``wanted`` and whose score is at least ``min_score``.

    ``wanted`` defaults to all of the model's languages. All columns are preserved.
    """
    prediction = model.column(sanitized_text())
    languages = model.languages if wanted is None else wanted
    return prepare_for_udf(docs).filter(
        prediction["lang_pred"].isin(languages) & (prediction["score"] >= min_score)
    )


def hash_ngrams(text: str) -> np.ndarray:
    """Return the hashed n-gram feature indices of the text, lower-cased and padded with a space at each end."""
    code_points = np.frombuffer(
        f" {text} ".lower().encode("utf-32-le"), "<u4"
    ) + np.uint32(1)
    present = np.zeros(SLOTS, bool)
    hashes = np.zeros(len(code_points) + 1, np.uint32)
    for offset in range(LONGEST_GRAM):
        hashes = (hashes[:-1] + code_points[offset:]) * _ODD_MULTIPLIER
        present[(hashes >> np.uint32(16)).astype(np.intp)] = True
    return np.flatnonzero(present)


def kernel_products(texts: pa.Array, matrix: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the texts' L2-normalised presence vectors multiplied by ``matrix``, one batch at a time."""
    for start in range(0, len(texts), _BATCH_TEXTS):
        batch = [
            hash_ngrams(text)
            for text in texts[start : start + _BATCH_TEXTS].to_pylist()
        ]
        # Restrict the product to the features that occur in this batch.
        is_active = np.zeros(SLOTS, bool)
        is_active[np.concatenate(batch)] = True
        feature_to_column = np.cumsum(is_active) - 1
        presence = np.zeros((len(batch), feature_to_column[-1] + 1), np.float32)
        for row, features in zip(presence, batch):
            row[feature_to_column[features]] = len(features) ** -0.5
        yield (presence @ matrix[is_active]).astype(np.float64)


def _training_sample(
    docs: DataFrame, rows_per_language: int, most_languages: int
) -> DataFrame:
    labelled = docs.filter("doc_id IS NOT NULL AND lang IS NOT NULL").select(
        "doc_id", "lang", sanitized_text()
    )
    language_counts = (
        labelled.groupBy("lang").count().limit(most_languages + 1).collect()
    )
    if len(language_counts) > most_languages:
        raise ValueError(
            f"there are more languages than the {most_languages} landmarks"
        )
    with_counts = labelled.join(
        broadcast(
            create_dataframe(
                docs.sparkSession, language_counts, "lang string, size bigint"
            )
        ),
        "lang",
    )
    sampled_ids = _sample_ids_per_language(
        prefilter_sample(with_counts, "doc_id", rows_per_language, col("size")),
        rows_per_language,
    )
    return checkpoint(
        labelled.join(broadcast(sampled_ids), "doc_id")
        .filter(col("text").rlike(_LETTER))
        .distinct()
    )


def _sample_ids_per_language(docs: DataFrame, count: int) -> DataFrame:
    """Return the ``count`` ids with the smallest hashes for each language."""
    rank = dense_rank().over(Window.partitionBy("lang").orderBy(xxhash64("doc_id")))
    return (
        docs.select("doc_id", rank.alias("turn"))
        .filter(col("turn") <= count)
        .select("doc_id")
        .distinct()
    )


def _hash_ngram_batch(texts: pa.Array) -> pa.Array:
    return pa.array(
        [hash_ngrams(text) for text in texts.to_pylist()], pa.list_(pa.int32())
    )


def _landmark_matrix(marks: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the presence matrix, with one column per landmark, and each column's L2 normalisation factor."""
    landmark_idx, features = flatten(marks)
    presence = np.zeros((SLOTS, len(marks)), bool)
    presence[features, landmark_idx] = True
    return presence, np.bincount(landmark_idx).astype(np.float32) ** -0.5


def _normal_equations(
    marks: pa.ChunkedArray, languages: list[str], batches: Batches
) -> Batches:
    """Sum ``K'[K Y]`` over a partition, where K is the text-by-landmark kernel matrix and Y the one-hot labels."""
    (presence, inverse_norms), sums = _landmark_matrix(marks), np.zeros(
        (len(marks), len(marks) + len(languages))
    )
    for batch in batches:
        kernel = (
            np.concatenate(list(kernel_products(batch["text"], presence)))
            * inverse_norms
        )
        targets = np.eye(len(languages))[
            pc.index_in(batch["lang"], pa.array(languages)).to_numpy()
        ]
        sums += kernel.T @ np.hstack([kernel, targets])
    yield pa.record_batch({"sums": to_list_array(sums.ravel(), [0, sums.size])})


def held_out() -> Column:
    """Return a predicate for the 25% of documents held out from training to measure accuracy."""
    return in_fold(4, 2)


def query_language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model trained on 75% of the documents."""
    docs = read_table(spark, data_dir, "documents")
    predictions = identify_languages(docs, fit_language_model(docs.filter(~held_out())))
    return predictions.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )
