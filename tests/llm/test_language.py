"""Tests for language identification, including the n-gram kernel and accuracy on held-out texts."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from loadtally.llm import language
from loadtally.llm.language import (
    fit_language_model,
    identify_languages,
    filter_by_language,
    query_language_id,
)
from loadtally.sources.readers import create_dataframe
from loadtally.sources.tables import read_table
from tests.llm.odd_rows import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)

SYLLABLES = {
    "aa": "ka ta ri mo na shi",
    "bb": "sch ung ei ber ta en",
    "cc": "да не ко ст ов",
}


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = [
        (generate_text(rng, SYLLABLES[lang], rng.randint(3, 60)), lang)
        for lang in [*SYLLABLES] * 40
    ]
    rows = [
        (doc_id, *row)
        for doc_id, row in enumerate(
            [*rows, (None, "aa"), ("123", "dd"), ("ka ta", None)]
        )
    ]
    train_df = create_dataframe(
        spark,
        [*rows, rows[0], (None, "zzz", "ee")],
        "doc_id bigint, text string, lang string",
    )
    return fit_language_model(
        with_conflicting_columns(train_df), rows_per_language=30, landmarks=24
    )


def test_kernel_matches_ngram_cosine_similarity():
    texts = ["The cat sat", "the mat, THE hat", "x", "кот"]
    padded = [f" {text.lower()} " for text in texts]
    ngram_sets = [
        {text[i : i + n] for n in range(1, 5) for i in range(len(text) - n + 1)}
        for text in padded
    ]
    features = np.zeros((language.SLOTS, len(texts)), np.float32)
    for column, text in enumerate(texts):
        features[language.hash_ngrams(text), column] = len(ngram_sets[column]) ** -0.5
    expected = [
        [len(a & b) / (len(a) * len(b)) ** 0.5 for b in ngram_sets] for a in ngram_sets
    ]
    assert np.allclose(
        next(language.kernel_products(pa.array(texts), features)), expected, atol=1e-6
    )


def test_classifies_unseen_texts_without_truncation(spark, model):
    rng = random.Random(1)
    texts = [generate_text(rng, syllables, 8) for syllables in SYLLABLES.values()]
    texts.append("1 " * 200_000 + generate_text(rng, SYLLABLES["bb"], 50))
    predictions_df = identify_languages(documents(spark, texts), model).orderBy(
        "doc_id"
    )
    assert model.languages == ["aa", "bb", "cc"]
    assert [row.lang_pred for row in predictions_df.collect()] == [
        "aa",
        "bb",
        "cc",
        "bb",
    ]


def test_returns_prediction_for_every_edge_case_row(spark, model):
    predictions = identify_languages(
        documents(spark, [*EDGE_CASE_TEXTS, (3, "one"), (None, "ka")]), model
    ).collect()
    assert len(predictions) == len(EDGE_CASE_TEXTS) + 2 and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert {row.doc_id: row.score for row in predictions if row.lang_pred == "und"} == {
        0: 0,
        1: 0,
        2: 0,
        5: 0,
    }


def test_filter_keeps_requested_languages_and_preserves_columns(spark, model):
    docs_df = documents(spark, ["kata mona shiri", "schung eiber", "42", None])
    assert (
        filter_by_language(docs_df, model).orderBy("doc_id").collect()
        == docs_df.collect()[:2]
    )
    assert [
        row.doc_id
        for row in filter_by_language(docs_df, model, wanted=["bb"]).collect()
    ] == [1]


def test_model_trained_on_empty_input_predicts_undetermined(spark):
    model = fit_language_model(documents(spark, []).withColumn("lang", lit("aa")))
    assert identify_languages(documents(spark, ["text"]), model).collect() == [
        (0, "und", 0.0)
    ]
    assert identify_languages(documents(spark, []), model).isEmpty()


def test_sample_query_meets_held_out_accuracy_target(spark, sample_dir):
    predictions_df = query_language_id(spark, sample_dir).join(
        read_table(spark, sample_dir, "documents"), "doc_id"
    )
    assert (
        predictions_df.filter("held_out")
        .selectExpr("avg(int(lang = lang_pred))")
        .first()[0]
        > 0.98
    )
