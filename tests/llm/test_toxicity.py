"""Test the toxicity label model on a known distribution and the classifier on held-out texts. Insults are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from loadtally.llm.label_model import fit_label_model
from loadtally.llm.terms import count_terms
from loadtally.llm.toxicity import (
    drop_toxic,
    fit_toxicity_model,
    query_toxicity,
    score_toxicity,
)
from loadtally.llm.toxicity_voters import BUILTIN_LABELING_FUNCTIONS, cast_votes
from loadtally.sources.readers import create_dataframe
from loadtally.sources.tables import read_table
from tests.llm.odd_rows import EDGE_CASE_TEXTS, documents, generate_text


def corpus(toxic_words):
    """Generate 300 texts, appending three words from ``toxic_words`` to every fifth one."""
    rng = random.Random(0)
    return [
        " ".join(
            [
                generate_text(rng, "ka ta ri mo", 30),
                *rng.sample(toxic_words, 3 * (n % 5 == 0)),
            ]
        )
        for n in range(300)
    ]


def test_count_terms_counts_distinct_words_ignoring_case_and_punctuation():
    result = count_terms(pa.array(["“Fools!” fool,FOOL no", "", "été"]))
    assert dict(
        zip(
            zip(result.rows, result.vocabulary.take(result.terms).to_pylist()),
            result.counts,
        )
    ) == {
        (0, "fools"): 1,
        (0, "fool"): 1,
        (0, "no"): 1,
        (0, "fool*"): 2,
        (0, "fools*"): 1,
        (2, "été"): 1,
    }


@pytest.mark.parametrize(
    ("text", "names"),
    [
        ("You are such a stupid idiot", {"name calling", "slights", "direct insult"}),
        ("Shut up or I will hurt you!!!", {"dismissal", "threat", "exclamation marks"}),
        ("Quel crétin", {"insults in other languages"}),
        ("An oxymoron in Scunthorpe", set()),
    ],
)
def test_labeling_functions_fire_only_on_matching_text(text, names):
    vote_mask = cast_votes(BUILTIN_LABELING_FUNCTIONS, pa.array([text]))[0].as_py()
    assert {
        lf.name
        for bit, lf in enumerate(BUILTIN_LABELING_FUNCTIONS)
        if vote_mask >> bit & 1
    } == names


def test_label_model_learns_accuracies_and_dependencies_without_labels():
    rng = np.random.default_rng(0)
    labels = rng.random(50_000) < 0.2
    recalls = np.array([0.8, 0.7, 0.6, 0.5, 0.4])
    false_positive_rates = np.array([0.02, 0.05, 0.1, 0.01, 0.1])
    votes = rng.random((len(labels), 5)) < np.where(
        labels[:, None], recalls, false_positive_rates
    )
    votes = np.column_stack([votes, votes[:, 4]]).astype(int)
    vote_patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = fit_label_model(
        vote_patterns, counts, np.full(len(counts), np.nan), np.full(6, 0.6)
    )
    precision, recall = model.accuracies()
    assert np.allclose(recall, [*recalls, 0.4], atol=0.03)
    assert np.allclose(precision, labels @ votes / votes.sum(axis=0), atol=0.03)
    assert model.parents.tolist() == [0, 1, 2, 3, 4, 4]
    assert model.posterior(np.array([[0, 0, 0, 0, 1, 1]]))[0] < 0.05


def test_classifier_generalizes_beyond_labeling_functions_without_labels(spark):
    model = fit_toxicity_model(
        documents(spark, corpus(["idiot", "stupid", "scum", "zorblat", "quaffler"]))
    )
    docs_df = documents(
        spark,
        [
            *EDGE_CASE_TEXTS,
            EDGE_CASE_TEXTS[-1] + " zorblat quaffler",
            (3, "one"),
            (None, "stupid scum"),
        ],
    )
    scored_rows = score_toxicity(docs_df, model).collect()
    assert len(scored_rows) == len(EDGE_CASE_TEXTS) + 3 and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert {row.doc_id for row in scored_rows if row.predicted} == {
        len(EDGE_CASE_TEXTS),
        None,
    }
    filtered_df = drop_toxic(docs_df, model)
    assert (
        filtered_df.columns == docs_df.columns
        and filtered_df.count() == len(EDGE_CASE_TEXTS) + 1
    )


def test_classifier_learns_new_toxic_words_from_few_noisy_labels(spark, as_if_huge):
    docs_df = documents(
        spark,
        [
            *corpus([f"grumb{suffix}" for suffix in "a el ig ox un ar".split()]),
            None,
            (None, "ka"),
        ],
    )
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(100)] + [
        (0, 0),
        (101, None),
        (None, 1),
        (999, 1),
    ]
    model = fit_toxicity_model(
        docs_df,
        create_dataframe(spark, labels, "doc_id bigint, toxic int"),
        sample_rows=150,
    )
    assert {
        row.doc_id
        for row in score_toxicity(docs_df, model).filter("predicted = 1").collect()
    } == set(range(0, 300, 5))


def test_model_fit_on_empty_table_predicts_non_toxic(spark):
    model = fit_toxicity_model(documents(spark, []))
    assert score_toxicity(documents(spark, ["text"]), model).first().predicted == 0
    assert score_toxicity(documents(spark, []), model).isEmpty()


def test_sample_held_out_f1_exceeds_threshold(spark, sample_dir):
    held_out_df = (
        query_toxicity(spark, sample_dir)
        .filter("held_out")
        .join(read_table(spark, sample_dir, "labels"), "doc_id")
    )
    assert (
        held_out_df.selectExpr(
            "2 * sum(toxic * predicted) / sum(toxic + predicted)"
        ).first()[0]
        > 0.85
    )
