"""Tests for approximate nearest neighbour search against a brute-force reference."""

from itertools import product

import numpy as np
import pytest

from loadtally.llm.hilbert import hilbert_index
from loadtally.llm.neighbours import (
    build_index,
    fit_window,
    nearest_neighbours,
    query_nearest_neighbours,
)
from loadtally.llm.vectors import deduplicate_vectors, with_fingerprint
from loadtally.sources.tables import read_table
from tests.llm.odd_rows import EDGE_CASE_VECTORS, cosine_similarity, embeddings


def brute_force_knn(vectors, query_id, k=5):
    scores = {
        vec_id: cosine_similarity(vectors[query_id], vector)
        for vec_id, vector in vectors.items()
        if vec_id != query_id
    }
    ranked = sorted(
        (-round(score, 12), vec_id)
        for vec_id, score in scores.items()
        if score is not None
    )
    return [vec_id for _, vec_id in ranked[:k]]


def compute_recall(results, vectors, query_ids):
    assert all(
        abs(row.score - cosine_similarity(vectors[row.query_id], vectors[row.vec_id]))
        < 1e-12
        for row in results
    )
    assert sorted((row.query_id, row.rank) for row in results) == sorted(
        product(query_ids, range(1, 6))
    )
    assert sorted(results) == sorted(
        results, key=lambda row: (row.query_id, -row.score, row.vec_id)
    )
    ground_truth = {
        (query_id, vec_id)
        for query_id in query_ids
        for vec_id in brute_force_knn(vectors, query_id)
    }
    return len(ground_truth & {(row.query_id, row.vec_id) for row in results}) / len(
        ground_truth
    )


@pytest.mark.parametrize(("axes", "bits"), [(1, 4), (2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, bits):
    cells = np.array(list(product(range(1 << bits), repeat=axes)))
    index = hilbert_index(cells, bits)
    assert sorted(index) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


def test_sample_query_meets_recall_target(spark, sample_dir):
    vectors = dict(
        read_table(spark, sample_dir, "embeddings")
        .select("vec_id", "embedding")
        .collect()
    )
    result_df = query_nearest_neighbours(spark, sample_dir)
    assert (
        result_df.schema.simpleString()
        == "struct<query_id:bigint,rank:int,vec_id:bigint,score:double>"
    )
    assert (
        compute_recall(
            result_df.collect(),
            vectors,
            [vec_id for vec_id in vectors if vec_id % 50 == 0],
        )
        >= 0.9
    )


def test_clustered_vectors_meet_recall_target_with_narrow_window_across_pages(
    spark, as_if_huge
):
    rng = np.random.default_rng(0)
    matrix = np.repeat(
        rng.standard_normal((300, 32)), 10, axis=0
    ) + 0.3 * rng.standard_normal((3000, 32))
    vectors = dict(enumerate(matrix.tolist()))
    vectors_df = embeddings(spark, list(vectors.items()))
    assert (
        fit_window(
            build_index(deduplicate_vectors(with_fingerprint(vectors_df))[0], 16),
            5,
            0.97,
            64,
        )
        < 30
    )
    actual = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 150 = 0"), probes=64, page_rows=256
    ).collect()
    assert compute_recall(actual, vectors, range(0, 3000, 150)) >= 0.9


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    valid_vectors = [[1.0, 2.0, 0.0, 0.0]] * 30 + [
        [2.0, 4.0, 0.0, 0.0],
        [1e200, 0.0, 0.0, 0.0],
        [0.0, 0.0, -1.0, 1.0],
    ]
    vectors = dict(
        enumerate(
            [*EDGE_CASE_VECTORS, *valid_vectors[::-1], [1.0, 0.0], [1.0, 1.0], [3.0]]
        )
    )
    vectors_df = embeddings(
        spark, [*vectors.items(), (7, vectors[7]), (None, valid_vectors[0])]
    )
    actual = (
        nearest_neighbours(vectors_df, vectors_df, page_rows=2)
        .select("query_id", "rank", "vec_id")
        .collect()
    )
    assert sorted(actual) == [
        (query_id, *hit)
        for query_id in vectors
        for hit in enumerate(brute_force_knn(vectors, query_id), 1)
    ]


def test_empty_input_returns_no_neighbours(spark):
    assert nearest_neighbours(embeddings(spark, []), embeddings(spark, [])).isEmpty()
