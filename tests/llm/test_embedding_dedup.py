"""Tests for embedding near-duplicate detection against a double-precision all-pairs reference."""

import numpy as np
import pytest

from loadtally.llm.embedding_dedup import (
    find_embedding_duplicates,
    quantise,
    query_embedding_dedup,
)
from loadtally.llm.vectors import normalize_rows
from loadtally.sources.tables import read_table
from tests.llm.odd_rows import (
    EDGE_CASE_VECTORS,
    cosine_similarity,
    embeddings,
    compute_expected_components,
)


@pytest.mark.parametrize("block_rows", [8192, 40])
def test_link_counts_and_components_match_brute_force(spark, as_if_huge, block_rows):
    rng = np.random.default_rng(block_rows)
    centroids = rng.standard_normal((4, 16))
    vectors = (
        centroids[rng.integers(4, size=160)] + 0.3 * rng.standard_normal((160, 16))
    ).tolist()
    vectors += [vectors[0]] * 20 + EDGE_CASE_VECTORS * 2
    vectors += [[1e200, 1e199, 0.0, 0.0], [1e-200, 0.0, 0.0, 0.0], [1.0, 0.0, 0.0]]
    rows = [*zip(rng.permutation(len(vectors)).tolist(), vectors)]
    rows.append(rows[1])

    actual = find_embedding_duplicates(
        embeddings(spark, [*rows, (None, vectors[0])]), 0.9, block_rows
    ).collect()
    expected = compute_expected_components(
        [row[0] for row in rows],
        lambda a, b: (cosine_similarity(rows[a][1], rows[b][1]) or 0) >= 0.9,
    )
    assert sorted(row[:3] for row in actual) == expected
    assert all(row.kept == (row.vec_id == row.component_id) for row in actual)


def test_pairs_within_int8_error_of_threshold_use_exact_similarity(spark):
    angles = [0, np.arccos(0.9 + 1e-12), -np.arccos(0.9 - 1e-12)]
    rows = [
        (vec_id, [np.cos(angle), np.sin(angle)]) for vec_id, angle in enumerate(angles)
    ]
    result_df = find_embedding_duplicates(embeddings(spark, rows)).orderBy("vec_id")
    assert [row.component_id for row in result_df.collect()] == [0, 0, 2]


@pytest.mark.parametrize("dims", [1, 3, 64, 1500])
def test_quantisation_error_bound_holds_for_heavy_tailed_vectors(dims):
    matrix = np.random.default_rng(dims).standard_cauchy((200, dims))
    codes, scales, errors = quantise(matrix)
    dequantised = codes * scales[:, None]
    unit_vectors = normalize_rows(matrix)
    assert (
        np.abs(dequantised @ dequantised.T - unit_vectors @ unit_vectors.T)
        <= np.outer(1 + errors, 1 + errors) - 1 + 1e-12
    ).all()


def test_empty_input_returns_no_components(spark):
    assert find_embedding_duplicates(embeddings(spark, [])).isEmpty()


def test_sample_query_returns_one_row_per_vector(spark, sample_dir):
    result_df = query_embedding_dedup(spark, sample_dir)
    assert (
        result_df.schema.simpleString()
        == "struct<vec_id:bigint,n_links:bigint,component_id:bigint,kept:boolean>"
    )
    assert result_df.count() == read_table(spark, sample_dir, "embeddings").count()
