"""Tests for the Jaccard similarity join against an all-pairs reference."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from loadtally.llm import jaccard_join as join_module
from loadtally.llm import signature_tree
from loadtally.llm.jaccard_join import (
    JACCARD_GROUPS_SQL,
    SimilarityConfig,
    drop_near_duplicates,
    jaccard_join,
    query_jaccard_join,
)
from tests.compare import assert_matches_sql
from tests.llm.odd_rows import EDGE_CASE_TEXTS, documents, compute_expected_components


def shingles(text, shingle_size):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())
    return {
        tuple(words[i : i + shingle_size])
        for i in range(max(1, len(words) - shingle_size + 1))
    } - {()}


def generate_near_duplicates(seed):
    """Generate clusters of texts by cumulative random edits. Half of the clusters start from a shared prefix."""
    rng, texts = random.Random(seed), []
    prefix = [f"p{i}" for i in range(25)]
    for cluster in range(10):
        words = prefix * (cluster % 2) + [
            f"w{rng.randrange(300)}" for _ in range(rng.choice([2, 8, 33, 130]))
        ]
        for _ in range(rng.choice([1, 3, 30])):
            position = rng.randrange(len(words))
            inserted = [f"E{rng.randrange(9)}"] * rng.randint(0, 2)
            words = words[:position] + inserted + words[
                position + rng.randint(0, 1) :
            ] or ["w"]
            texts.append(" ".join(words))
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize(
    ("words", "percent", "block_shingles"),
    [(4, 85, 1 << 19), (5, 80, 400), (1, 40, 200), (2, 100, 50)],
)
def test_link_counts_and_components_match_brute_force(
    spark, as_if_huge, words, percent, block_shingles
):
    rows = list(
        enumerate(
            [
                *generate_near_duplicates(words),
                *EDGE_CASE_TEXTS,
                *EDGE_CASE_TEXTS,
                EDGE_CASE_TEXTS[-1] + " more",
                "one two THREE",
            ]
        )
    )
    rows.append(rows[0])
    shingle_sets = [shingles(text, words) for _, text in rows]

    def is_linked(a, b):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        return overlap > 0 and 100 * overlap >= percent * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        )

    actual = jaccard_join(
        documents(spark, [*rows, (None, "one")]),
        SimilarityConfig(words, percent),
        block_shingles,
    ).collect()
    expected = compute_expected_components([doc_id for doc_id, _ in rows], is_linked)
    assert (
        sorted((row.doc_id, row.n_links, row.component_id) for row in actual)
        == expected
    )
    assert all(row.n_shingles == len(shingle_sets[row.doc_id]) for row in actual)


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(20)]
    texts = [" ".join(part) for part in (words, words[:17], words[4:])]
    result_df = jaccard_join(documents(spark, texts), SimilarityConfig(1, 85)).orderBy(
        "doc_id"
    )
    assert [row.component_id for row in result_df.collect()] == [0, 0, 2]


def test_shared_boilerplate_alone_does_not_produce_candidates(spark, monkeypatch):
    boilerplate = " ".join(f"p{i}" for i in range(70))
    captured_tiles = []
    make_tiles = join_module._tiles
    texts = [
        f"{boilerplate} " + " ".join(f"w{doc_id}-{i}" for i in range(30))
        for doc_id in range(300)
    ]
    monkeypatch.setattr(
        join_module,
        "_tiles",
        lambda *args: captured_tiles.append(make_tiles(*args)) or captured_tiles[0],
    )
    result_df = jaccard_join(
        documents(spark, [*texts, texts[7] + " more"]), block_shingles=1000
    )
    assert sorted(
        result_df.filter("n_links > 0").select("doc_id", "component_id").collect()
    ) == [(7, 7), (300, 7)]
    assert {row.node for row in captured_tiles[0].collect()} == {7, 300}


def test_deduplication_keeps_one_row_per_component_and_preserves_columns(spark):
    docs_df = documents(
        spark,
        [
            (3, "a b"),
            (3, "a b"),
            (5, "A  B"),
            (7, "c"),
            (8, None),
            (9, None),
            (None, "c"),
        ],
    )
    docs_df = docs_df.select(docs_df.columns[::-1])
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(row.doc_id or 0 for row in deduplicated_df.collect()) == [
        0,
        3,
        7,
        8,
        9,
    ]


def test_empty_input_returns_no_components(spark):
    assert jaccard_join(documents(spark, [])).isEmpty()


def test_signature_trees_prune_most_pairs_at_internal_nodes(monkeypatch):
    shingle_sets = [
        [*range(100 * (row % 64), 100 * (row % 64) + 50), 10_000 + row]
        for row in range(512)
    ]
    may_link = signature_tree.may_link
    comparison_counts = []

    def spy_may_link(left, left_indices, *args):
        comparison_counts.append(len(left_indices))
        return may_link(left, left_indices, *args)

    monkeypatch.setattr(signature_tree, "may_link", spy_may_link)
    row_indices = np.arange(len(shingle_sets))
    empty_lists = pa.array([[]] * len(shingle_sets), pa.list_(pa.int64()))
    batches = signature_tree.similar_pairs(
        pa.array(shingle_sets), empty_lists, row_indices, row_indices, 85
    )
    pairs = [pair for batch in batches for pair in zip(*batch)]
    assert len(set(map(frozenset, pairs))) == len(pairs) == 64 * 28 and all(
        (a - b) % 64 == 0 for a, b in pairs
    )
    assert sum(comparison_counts) < 512 * 511 / 2 / 10


def test_sample_query_matches_sql(spark, sample_dir):
    assert_matches_sql(
        query_jaccard_join(spark, sample_dir), sample_dir, JACCARD_GROUPS_SQL
    )
