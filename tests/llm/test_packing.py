"""Tests that sequence packing preserves every token, respects capacity and achieves high utilisation."""

import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct

from loadtally.llm.packing import (
    pack_documents,
    query_packing,
    sequences,
    pack_sum_of_squares,
)
from loadtally.llm.tokens import DocumentEncoder, tokenizer_path
from tests.llm.odd_rows import EDGE_CASE_TEXTS, documents


@pytest.fixture(scope="module")
def encoder():
    return DocumentEncoder(tokenizer_path("byte_bpe_50k.json"), end_id=2)


@pytest.mark.parametrize("seed", range(3))
def test_each_bin_assignment_minimises_sum_of_squares(seed):
    lengths = random.Random(seed).choices(range(1, 13), k=150)
    gaps = {}

    def compute_sum_of_squares(bin_id, length):
        updated_gaps = gaps | {bin_id: gaps.get(bin_id, 12) - length}
        return sum(
            count**2 for gap, count in Counter(updated_gaps.values()).items() if gap
        )

    for item, (length, bin_id, offset) in enumerate(
        zip(lengths, *pack_sum_of_squares(lengths, 12))
    ):
        candidate_bins = [
            item,
            *(open_bin for open_bin, gap in gaps.items() if gap >= length),
        ]
        assert bin_id in candidate_bins and offset == 12 - gaps.get(bin_id, 12)
        assert compute_sum_of_squares(bin_id, length) == min(
            compute_sum_of_squares(candidate, length) for candidate in candidate_bins
        )
        gaps[bin_id] = 12 - offset - length


def test_sequences_contain_exactly_the_chunks_of_edge_case_documents(
    spark, as_if_huge, encoder
):
    rows = [
        (None, "no id"),
        (-4, "twice"),
        (-4, "twice"),
        *enumerate([*EDGE_CASE_TEXTS, *(" a" * n for n in range(130))]),
    ]
    expected = Counter()
    for doc_id, text in rows:
        token_ids = [
            *encoder.tokenizer.encode(text or "", add_special_tokens=False).ids,
            2,
        ]
        for chunk, end in enumerate(
            range((len(token_ids) - 1) % 64 + 1, len(token_ids) + 1, 64)
        ):
            expected[
                doc_id,
                chunk,
                max(0, end - 64),
                tuple(token_ids[max(0, end - 64) : end]),
            ] += 1

    packed_df = pack_documents(
        documents(spark, rows), encoder, capacity=64, shard_pieces=50
    )
    tokens_by_sequence = {
        row.sequence_id: np.frombuffer(row.ids, encoder.dtype)
        for row in sequences(packed_df).collect()
    }
    actual = Counter()
    for chunk in packed_df.collect():
        token_ids = tokens_by_sequence[chunk.sequence_id][
            chunk.offset : chunk.offset + chunk.length
        ]
        assert chunk.ids_crc32 == zlib.crc32(token_ids.astype("<u4"))
        actual[chunk.doc_id, chunk.piece, chunk.start, tuple(token_ids.tolist())] += 1
    assert actual == expected and max(map(len, tokens_by_sequence.values())) == 64
    assert sum(map(len, tokens_by_sequence.values())) == sum(
        len(chunk[3]) for chunk in expected.elements()
    )


def test_empty_input_returns_no_sequences(spark, encoder):
    assert sequences(pack_documents(documents(spark, []), encoder)).isEmpty()


def test_sample_query_meets_packing_efficiency_target(spark, sample_dir):
    token_count, sequence_count = (
        query_packing(spark, sample_dir)
        .agg(F.sum("length"), count_distinct("sequence_id"))
        .first()
    )
    assert token_count / (1024 * sequence_count) > 0.99
