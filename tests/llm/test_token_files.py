"""Compare token IDs with the reference tokenizer and round-trip them through Huffman-coded files."""

import heapq
import zlib
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from loadtally.llm.huffman import STRIDE, HuffmanCode, code_lengths
from loadtally.llm.token_files import (
    query_token_files,
    read_token_files,
    write_token_files,
)
from loadtally.llm.tokens import DocumentEncoder, tokenizer_path
from loadtally.sources.tables import read_table
from tests.llm.odd_rows import EDGE_CASE_TEXTS, documents

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r.,!#'asZéÉ×÷İ1\x1c\x85\xa0\u0301\u2003\u2028\u3000中😀",
    "  ",
    "'s",
    "<|endoftext|>",
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def encoder(request):
    return DocumentEncoder(tokenizer_path(request.param), end_id=2)


def get_reference_ids(encoder, text):
    return [
        *encoder.tokenizer.encode(text or "", add_special_tokens=False).ids,
        encoder.end_id,
    ]


def assert_same_ids(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == [
        get_reference_ids(encoder, text) for text in texts
    ]


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(EDGE_CASE_FRAGMENTS) | st.characters(codec="utf-8"),
            max_size=30,
        ).map("".join),
        min_size=1,
    )
)
def test_per_word_encoding_matches_reference_tokenizer(encoder, texts):
    encoder.cache.limit = 500
    assert encoder.word_by_word
    assert_same_ids(encoder, texts)


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding(tmp_path):
    tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(f"{tmp_path}/spaced.json")
    encoder = DocumentEncoder(f"{tmp_path}/spaced.json", end_id=70_000)
    assert not encoder.word_by_word
    assert_same_ids(encoder, ["one, two.\nthree", ""])


def test_encoded_size_matches_standard_huffman_when_max_bits_is_large():
    counts = np.random.default_rng(0).integers(0, 1000, 300)
    heap = sorted(counts[counts > 0].tolist())
    expected_bits = 0
    while len(heap) > 1:
        merged = heapq.heappop(heap) + heapq.heappop(heap)
        expected_bits += merged
        heapq.heappush(heap, merged)
    assert counts @ code_lengths(counts, 24) == expected_bits


@pytest.mark.parametrize("max_bits", [3, 4, 5])
def test_length_limited_code_is_optimal(max_bits):
    counts = np.array([1, 1, 2, 4, 8, 16, 90])
    candidates = (
        lengths
        for lengths in product(range(1, max_bits + 1), repeat=7)
        if sum(0.5**n for n in lengths) <= 1
    )
    lengths = code_lengths(counts, max_bits)
    assert lengths.max() <= max_bits and (0.5 ** lengths.astype(float)).sum() == 1
    assert counts @ lengths == (np.array(list(candidates)) @ counts).min()


def test_rejects_max_bits_too_small_for_vocabulary():
    with pytest.raises(ValueError, match="max_bits"):
        code_lengths(np.ones(9, np.int64), 3)


@pytest.mark.parametrize(
    ("count", "max_bits"),
    [(1, 1), (STRIDE, 8), (STRIDE + 1, 8), (100_000, 12), (100_000, 24)],
)
def test_block_decodes_from_start_and_from_last_checkpoint(count, max_bits):
    ids = np.random.default_rng(count).zipf(1.3, count) % 4000
    code = HuffmanCode(code_lengths(np.bincount(ids), max_bits))
    bits, checkpoints = code.encode(ids)
    offset = (len(checkpoints) - 1) * STRIDE
    assert code.decode(bits, checkpoints, count).tolist() == ids.tolist()
    assert (
        code.decode(bits, checkpoints[-1:], count - offset).tolist()
        == ids[offset:].tolist()
    )


def test_edge_case_rows_round_trip_across_blocks_in_doc_id_order(
    spark, as_if_huge, encoder, tmp_path
):
    rows = [
        (None, "no id"),
        (-4, "twice"),
        (-4, "twice"),
        *enumerate(EDGE_CASE_TEXTS * 2),
    ]
    write_token_files(
        documents(spark, rows[::-1]), str(tmp_path), encoder, max_bits=12, block_ids=40
    )
    stored_rows = read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    expected = [get_reference_ids(encoder, text) for _, text in rows]
    assert [row.doc_id for row in stored_rows] == [doc_id for doc_id, _ in rows]
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in stored_rows] == expected
    assert [row.start + row.n_tokens for row in stored_rows] == list(
        accumulate(map(len, expected))
    )


def test_empty_input_writes_readable_output(spark, encoder, tmp_path):
    write_token_files(documents(spark, []), str(tmp_path), encoder)
    assert read_token_files(spark, str(tmp_path)).isEmpty()


def test_sample_checksums_match_reference_tokenizer(spark, sample_dir):
    encoder = DocumentEncoder(tokenizer_path("word_bpe_49k.json"), end_id=2)
    expected = []
    start = 0
    for doc in read_table(spark, sample_dir, "documents").orderBy("doc_id").collect():
        ids = np.array(get_reference_ids(encoder, doc.text), "<u4")
        expected.append((doc.doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert sorted(query_token_files(spark, sample_dir).collect()) == expected
