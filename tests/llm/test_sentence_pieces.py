"""Compare encoding and decoding with the SentencePiece library for BPE and unigram models."""

import random
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from loadtally.llm.piece_viterbi import PieceViterbi
from loadtally.llm.sentence_pieces import (
    decode_pieces,
    encode_pieces,
    load_codec,
    query_sentence_pieces,
)
from loadtally.llm.tokens import tokenizer_path
from loadtally.sources.readers import create_dataframe
from loadtally.sources.tables import read_table
from tests.llm.odd_rows import EDGE_CASE_TEXTS, documents

EDGE_CASE_FRAGMENTS = [
    *" \n\t.,'“▁aeinst1é\u0301中😀\U000e0001",
    "    ",
    "the",
    "...",
    "tion",
]
TEXTS = st.lists(
    st.lists(
        st.sampled_from(EDGE_CASE_FRAGMENTS) | st.characters(codec="utf-8"), max_size=30
    ).map("".join),
    min_size=1,
)


@pytest.fixture(scope="module")
def bpe():
    path = tokenizer_path("piece_bpe_32k.model")
    return load_codec(path), SentencePieceProcessor(model_file=path)


@pytest.fixture(scope="module", params=["bytes", "unknown"])
def unigram(request, tmp_path_factory):
    """Build a unigram model from the BPE vocabulary, with synthetic scores whose sums are exact in float32."""
    model = ModelProto.FromString(
        Path(tokenizer_path("piece_bpe_32k.model")).read_bytes()
    )
    rng = random.Random(0)
    model.trainer_spec.model_type = TrainerSpec.UNIGRAM
    for piece in model.pieces:
        piece.score = -rng.randrange(256, 4096) / 256
    if request.param == "unknown":
        model.trainer_spec.byte_fallback = False
        del model.pieces[3:259]
    path = tmp_path_factory.mktemp("pieces") / "unigram.model"
    path.write_bytes(model.SerializeToString())
    return load_codec(str(path)), SentencePieceProcessor(model_file=str(path))


def assert_same_as_library(codec, processor, texts):
    ids = codec.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [processor.encode(text) for text in texts]
    assert codec.decode(ids).to_pylist() == [
        processor.decode(token_ids) for token_ids in ids.to_pylist()
    ]


@settings(max_examples=400, deadline=None, database=None)
@given(TEXTS)
def test_bpe_codec_matches_sentencepiece(bpe, texts):
    assert_same_as_library(*bpe, texts)


@settings(max_examples=300, deadline=None, database=None)
@given(TEXTS)
def test_unigram_codec_matches_sentencepiece(unigram, texts):
    assert_same_as_library(*unigram, texts)


def test_viterbi_scores_common_prefix_once():
    viterbi = PieceViterbi(
        {"a": (1, -1.0), "b": (2, -1.0), "ab": (3, -1.5)}, False, [], 0
    )
    prefixes = []
    advance = viterbi._advance_scores
    viterbi._advance_scores = lambda word, end, path: prefixes.append(
        word[:end]
    ) or advance(word, end, path)
    assert dict(viterbi.segment(["abb", "b", "aba", "ab"])) == {
        "ab": (3,),
        "aba": (3, 1),
        "abb": (3, 2),
        "b": (2,),
    }
    assert prefixes == ["a", "ab", "aba", "abb", "b"]


def test_edge_case_rows_round_trip(spark, bpe):
    codec, processor = bpe
    rows = [(None, "no id"), (-1, "twice"), (-1, "twice"), *enumerate(EDGE_CASE_TEXTS)]
    encoded_df = encode_pieces(documents(spark, rows), codec)
    expected = [
        (doc_id, ids := processor.encode(text or ""), len(ids), True)
        for doc_id, text in rows
    ]
    assert encoded_df.orderBy("doc_id").collect() == expected
    assert decode_pieces(encoded_df, codec).orderBy("doc_id").collect() == [
        (doc_id, text or "") for doc_id, text in rows
    ]
    assert not encode_pieces(documents(spark, ["a▁b"]), codec).first().round_trip
    assert decode_pieces(encode_pieces(documents(spark, []), codec), codec).isEmpty()


def test_invalid_ids_decode_to_placeholders(spark, bpe):
    invalid_df = create_dataframe(
        spark,
        list(enumerate([None, [1, 2], [None, 10**6], [258]])),
        "doc_id bigint, ids array<int>",
    )
    decoded = decode_pieces(invalid_df, bpe[0]).orderBy("doc_id").collect()
    assert [row.text for row in decoded] == ["", "", " ⁇  ⁇ ", "\ufffd"]


def test_sample_token_ids_match_sentencepiece(spark, sample_dir, bpe):
    docs_df = read_table(spark, sample_dir, "documents")
    rows = (
        query_sentence_pieces(spark, sample_dir)
        .join(docs_df, "doc_id", "full")
        .collect()
    )
    assert all(row.round_trip and row.ids == bpe[1].encode(row.text) for row in rows)
