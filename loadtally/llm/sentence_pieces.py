"""SentencePiece encoding and decoding of whole texts, for unigram and BPE model files.

The ``sentencepiece`` library reads the model and normalises the text, adding a space marker at the start of each
word. The distinct words of a chunk that are not in the worker's cache are segmented by the shared-prefix Viterbi
search. No shuffle is required.
"""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from loadtally.llm.arrays import (
    Batches,
    get_bytes_and_offsets,
    chunks,
    to_list_array,
    lengths_to_offsets,
)
from loadtally.llm.corpus import prepare_for_udf, cache_per_worker, sanitized_text
from loadtally.llm.piece_viterbi import PieceViterbi
from loadtally.llm.tokens import WordCache, pack_ids, tokenizer_path
from loadtally.sources.tables import read_table

SPACE_MARKER = "▁"

_ID_DTYPE = np.dtype(np.int32)
_DECODE_BATCH_ROWS = 1024


class PieceCodec:
    """Encodes texts to token ids and decodes them back. Use `load_codec` to create one from a model file."""

    def __init__(
        self,
        normaliser: SentencePieceProcessor,
        viterbi: PieceViterbi,
        surfaces: list[bytes],
        add_dummy_prefix: bool,
    ):
        self.normaliser = normaliser
        self.viterbi = viterbi
        self.opens_with_mark = add_dummy_prefix
        self.surfaces = pa.array(surfaces, pa.binary())
        self.cache = WordCache()
        # Also split words next to ASCII punctuation and line breaks, unless a piece spans the two bytes.
        is_delimiter = np.array(
            [byte < 0x80 and not chr(byte).isalnum() for byte in range(256)]
        )
        self.cut_between = is_delimiter[:, None] | is_delimiter
        for piece in map(str.encode, viterbi.pieces):
            self.cut_between[list(piece[:-1]), list(piece[1:])] = False

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids."""
        normalised = pa.array(
            [self.normaliser.normalize(text) for text in texts.to_pylist()], pa.string()
        )
        data, byte_offsets = get_bytes_and_offsets(
            self.cache.encode(normalised, self._word_starts, self._segment)
        )
        ids = data.view(_ID_DTYPE)
        offsets = byte_offsets // _ID_DTYPE.itemsize
        if not self.viterbi.byte_ids:
            # Collapse consecutive unknown characters into a single unknown piece.
            is_unknown = ids == self.viterbi.unknown_id
            keep_mask = np.append(~(is_unknown & np.roll(is_unknown, 1)), True)
            keep_mask[offsets] = True
            ids = ids[keep_mask[:-1]]
            offsets = lengths_to_offsets(keep_mask)[offsets]
        return to_list_array(ids, offsets)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where(
            (ids >= 0) & (ids < len(self.surfaces)), ids, self.viterbi.unknown_id
        )
        data, byte_offsets = get_bytes_and_offsets(self.surfaces.take(ids))
        bounds = byte_offsets[
            lengths_to_offsets(pc.list_value_length(id_lists).fill_null(0).to_numpy())
        ].tolist()
        texts = (
            str(data[start:stop], "utf-8", "replace")
            for start, stop in zip(bounds, bounds[1:])
        )
        dummy_prefix = SPACE_MARKER if self.opens_with_mark else ""
        return pa.array(
            [
                text.removeprefix(dummy_prefix).replace(SPACE_MARKER, " ")
                for text in texts
            ],
            pa.string(),
        )

    def _segment(self, words: pa.Array) -> pa.Array:
        word_strings = words.to_numpy(zero_copy_only=False)
        ids_by_word = dict(self.viterbi.segment(word_strings))
        return pack_ids([ids_by_word[word] for word in word_strings], _ID_DTYPE)

    def _word_starts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of word starts: the first space marker of each run, and splits allowed by `cut_between`."""
        first, second, third = SPACE_MARKER.encode()
        is_start = np.zeros(len(data), bool)
        is_start[:-2] = (
            (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
        )
        is_start[3:] &= ~is_start[:-3]
        is_start[1:] |= self.cut_between.ravel()[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        return is_start


def load_codec(path: str) -> PieceCodec:
    """Load a codec from a model file. User-defined pieces, unused pieces and pieces that span words are rejected."""
    model = ModelProto.FromString(Path(path).read_bytes())
    kind = ModelProto.SentencePiece
    if model.trainer_spec.model_type not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE):
        raise ValueError(f"{path} is neither a unigram nor a BPE model")
    pieces, byte_ids, surfaces = {}, {}, []
    for piece_id, entry in enumerate(model.pieces):
        if entry.type in (
            kind.USER_DEFINED,
            kind.UNUSED,
        ) or SPACE_MARKER in entry.piece.lstrip(SPACE_MARKER):
            raise ValueError(f"the piece {entry.piece!r} of {path} is not supported")
        surface = (
            model.trainer_spec.unk_surface.encode()
            if entry.type == kind.UNKNOWN
            else b""
        )
        if entry.type == kind.NORMAL:
            pieces[entry.piece], surface = (piece_id, entry.score), entry.piece.encode()
        elif entry.type == kind.BYTE:
            surface = bytes([int(entry.piece.strip("<>"), 16)])
            byte_ids[surface] = piece_id
        surfaces.append(surface)
    normaliser = SentencePieceProcessor(model_proto=model.SerializeToString())
    is_bpe = model.trainer_spec.model_type == TrainerSpec.BPE
    viterbi = PieceViterbi(
        pieces,
        is_bpe,
        [byte_ids[byte] for byte in sorted(byte_ids)],
        normaliser.unk_id(),
    )
    return PieceCodec(
        normaliser, viterbi, surfaces, model.normalizer_spec.add_dummy_prefix
    )


def encode_pieces(docs: DataFrame, codec: PieceCodec) -> DataFrame:
    """Encode each row's full text, and return ``doc_id``, ``ids``, ``n_tokens`` and ``round_trip``.

    ``round_trip`` indicates whether decoding the ids reproduces the text. It is false when the model's normaliser
    changes the text, e.g. when the text itself contains the space marker U+2581. A null or empty text has no ids.
    Every row is returned, including duplicates and rows with a null id. Other columns are ignored.
    """
    get_codec = cache_per_worker(docs.sparkSession, codec)

    def encode(batches: Batches) -> Batches:
        for chunk in chunks(batches):
            ids = get_codec().encode(chunk["text"])
            matches = pc.equal(get_codec().decode(ids), chunk["text"])
            counts = ids.value_lengths()
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "ids": ids,
                    "n_tokens": counts,
                    "round_trip": matches,
                }
            )

    texts = prepare_for_udf(
        docs.select(docs["doc_id"].cast("bigint"), sanitized_text())
    )
    return texts.mapInArrow(
        encode, "doc_id bigint, ids array<int>, n_tokens int, round_trip boolean"
    )


def decode_pieces(encoded: DataFrame, codec: PieceCodec) -> DataFrame:
    """Decode each row's ``ids``, and return ``doc_id`` and ``text``.

    Null lists and control ids produce no text. Null or out-of-vocabulary ids decode as the unknown piece, and
    byte pieces that are not valid UTF-8 decode as U+FFFD. Other columns are ignored.
    """
    get_codec = cache_per_worker(encoded.sparkSession, codec)

    def decode(batches: Batches) -> Batches:
        for batch in batches:
            for start in range(0, len(batch), _DECODE_BATCH_ROWS):
                rows = batch[start : start + _DECODE_BATCH_ROWS]
                yield pa.record_batch(
                    {"doc_id": rows["doc_id"], "text": get_codec().decode(rows["ids"])}
                )

    return encoded.select(encoded["doc_id"].cast("bigint"), "ids").mapInArrow(
        decode, "doc_id bigint, text string"
    )


def query_sentence_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document with the 32,000-piece model, and decode it again as a round-trip check."""
    return encode_pieces(
        read_table(spark, data_dir, "documents"),
        load_codec(tokenizer_path("piece_bpe_32k.model")),
    )
