"""Document tokenization. Each distinct word is encoded once and then cached."""

import os
from collections.abc import Callable, Sequence
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from loadtally.llm.arrays import (
    Batches,
    to_binary_array,
    get_bytes_and_offsets,
    chunks,
    lengths_to_offsets,
)
from loadtally.llm.corpus import prepare_for_udf, cache_per_worker, sanitized_text

TOKENIZER_DIR_VARIABLE = "TOKENIZER_DIR"

# Word-by-word encoding is only enabled if it produces the same ids for this text as full-text encoding.
_PROBE_TEXT = "It's one of the best,  isn't it?\n\nIn the U.S., e.g. 12 345.\tDéjà vu, café.\r\n \u00a0 end of it ... "
# Brackets and pipes are excluded because they appear in special tokens.
_WORD_START_MASK = bytes(chr(byte) in ' \n.,;:!?"#$%&*+=@' for byte in range(256))
# The character that represents a space in byte-level vocabularies.
_SPACE_BYTE = "Ġ"
_RUN_WORDS = _CALL_TEXTS = 64
_BYTES_PER_WORD, _MOST_PARTS = 20, 256

# Maps strings to their token ids, packed into one binary value per string.
Encode = Callable[[pa.Array], pa.Array]
MarkBytes = Callable[[np.ndarray], np.ndarray]


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get(TOKENIZER_DIR_VARIABLE)
    if not directory:
        raise ValueError(
            f"set {TOKENIZER_DIR_VARIABLE} to the folder that holds {name}"
        )
    return os.path.join(directory, name)


def pack_ids(id_lists: Sequence[Sequence[int]], dtype: np.dtype) -> pa.Array:
    """Pack each list of token ids into one binary value."""
    return to_binary_array(
        np.fromiter(chain.from_iterable(id_lists), dtype),
        lengths_to_offsets(list(map(len, id_lists))),
    )


class WordCache:
    """Caches token ids for about ``limit`` words. Evicts the newest half when full, as common words are seen early."""

    def __init__(self, limit: int = 1 << 21):
        self.limit = limit
        self.words = self.ids = pa.chunked_array([], pa.binary())

    def encode(
        self, texts: pa.Array, word_starts: MarkBytes, encode_words: Encode
    ) -> pa.Array:
        """Return each text's packed ids. ``word_starts`` marks the bytes before which a split leaves ids unchanged."""
        data, offsets = get_bytes_and_offsets(texts)
        is_boundary = np.append(word_starts(data), True)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = to_binary_array(data, boundaries).dictionary_encode()
        ids, id_offsets = get_bytes_and_offsets(
            self._look_up(words.dictionary, encode_words).take(words.indices)
        )
        return to_binary_array(ids, id_offsets[np.searchsorted(boundaries, offsets)])

    def _look_up(self, words: pa.Array, encode_words: Encode) -> pa.Array:
        while (
            len(self.words) > self.limit
            or self.words.nbytes > self.limit * _BYTES_PER_WORD
        ):
            self.words, self.ids = (
                self.words[: len(self.words) // 2],
                self.ids[: len(self.words) // 2],
            )
        if self.words.num_chunks > _MOST_PARTS:
            self.words, self.ids = (
                pa.chunked_array([array.combine_chunks()])
                for array in (self.words, self.ids)
            )
        matches = pc.index_in(self.words, words)
        hit_indices = matches.drop_null().to_numpy()
        cached_ids = self.ids.filter(matches.is_valid())
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        new_ids = encode_words(words.take(miss_indices).cast(pa.string()))
        # Append the new entries as a separate chunk to avoid copying the cache.
        self.words = pa.chunked_array([*self.words.chunks, words.take(miss_indices)])
        self.ids = pa.chunked_array([*self.ids.chunks, new_ids])
        return pa.concat_arrays([*cached_ids.chunks, new_ids]).take(
            np.argsort(np.append(hit_indices, miss_indices))
        )


class DocumentEncoder:
    """Encodes texts with a ``tokenizers`` tokenizer file. The only special token added is ``end_id``, after each text."""

    def __init__(self, path: str, end_id: int):
        self.tokenizer = Tokenizer.from_str(Path(path).read_text("utf-8"))
        self.end_id = end_id
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        vocabulary = self.tokenizer.get_vocab()
        self.id_count = max(end_id, *vocabulary.values()) + 1
        self.dtype = np.dtype("<u2" if self.id_count <= 1 << 16 else "<u4")
        # Vocabularies mark word boundaries with either a suffix on the last token or a leading space on the first.
        self.suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        self.marks_word = np.zeros(self.id_count, bool)
        for token, token_id in vocabulary.items():
            self.marks_word[token_id] = (
                token.endswith(self.suffix)
                if self.suffix
                else token.startswith(_SPACE_BYTE)
            )

        self.cache = WordCache()
        added_tokens = [
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]
        probe = pa.array([" ".join([_PROBE_TEXT, *added_tokens, "end"])])
        self.word_by_word = self.cache.encode(
            probe, _word_starts, self._encode_words
        ) == self._encode_each(probe)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if self.word_by_word:
            packed = self.cache.encode(texts, _word_starts, self._encode_words)
        else:
            packed = self._encode_each(texts)
        data, offsets = get_bytes_and_offsets(packed)
        offsets //= self.dtype.itemsize
        return np.insert(
            data.view(self.dtype), offsets[1:], self.end_id
        ), offsets + np.arange(len(offsets))

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode like `_encode_each`, but concatenate plain words into runs to amortize tokenizer call overhead."""
        is_plain = pc.match_substring_regex(words, r"^ \pL+$").to_numpy(
            zero_copy_only=False
        )
        data, offsets = get_bytes_and_offsets(words.filter(is_plain))
        runs = to_binary_array(
            data, np.append(offsets[:-1:_RUN_WORDS], len(data))
        ).cast(pa.string())
        ids = get_bytes_and_offsets(self._encode_each(runs))[0].view(self.dtype)
        boundaries = np.flatnonzero(self.marks_word[ids])
        if len(boundaries) != is_plain.sum():
            return self._encode_each(words)
        plain_ids = to_binary_array(
            ids,
            (
                np.append(0, boundaries + 1)
                if self.suffix
                else np.append(boundaries, len(ids))
            ),
        )
        all_ids = pa.concat_arrays(
            [self._encode_each(words.filter(~is_plain)), plain_ids]
        )
        return all_ids.take(np.argsort(np.argsort(is_plain, kind="stable")))

    def _encode_each(self, texts: pa.Array) -> pa.Array:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encode = self.tokenizer.encode_batch_fast
        batches = (
            encode(batch, add_special_tokens=False)
            for batch in batched(texts.to_pylist(), _CALL_TEXTS)
        )
        return pack_ids(
            [encoding.ids for batch in batches for encoding in batch], self.dtype
        )


def map_token_ids(
    docs: DataFrame,
    encoder: DocumentEncoder,
    build_columns: Callable[[pa.Array, np.ndarray, np.ndarray], dict],
    schema: str,
) -> DataFrame:
    """Tokenize ``docs`` in chunks and return the columns produced by ``build_columns(doc_ids, ids, offsets)``."""
    get_encoder = cache_per_worker(docs.sparkSession, encoder)

    def encode_batches(batches: Batches) -> Batches:
        for chunk in chunks(batches):
            yield pa.record_batch(
                build_columns(chunk["doc_id"], *get_encoder().encode(chunk["text"]))
            )

    return prepare_for_udf(
        docs.select(docs["doc_id"].cast("bigint"), sanitized_text())
    ).mapInArrow(encode_batches, schema)


def _word_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask of word starts: spaces and newlines after non-whitespace, and punctuation after a Latin-1 letter."""
    is_start = np.frombuffer(data.tobytes().translate(_WORD_START_MASK), bool).copy()
    candidates = np.flatnonzero(is_start)
    prev1, prev2, prev3 = (
        data.take(candidates - lag, mode="clip") for lag in (1, 2, 3)
    )
    # In UTF-8, non-ASCII whitespace is two bytes starting with 0xC2, or three bytes starting with 0xE1 to 0xE3.
    after_non_space = (
        (prev1 > ord(" ")) & (prev2 != 0xC2) & ((prev3 < 0xE1) | (prev3 > 0xE3))
    )
    # 0x20 is the case bit. Sequences starting with 0xC3 are letters, except for the multiplication and division signs.
    lowercase = prev1 | 0x20
    after_letter = ((lowercase >= ord("a")) & (lowercase <= ord("z"))) | (
        (prev2 == 0xC3) & (lowercase != 0xB7)
    )
    is_start[candidates] = np.where(
        data[candidates] <= ord(" "), after_non_space, after_letter
    )
    return is_start
