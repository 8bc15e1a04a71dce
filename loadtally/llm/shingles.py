"""Compute the set of word shingles of a text, as sorted 63-bit hashes."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from loadtally.llm.arrays import distinct

HASH_RANGE = 1 << 63

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the distinct hashes of each text's ``width``-word shingles.

    A text shorter than ``width`` words has one shingle, or none if it has no words. Words are split on ASCII
    whitespace, and only A to Z are lower-cased.
    """
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    non_empty = pc.not_equal(tokens.flatten(), "")
    words = tokens.flatten().filter(non_empty).cast(pa.binary()).dictionary_encode()
    text_idx = pc.list_parent_indices(tokens).filter(non_empty).to_numpy()
    bounds = np.searchsorted(text_idx, np.arange(len(texts) + 1)).tolist()
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.dictionary.to_numpy(zero_copy_only=False)),
        np.uint64,
    )
    hashes = hashes[words.indices.to_numpy()]
    shingles = _shingle_hashes(hashes, width)
    return [
        (
            distinct(shingles[start : stop - width + 1])
            if stop - start >= width
            else _shingle_hashes(hashes[start:stop], max(1, stop - start))
        )
        for start, stop in zip(bounds, bounds[1:])
    ]


def _shingle_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every full sliding window of ``width`` words."""
    state = np.zeros(max(0, len(word_hashes) - width + 1), np.uint64)
    for offset in range(width):
        state += word_hashes[offset : offset + len(state)]
        state ^= state >> np.uint64(32)
        state *= _ODD_MULTIPLIER
    return (state >> np.uint64(1)).view(np.int64)
