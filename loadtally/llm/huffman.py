"""Canonical, length-limited Huffman codes for token ids."""

from functools import cached_property

import numpy as np

# Each block stores the bit offset of every STRIDE-th id. Decoding can start at any of these checkpoints.
STRIDE = 256
MAX_CODE_LENGTH = 24

_LENGTH_BITS = 5


def code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Return each id's code length in an optimal prefix code limited to ``max_bits``, or 0 for unused ids.

    Uses the package-merge algorithm (Larmore and Hirschberg, 1990).
    """
    used = np.flatnonzero(counts)
    if not 1 <= max_bits <= MAX_CODE_LENGTH or len(used) > 1 << max_bits:
        raise ValueError(
            f"max_bits must give room for {len(used)} ids and be at most {MAX_CODE_LENGTH}"
        )
    used = used[np.argsort(counts[used], kind="stable")]
    packages, leaf_masks = counts[:0], []
    for _ in range(max_bits):
        weights = np.concatenate([counts[used], packages])
        order = np.argsort(weights, kind="stable")
        leaf_masks.append(order < len(used))
        packages = weights[order[: len(order) // 2 * 2]].reshape(-1, 2).sum(axis=1)

    lengths = np.zeros(len(counts), np.uint8)
    n_selected = max(1, 2 * len(used) - 2)
    for is_leaf in reversed(leaf_masks):
        n_leaves = int(is_leaf[:n_selected].sum())
        lengths[used[:n_leaves]] += 1
        n_selected = 2 * (n_selected - n_leaves)
    return lengths


class HuffmanCode:
    """A canonical Huffman code built from code lengths. Codewords are assigned in order of length, then id."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths
        self.width = int(lengths.max(initial=1))
        used = np.flatnonzero(lengths)
        self.ids = used[np.argsort(lengths[used], kind="stable")]
        # Number of `width`-bit patterns that have each codeword as a prefix.
        self.spans = 1 << (self.width - lengths[self.ids].astype(np.int64))

    @cached_property
    def words(self) -> np.ndarray:
        """The codeword for each id, left-aligned in 64 bits."""
        codewords = np.zeros(len(self.lengths), np.uint64)
        codewords[self.ids] = (np.cumsum(self.spans) - self.spans).astype(
            np.uint64
        ) << np.uint64(64 - self.width)
        return codewords

    @cached_property
    def table(self) -> np.ndarray:
        """Lookup table from each `width`-bit pattern to its first codeword's id (high bits) and length (low bits)."""
        return np.repeat(
            (self.ids << _LENGTH_BITS | self.lengths[self.ids]).astype(np.uint32),
            self.spans,
        )

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """Encode one or more ids, returning a zero-padded, MSB-first bitstream and its checkpoints."""
        ids = ids.astype(np.intp)
        lengths = self.lengths[ids]
        bit_offsets = np.cumsum(lengths, dtype=np.uint64) - lengths
        # Merge the codewords that start in the same 32-bit cell. They extend at most into the next cell.
        shifts = bit_offsets & np.uint64(31)
        cell_starts = np.flatnonzero(np.append(True, shifts[1:] < shifts[:-1]))
        merged = np.bitwise_or.reduceat(self.words[ids] >> shifts, cell_starts)
        cells = np.append(merged >> np.uint64(32), np.uint64(0)).astype(np.uint32)
        cells[1:] |= merged.astype(np.uint32)
        return cells.astype(">u4").tobytes(), bit_offsets[::STRIDE].astype(np.int64)

    def decode(
        self, bitstream: bytes, checkpoints: np.ndarray, count: int
    ) -> np.ndarray:
        """Decode ``count`` ids starting at the first of the consecutive ``checkpoints``, vectorised across strides."""
        cells = np.frombuffer(bitstream, ">u4").astype(np.uint64)
        windows = cells << np.uint64(32)
        windows[:-1] |= cells[1:]
        bit_offsets = checkpoints.astype(np.int64)
        lookup_shift = np.uint64(64 - self.width)
        entries = np.empty((min(STRIDE, count), len(bit_offsets)), np.uint32)
        for row in entries:
            lookahead = windows.take(bit_offsets >> 5, mode="clip") << (
                bit_offsets & 31
            ).view(np.uint64)
            row[:] = self.table[(lookahead >> lookup_shift).view(np.int64)]
            bit_offsets += row & (1 << _LENGTH_BITS) - 1
        return entries.T.ravel()[:count] >> _LENGTH_BITS
