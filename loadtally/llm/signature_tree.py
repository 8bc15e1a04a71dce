"""Set similarity join within one tile, using signature trees and dual-tree traversal.

Each token that occurs in at least two sets is assigned its own bit. A node stores the bitwise OR of the bitmaps
in its subtree and their range of set sizes. This gives an upper bound on the overlap of any two sets under two
nodes, and the bound is exact at the leaves.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from loadtally.llm.arrays import flatten

FAN_OUT = 4

# Number of bitmap words compared per traversal step, which bounds memory usage.
_STEP_WORDS = 1 << 18


class Level(NamedTuple):
    """The nodes at one level of a tree. The children of node ``i`` start at index ``i * FAN_OUT``."""

    tokens: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray
    # Maximum popcount of any set's bitmap in the subtree.
    fullest: np.ndarray
    # Marks shared by all sets in the subtree. Two sets with a common mark are not compared.
    marks: np.ndarray

    def parents(self) -> "Level":
        group_starts = np.arange(0, len(self.tokens), FAN_OUT)
        reducers = (np.bitwise_or, np.minimum, np.maximum, np.maximum, np.bitwise_and)
        return Level(
            *(
                reducer.reduceat(field, group_starts)
                for reducer, field in zip(reducers, self)
            )
        )


def similar_pairs(
    sets: pa.ChunkedArray,
    marks: pa.ChunkedArray,
    left: np.ndarray,
    right: np.ndarray,
    percent: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of (``left``, ``right``) row pairs whose Jaccard similarity is at least ``percent``.

    Each set must be sorted and non-empty. If both sides are the same array (a self-join), each pair of distinct
    rows is yielded once.
    """
    if not len(left) or not len(right):
        return
    rows, tokens = flatten(sets)
    sizes = np.bincount(rows)
    bitmaps = _shared_bitmaps(rows, tokens, len(sets))
    leaves = Level(
        bitmaps,
        sizes,
        sizes,
        _popcount(bitmaps),
        _shared_bitmaps(*flatten(marks), len(sets)),
    )

    # Similar sets tend to have the same minimum token, so sorting by it keeps the node bitmaps sparse.
    min_token = tokens[np.cumsum(sizes) - sizes]
    sides = [
        side[np.lexsort((sizes[side], min_token[side]))]
        for side in ([left] if left is right else [left, right])
    ]
    trees = [[Level(*(field[side] for field in leaves))] for side in sides]
    while any(len(tree[-1].tokens) > 1 for tree in trees):
        for tree in trees:
            tree.append(tree[-1].parents())
    for left_idx, right_idx in _traverse(trees[0], trees[-1], percent):
        yield sides[0][left_idx], sides[-1][right_idx]


def _traverse(
    left: list[Level], right: list[Level], percent: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Traverse both trees together, depth first, and yield the leaf pairs that are not pruned."""
    step = max(1, _STEP_WORDS // (1 + left[0].tokens.shape[1] + left[0].marks.shape[1]))
    left_child, right_child = np.divmod(np.arange(FAN_OUT**2), FAN_OUT)
    stack = [(len(left) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while stack:
        height, left_idx, right_idx = stack.pop()
        is_candidate = may_link(
            left[height], left_idx, right[height], right_idx, percent
        )
        if left is right:
            is_candidate &= left_idx <= right_idx if height else left_idx < right_idx
        left_idx, right_idx = left_idx[is_candidate], right_idx[is_candidate]
        if not height:
            yield left_idx, right_idx
            continue
        left_idx, right_idx = (
            left_idx[:, None] * FAN_OUT + left_child,
            right_idx[:, None] * FAN_OUT + right_child,
        )
        in_bounds = (left_idx < len(left[height - 1].tokens)) & (
            right_idx < len(right[height - 1].tokens)
        )
        left_idx, right_idx = left_idx[in_bounds], right_idx[in_bounds]
        stack += [
            (height - 1, left_idx[i : i + step], right_idx[i : i + step])
            for i in range(0, len(left_idx), step)
        ]


def may_link(
    left: Level, ours: np.ndarray, right: Level, theirs: np.ndarray, percent: int
) -> np.ndarray:
    """Return a mask of the node pairs whose overlap upper bound meets the threshold for their smallest sets.

    ``ours`` and ``theirs`` are node indices into ``left`` and ``right``, respectively.
    """
    overlap = np.minimum(
        _popcount(left.tokens[ours] & right.tokens[theirs]), left.fullest[ours]
    )
    overlap = np.minimum(overlap, right.fullest[theirs])
    return (
        (100 * left.largest[ours] >= percent * right.smallest[theirs])
        & (100 * right.largest[theirs] >= percent * left.smallest[ours])
        & (
            100 * overlap
            >= percent * (left.smallest[ours] + right.smallest[theirs] - overlap)
        )
        & ~(left.marks[ours] & right.marks[theirs]).any(axis=1)
    )


def _shared_bitmaps(rows: np.ndarray, values: np.ndarray, count: int) -> np.ndarray:
    """Build one bitmap per row over the values that occur in more than one row."""
    _, value_idx, frequencies = np.unique(
        values, return_inverse=True, return_counts=True
    )
    is_shared = frequencies > 1
    rows = rows[is_shared[value_idx]]
    bits = (np.cumsum(is_shared) - 1)[value_idx[is_shared[value_idx]]]
    num_words = (int(is_shared.sum()) + 63) // 64
    bitmaps = np.zeros(count * num_words, np.uint64)
    np.bitwise_or.at(
        bitmaps,
        rows * num_words + (bits >> 6),
        np.uint64(1) << (bits & 63).astype(np.uint64),
    )
    return bitmaps.reshape(count, num_words)


def _popcount(bitmaps: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64)
