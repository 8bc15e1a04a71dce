"""Exact near-duplicate detection on embeddings, using tiled int8 matrix products with rigorous error bounds.

A unit vector ``u`` is quantised to ``scale * code``, where ``code`` is int8 and ``error`` is the residual norm.
By the Cauchy-Schwarz inequality, the cosine similarity of two vectors differs from their quantised dot product
by at most ``error + error' + error * error'``. Candidate pairs are generated from the quantised vectors alone.
Full embeddings are then joined in for the candidates only, and those pairs are verified in double precision.

Candidate generation compares all pairs of distinct vectors, so its cost is quadratic. The work is distributed
evenly over fixed-size tiles, regardless of data skew.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from loadtally.llm.arrays import Batches, to_binary_array, get_bytes_and_offsets
from loadtally.llm.links import (
    LINK_COUNTS_SCHEMA,
    TILE,
    LinkAccumulator,
    replicate_to_tiles,
    tile_block_indices,
    with_components,
)
from loadtally.llm.vectors import (
    group_by_dimension,
    compute_cosine_similarities,
    deduplicate_vectors,
    with_fingerprint,
    to_scaled_matrix,
    normalize_rows,
)
from loadtally.sources.tables import read_table

_MAX_CODE = 127
# Allows for rounding in the floating-point operations around the exact integer dot product.
_ROUNDING_TOLERANCE = 1e-6
_CHUNK_ROWS = 128
_CODE_COLUMNS = ["node", "dims", "code", "scale", "error"]


def find_embedding_duplicates(
    embeddings: DataFrame, threshold: float = 0.9, block_rows: int = 8192
) -> DataFrame:
    """Group near-duplicate vectors, returning ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each.

    Two rows are linked if their cosine similarity is at least ``threshold``. ``component_id`` is the smallest id
    in the connected component, and that row is marked ``kept``. Each task holds two blocks of about
    ``block_rows`` vectors.

    Vectors that are null, empty or zero, or contain a null or non-finite element, have no links. Vectors of
    different dimensions are never linked. Rows with a null id are dropped. Duplicate rows are all returned and
    count as copies. Other columns are ignored.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("a cosine lies between -1 and 1")
    fingerprinted = with_fingerprint(embeddings)
    unique_vectors, n_vectors = deduplicate_vectors(fingerprinted)
    codes = unique_vectors.select("node", "dims", "embedding").mapInArrow(
        _quantise_batches,
        "node bigint, dims int, code binary, scale double, error double",
    )
    tiles = replicate_to_tiles(codes, lit(n_vectors // block_rows + 1))
    candidates = tiles.groupBy("dims", *TILE).applyInArrow(
        lambda tile: _find_candidate_rows(tile, threshold), tiles.schema
    )
    candidate_vectors = candidates.join(
        unique_vectors.select("node", "copies", "embedding"), "node"
    )
    link_counts = candidate_vectors.groupBy("dims", *TILE).applyInArrow(
        lambda tile: _verify_candidates(tile, threshold), LINK_COUNTS_SCHEMA
    )
    components = with_components(
        fingerprinted.drop("embedding"), unique_vectors, link_counts, "vec_id"
    )
    return components.select(
        "vec_id",
        "n_links",
        "component_id",
        (col("vec_id") == col("component_id")).alias("kept"),
    )


def quantise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Normalise and quantise each row, returning the int8 codes, scales and residual norms."""
    unit_vectors = normalize_rows(matrix)
    scales = np.abs(unit_vectors).max(axis=1) / _MAX_CODE
    codes = np.rint(unit_vectors / scales[:, None]).astype(np.int8)
    return codes, scales, np.linalg.norm(unit_vectors - codes * scales[:, None], axis=1)


def _quantise_batches(batches: Batches) -> Batches:
    for batch in batches:
        for dims, rows in group_by_dimension(batch).items():
            codes, scales, errors = quantise(to_scaled_matrix(rows))
            packed = to_binary_array(codes.ravel(), np.arange(len(rows) + 1) * dims)
            yield pa.record_batch(
                [rows["node"], rows["dims"], packed, scales, errors], _CODE_COLUMNS
            )


def _candidate_pairs(
    tile: pa.Table, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of row index pairs whose upper bound on cosine similarity reaches the threshold."""
    codes = (
        get_bytes_and_offsets(tile["code"].combine_chunks())[0]
        .view(np.int8)
        .reshape(len(tile), -1)
    )
    # BLAS has no int8 matrix product, but float32 represents these sums exactly while they stay below 2**24.
    exact_dtype = np.float32 if codes.shape[1] * _MAX_CODE**2 < 1 << 24 else np.float64
    scales = tile["scale"].to_numpy()
    errors = tile["error"].to_numpy()
    left, right = tile_block_indices(tile)
    right_codes = codes[right].astype(exact_dtype)
    right_scales = scales[right].astype(exact_dtype)

    def may_reach_threshold(
        products: np.ndarray, rows: np.ndarray, other_errors: np.ndarray
    ) -> np.ndarray:
        error_bound = (
            errors[rows]
            + other_errors
            + errors[rows] * other_errors
            + _ROUNDING_TOLERANCE
        )
        return products * scales[rows] + error_bound >= threshold

    for start in range(0, len(left), _CHUNK_ROWS):
        chunk = left[start : start + _CHUNK_ROWS]
        right_start = start if left is right else 0
        products = codes[chunk].astype(exact_dtype) @ right_codes[right_start:].T
        products *= right_scales[right_start:]
        row_mask = may_reach_threshold(
            products.max(axis=1, initial=-np.inf), chunk, errors.max()
        )
        left_idx, right_idx = np.nonzero(
            may_reach_threshold(
                products[row_mask], chunk[row_mask, None], errors[right[right_start:]]
            )
        )
        left_idx = chunk[row_mask][left_idx]
        right_idx = right[right_start:][right_idx]
        yield (
            (left_idx[left_idx < right_idx], right_idx[left_idx < right_idx])
            if left is right
            else (left_idx, right_idx)
        )


def _find_candidate_rows(tile: pa.Table, threshold: float) -> pa.Table:
    """Return the rows in any candidate pair. Pairs can far outnumber rows, so they are recomputed later."""
    is_candidate = np.zeros(len(tile), bool)
    for left_idx, right_idx in _candidate_pairs(tile, threshold):
        is_candidate[left_idx] = is_candidate[right_idx] = True
    return tile.filter(is_candidate)


def _verify_candidates(tile: pa.Table, threshold: float) -> pa.Table:
    accumulator = LinkAccumulator(tile)
    matrix = to_scaled_matrix(tile)
    for left_idx, right_idx in _candidate_pairs(tile, threshold):
        is_linked = (
            compute_cosine_similarities(matrix, left_idx, matrix, right_idx)
            >= threshold
        )
        accumulator.add(left_idx[is_linked], right_idx[is_linked])
    return accumulator.table()


def query_embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings with a cosine similarity of at least 0.9."""
    return find_embedding_duplicates(
        read_table(spark, data_dir, "embeddings"), threshold=0.9
    )
