"""Shared helpers for embedding operators: vector validation, deduplication and cosine similarity."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    exists,
    forall,
    size,
    when,
    xxhash64,
)

from loadtally.sources.workspace import checkpoint_and_measure


def with_fingerprint(embeddings: DataFrame, *extra_columns: Column) -> DataFrame:
    """Drop rows with a null ``vec_id`` and add a 128-bit ``fingerprint`` of each ``embedding``.

    The fingerprint is null for invalid vectors: null, empty, all-zero, or with a null or non-finite component.
    """
    vector = col("embedding")
    is_valid = forall(vector, lambda x: F.abs(x) < float("inf")) & exists(
        vector, lambda x: x != 0
    )
    fingerprint = when(
        is_valid, array(xxhash64(vector), xxhash64(size(vector), vector))
    )
    df = embeddings.filter(col("vec_id").isNotNull())
    return df.select(
        col("vec_id").cast("bigint"),
        vector,
        fingerprint.alias("fingerprint"),
        *extra_columns
    )


def deduplicate_vectors(df: DataFrame, *extra_aggs: Column) -> tuple[DataFrame, int]:
    """Return a checkpoint of distinct valid vectors, with a ``node`` id and ``copies`` count, and its row count."""
    vectors = df.filter(col("fingerprint").isNotNull()).groupBy(
        "fingerprint", "embedding"
    )
    vectors = vectors.agg(
        F.min("vec_id").alias("node"), count("*").alias("copies"), *extra_aggs
    )
    return checkpoint_and_measure(vectors.withColumn("dims", size("embedding")))


def group_by_dimension(
    batch: pa.RecordBatch | pa.Table,
) -> dict[int, pa.RecordBatch | pa.Table]:
    """Group rows by vector dimension. Only vectors of the same dimension can be compared."""
    return {
        dims: batch.filter(pc.equal(batch["dims"], dims))
        for dims in pc.unique(batch["dims"]).to_pylist()
    }


def to_scaled_matrix(batch: pa.RecordBatch | pa.Table) -> np.ndarray:
    """Convert embeddings to a float64 matrix. Rows are scaled by powers of two, which is exact and avoids overflow."""
    matrix = (
        pc.list_flatten(batch["embedding"])
        .to_numpy()
        .astype(np.float64)
        .reshape(len(batch), -1)
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm."""
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def compute_cosine_similarities(
    left: np.ndarray,
    left_indices: np.ndarray,
    right: np.ndarray,
    right_indices: np.ndarray,
) -> np.ndarray:
    """Compute cosine similarity per indexed row pair. Unlike a matrix product, this is independent of row position."""
    chunk_size = max(1, (1 << 16) // left.shape[1])
    result = np.empty(len(left_indices))
    for start in range(0, len(left_indices), chunk_size):
        a = left[left_indices[start : start + chunk_size]]
        b = right[right_indices[start : start + chunk_size]]
        result[start : start + chunk_size] = np.vecdot(a, b) / np.sqrt(
            np.vecdot(a, a) * np.vecdot(b, b)
        )
    return result
