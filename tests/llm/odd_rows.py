"""Small test corpora and reference implementations. All texts and vectors are synthetic."""

import random

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from loadtally.sources.readers import create_dataframe

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "One  Two\tthree",
    "12 345 !!!",
    "It's a café, naïve\u00a0 but \u3000 fine.\n\n\n  Ünïcödé 😀😀 中文，文本。 e\u0301 İ ΣΑΣ \x00 \x1c x",
    "a  <|endoftext|> b<|endoftext|>. c's   \n d",
    "x" * 300_000,
    " ".join(f"word{i % 9973}" for i in range(120_000)),
]

EDGE_CASE_VECTORS = [
    None,
    [],
    [0.0] * 4,
    *([1.0, invalid, 0.0, 0.0] for invalid in (None, float("nan"), float("-inf"))),
]

# Intermediate and output column names used by the operators, for testing name collisions.
CONFLICTING_COLUMNS = """score predicted lang_pred guess ballot target node copies fingerprint shingles n_shingles component_id
    n_links kept dims rank key shard ids start length piece offset host path rule verdict trust row digest edits
    kind count""".split()


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("clash") for name in CONFLICTING_COLUMNS})


def documents(spark: SparkSession, rows: list) -> DataFrame:
    """Build documents from texts (numbered from 0) or (id, text) pairs.

    Adds `CONFLICTING_COLUMNS`, which must not affect results.
    """
    pairs = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    return with_conflicting_columns(
        create_dataframe(spark, pairs, "doc_id bigint, text string")
    )


def embeddings(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build embeddings from (id, vector) pairs.

    Adds `CONFLICTING_COLUMNS`, which must not affect results.
    """
    return with_conflicting_columns(
        create_dataframe(spark, rows, "vec_id bigint, embedding array<double>")
    )


def generate_text(rng: random.Random, syllables: str, num_words: int) -> str:
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 3)))
        for _ in range(num_words)
    )


def cosine_similarity(a: list | None, b: list | None) -> float | None:
    """Return the cosine similarity, or None unless both vectors are finite, non-zero and of equal dimension."""
    a, b = (np.array(vector or [], float) for vector in (a, b))
    if len(a) != len(b) or not all(
        np.isfinite(vector).all() and vector.any() for vector in (a, b)
    ):
        return None
    a, b = a / np.abs(a).max(), b / np.abs(b).max()
    return float(a @ b / np.sqrt((a @ a) * (b @ b)))


def compute_expected_components(
    ids: list[int], is_linked
) -> list[tuple[int, int, int]]:
    """Compute connected components by brute force and return (id, degree, minimum id in component) per row.

    ``is_linked`` takes two row indices and returns whether they share an edge.
    """
    adjacency = [
        [j for j in range(len(ids)) if j != i and is_linked(i, j)]
        for i in range(len(ids))
    ]
    labels = list(ids)
    while (
        new_labels := [
            min(labels[j] for j in [i, *neighbours])
            for i, neighbours in enumerate(adjacency)
        ]
    ) != labels:
        labels = new_labels
    return sorted(zip(ids, map(len, adjacency), labels))
