"""Compute link counts and connected components from per-tile links, without materialising the edge list.

A set of rows too large for one task is hash-partitioned into blocks. A *tile* is a pair of blocks, or a block
paired with itself, so each pair of rows is compared in exactly one tile. A tile emits one row per linked node.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from loadtally.operators.graphs import connected_components
from loadtally.operators.skew import lookup_join
from loadtally.sources.workspace import checkpoint

TILE = ["low_block", "high_block"]
LINK_COUNTS_SCHEMA = "node bigint, root bigint, links bigint"


def replicate_to_tiles(df: DataFrame, n_blocks: Column) -> DataFrame:
    """Hash each ``node`` to a ``block`` in ``[0, n_blocks)`` and replicate its row to every `TILE` of that block."""
    block = pmod(xxhash64("node"), n_blocks)
    replicated = df.select(
        "*",
        block.alias("block"),
        explode(sequence(lit(0), n_blocks - 1)).alias("other"),
    )
    return replicated.withColumns(
        dict(zip(TILE, [least("block", "other"), greatest("block", "other")]))
    ).drop("other")


def tile_block_indices(tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of a tile's two blocks, one of which may be empty.

    For a block paired with itself, the same array object is returned twice.
    """
    low, high = (tile[name][0].as_py() for name in TILE)
    blocks = tile["block"].to_numpy()
    left = np.flatnonzero(blocks == low)
    return left, left if low == high else np.flatnonzero(blocks == high)


class LinkAccumulator:
    """Accumulates link counts and a union-find forest for a tile with ``node`` and ``copies`` columns."""

    def __init__(self, tile: pa.Table):
        self.nodes = tile["node"].to_numpy()
        self.copies = tile["copies"].to_numpy()
        self.links = np.zeros(len(tile), np.int64)
        self.roots = np.arange(len(tile))

    def add(self, left: np.ndarray, right: np.ndarray) -> None:
        """Record links between the given pairs of row indices. Each link must be added exactly once."""
        np.add.at(self.links, left, self.copies[right])
        np.add.at(self.links, right, self.copies[left])
        while (unmerged := self.roots[left] != self.roots[right]).any():
            left = self.roots[left[unmerged]]
            right = self.roots[right[unmerged]]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while ((grandparents := self.roots[self.roots]) != self.roots).any():
                self.roots = grandparents

    def table(self) -> pa.Table:
        """Return the linked nodes as a table matching `LINK_COUNTS_SCHEMA`."""
        is_linked = self.links > 0
        roots = self.nodes[self.roots[is_linked]]
        return pa.table(
            {
                "node": self.nodes[is_linked],
                "root": roots,
                "links": self.links[is_linked],
            }
        )


def with_components(
    df: DataFrame, nodes: DataFrame, link_counts: DataFrame, id_column: str
) -> DataFrame:
    """Add ``n_links`` and ``component_id`` (the smallest id in the connected component), joining on ``fingerprint``.

    Each row of ``nodes`` (``fingerprint``, ``node``, ``copies``) represents all rows with that fingerprint. Those
    rows are all linked to each other, and ``node`` is their smallest id. A row with no matching node has no links.
    """
    link_counts = checkpoint(link_counts)
    components = checkpoint(
        connected_components(link_counts.selectExpr("node AS src", "root AS dst"))
    )
    min_ids = components.groupBy("component").agg(F.min("node").alias("smallest"))
    link_totals = link_counts.groupBy("node").agg(F.sum("links").alias("links"))
    linked_nodes = link_totals.join(
        lookup_join(components, min_ids, ["component"]), "node"
    )
    component_lookup = nodes.join(linked_nodes, "node", "left").select(
        "fingerprint",
        (col("copies") - 1 + coalesce("links", lit(0))).alias("n_links"),
        coalesce("smallest", "node").alias("component_id"),
    )
    return lookup_join(
        df, component_lookup.filter("n_links > 0"), ["fingerprint"]
    ).withColumns(
        {
            "n_links": coalesce("n_links", lit(0)),
            "component_id": coalesce("component_id", id_column),
        }
    )
