"""An exact Jaccard self-join on word shingles, using dual traversal of signature trees.

A single tree over the whole corpus would prune nothing, because the bitmaps of its upper nodes are saturated.
Spark therefore assigns the sets to many small buckets (the ``place`` column) by prefix filtering, and trees are
built per bucket. This produces no false negatives:

1. A set can have at most ``spare`` unmatched shingles and still reach the threshold. Under any global shingle
   ordering, two linked sets must therefore share one of their first ``spare + 1`` shingles.
2. The ordering starts with the *prefix shingles*, those with a low hash, by ascending document frequency. The
   rest follow in hash order. A set with more than ``spare`` prefix shingles unique to it has no links.
3. The remaining sets are bucketed by size class and by the *anchor* of each of those first shingles: the
   smallest id among the documents that have it as a prefix shingle. Near-duplicates share almost all anchors,
   so each set is replicated to only a few buckets.
4. A passage quoted by many texts causes skew. The sets in all skewed buckets are rebucketed among themselves,
   with every shingle as a prefix shingle. Only texts that consist mostly of that passage stay together.

Identical sets are deduplicated into one node. A bucket that remains skewed is split into tiles, and a pair that
shares several buckets is counted only in the first. Shingles are compared by 63-bit hashes.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    first,
    flatten,
    greatest,
    least,
    length,
    lit,
    posexplode,
    sequence,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from loadtally.llm.arrays import Batches, chunks, to_list_array, lengths_to_offsets
from loadtally.llm.corpus import prepare_for_udf, filter_by_keys, sanitized_text
from loadtally.llm.links import (
    LINK_COUNTS_SCHEMA,
    TILE,
    LinkAccumulator,
    replicate_to_tiles,
    tile_block_indices,
    with_components,
)
from loadtally.llm.shingles import HASH_RANGE, shingle_sets
from loadtally.llm.signature_tree import similar_pairs
from loadtally.operators.skew import lookup_join
from loadtally.sources.tables import read_table
from loadtally.sources.workspace import checkpoint, checkpoint_and_measure

# Prefix shingles per allowed unmatched shingle. Higher values shuffle more data but prune more unlinked sets.
_PREFIX_LENGTH_FACTOR = 1.5
_BLOCK_SETS = 1024

_SET_SCHEMA = "doc_id bigint, fingerprint binary, n_shingles bigint, spare int, n_signposts int, shingles array<bigint>"


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size (``words``) and the minimum Jaccard similarity (``percent``) for two texts to be linked."""

    words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs at least one word, and percent must lie between 1 and 100"
            )


def jaccard_join(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_shingles: int = 1 << 19,
) -> DataFrame:
    """Group near-duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` per document.

    ``component_id`` is the smallest id in the connected component, and ``n_links`` counts directly linked rows.
    Each task holds two blocks, each containing about ``block_shingles`` shingles or a single longer text.

    Texts are not truncated. A null or blank text has no shingles and no links. Rows with a null id are dropped.
    Duplicate rows are all returned and count as copies. Other columns are ignored.
    """
    texts = prepare_for_udf(
        docs.filter(col("doc_id").isNotNull()).select(
            col("doc_id").cast("bigint"), sanitized_text()
        )
    )
    prefixes = checkpoint(
        texts.mapInArrow(partial(_build_set_batches, similarity, False), _SET_SCHEMA)
    )
    shingle_counts = _count_prefix_shingles(
        prefixes.withColumnRenamed("doc_id", "node")
    )
    unshared_counts = shingle_counts.filter("shingle IS NULL").select(
        col("anchor").alias("doc_id"), col("holders").alias("own")
    )
    candidates = prefixes.join(unshared_counts, "doc_id", "left").filter(
        "n_shingles > 0 AND coalesce(own, 0) <= spare"
    )

    candidate_texts = filter_by_keys(texts, candidates.select("doc_id"))
    candidate_sets = candidate_texts.mapInArrow(
        partial(_build_set_batches, similarity, True), _SET_SCHEMA
    )
    set_aggs = [
        first(name).alias(name)
        for name in ("n_shingles", "spare", "n_signposts", "shingles")
    ]
    node_aggs = [F.min("doc_id").alias("node"), count("*").alias("copies")]
    sets = checkpoint(candidate_sets.groupBy("fingerprint").agg(*node_aggs, *set_aggs))

    assignments = _split_skewed_buckets(
        checkpoint(_assign_buckets(sets, shingle_counts, similarity)),
        sets,
        similarity,
        block_shingles,
    )
    tiles = _tiles(assignments, block_shingles).join(
        sets.select("node", "copies", "shingles"), "node"
    )
    link_counts = tiles.groupBy("place", *TILE).applyInArrow(
        lambda tile: _link_tile(tile, similarity), LINK_COUNTS_SCHEMA
    )
    components = with_components(
        prefixes.select("doc_id", "n_shingles", "fingerprint"),
        sets,
        link_counts,
        "doc_id",
    )
    return components.select("doc_id", "n_shingles", "component_id", "n_links")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row, the one with the smallest id, from each component found by `jaccard_join`.

    All columns are preserved. Rows with a null id belong to no component and are kept.
    """
    linked = jaccard_join(docs, similarity).filter("n_links > 0")
    members = checkpoint(
        linked.groupBy("doc_id").agg(
            F.min("component_id").alias("first"), count("*").alias("rows")
        )
    )
    unique_docs = filter_by_keys(
        docs,
        members.filter("doc_id != first OR rows > 1").select("doc_id"),
        "left_anti",
    )
    repeated_ids = members.filter("doc_id = first AND rows > 1").select("doc_id")
    deduplicated = (
        unique_docs
        if repeated_ids.isEmpty()
        else unique_docs.union(
            filter_by_keys(docs, repeated_ids).dropDuplicates(["doc_id"])
        )
    )
    return deduplicated.to(docs.schema)


def _build_set_batches(
    similarity: SimilarityConfig, whole: bool, batches: Batches
) -> Batches:
    """Yield `_SET_SCHEMA` batches. ``shingles`` holds the full set if ``whole``, otherwise only its prefix."""
    hash_cutoff = (
        int(
            min(1, _PREFIX_LENGTH_FACTOR * (100 - similarity.percent) / 100)
            * HASH_RANGE
        )
        - 1
    )
    for chunk in chunks(batches):
        sets = shingle_sets(chunk["text"], similarity.words)
        sizes = np.array([len(shingles) for shingles in sets])
        max_unmatched = sizes * (100 - similarity.percent) // 100
        # If a set has too few hashes below the cutoff, extend its prefix with the next smallest ones.
        prefix_lengths = np.clip(
            [shingles.searchsorted(hash_cutoff) for shingles in sets],
            max_unmatched + 1,
            sizes,
        )
        output_lengths = sizes if whole else prefix_lengths
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "fingerprint": pa.array(
                    [xxhash.xxh3_128_digest(shingles) for shingles in sets], pa.binary()
                ),
                "n_shingles": sizes,
                "spare": max_unmatched.astype(np.int32),
                "n_signposts": prefix_lengths.astype(np.int32),
                "shingles": to_list_array(
                    np.concatenate(
                        [shingles[:n] for shingles, n in zip(sets, output_lengths)]
                    ),
                    lengths_to_offsets(output_lengths),
                ),
            }
        )


def _count_prefix_shingles(prefixes: DataFrame) -> DataFrame:
    """Return the ``anchor`` and document frequency (``holders``) of each shared prefix ``shingle``.

    In rows with a null ``shingle``, ``holders`` is the number of prefix shingles unique to the anchor.
    """
    postings = prefixes.select("node", explode("shingles").alias("shingle"))
    counts = postings.groupBy("shingle").agg(
        F.min("node").alias("anchor"), count("*").alias("holders")
    )
    shared_shingle = when(col("holders") > 1, col("shingle")).alias("shingle")
    return checkpoint(
        counts.groupBy(shared_shingle, "anchor").agg(F.sum("holders").alias("holders"))
    )


def _assign_buckets(
    sets: DataFrame, shingle_counts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return one row per set and assigned bucket (``place``)."""
    shared_shingles = shingle_counts.filter("shingle IS NOT NULL")
    metadata_columns = ["node", "n_shingles", "spare", "n_signposts"]
    postings = sets.select(
        "node", explode(F.slice("shingles", 1, col("n_signposts"))).alias("shingle")
    )
    anchors_by_frequency = sort_array(
        collect_list(struct("holders", "shingle", "anchor"))
    )["anchor"]
    node_anchors = (
        lookup_join(postings, shared_shingles, ["shingle"], "inner")
        .groupBy("node")
        .agg(anchors_by_frequency.alias("anchors"))
    )

    n_unshared = col("n_signposts") - F.size("anchors")
    anchors = array_distinct(
        F.slice("anchors", 1, greatest(col("spare") + 1 - n_unshared, lit(0)))
    )
    # Two linked sets are both assigned to the larger one's size class. Each class spans a factor of four.
    max_match_size = expr(f"n_shingles * 100 DIV {similarity.percent}")
    size_classes = sequence(
        *(
            shiftright(length(F.bin(size)), 1)
            for size in (col("n_shingles"), max_match_size)
        )
    )
    buckets = flatten(
        transform(
            anchors,
            lambda anchor: transform(size_classes, lambda size: xxhash64(anchor, size)),
        )
    )
    sets_with_anchors = node_anchors.join(sets.select(*metadata_columns), "node")
    return sets_with_anchors.select(
        "node", "n_shingles", explode(buckets).alias("place")
    )


def _split_skewed_buckets(
    visits: DataFrame,
    sets: DataFrame,
    similarity: SimilarityConfig,
    block_shingles: int,
) -> DataFrame:
    """Reassign the sets in buckets larger than one block, using the frequencies of all their shingles."""
    skewed_buckets, n_skewed = checkpoint_and_measure(
        _count_bucket_blocks(visits, block_shingles)
        .filter("blocks > 1")
        .select("place")
    )
    if not n_skewed:
        return visits
    unskewed_rows, skewed_rows = (
        lookup_join(visits, skewed_buckets, ["place"], how)
        for how in ("left_anti", "left_semi")
    )
    skewed_sets = filter_by_keys(
        sets, skewed_rows.select("node").distinct()
    ).withColumn("n_signposts", F.size("shingles"))
    return unskewed_rows.union(
        _assign_buckets(skewed_sets, _count_prefix_shingles(skewed_sets), similarity)
    )


def _count_bucket_blocks(visits: DataFrame, block_shingles: int) -> DataFrame:
    """Return the number of ``blocks`` needed for each bucket that has more than one row."""
    # Sum integers so that the result is deterministic when a task is recomputed.
    fractional_blocks = (
        F.sum(greatest("n_shingles", lit(block_shingles // _BLOCK_SETS)))
        / block_shingles
    )
    bucket_sizes = visits.groupBy("place").agg(
        count("*").alias("visitors"), ceil(fractional_blocks).alias("blocks")
    )
    return bucket_sizes.filter("visitors > 1").select(
        "place", least("blocks", "visitors").alias("blocks")
    )


def _tiles(visits: DataFrame, block_shingles: int) -> DataFrame:
    """Replicate each bucket assignment to its tiles, listing the set's preceding buckets in ``earlier``."""
    sorted_buckets = sort_array(collect_set("place")).alias("places")
    node_buckets = checkpoint(visits.groupBy("node", "n_shingles").agg(sorted_buckets))
    visits = node_buckets.select("*", posexplode("places").alias("turn", "place"))
    visits = visits.select(
        "node",
        "n_shingles",
        "place",
        F.slice("places", 1, col("turn")).alias("earlier"),
    )
    with_block_counts = lookup_join(
        visits, _count_bucket_blocks(visits, block_shingles), ["place"], "inner"
    )
    return replicate_to_tiles(with_block_counts, col("blocks")).select(
        "node", "place", "earlier", "block", *TILE
    )


def _link_tile(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    accumulator = LinkAccumulator(tile)
    for left, right in similar_pairs(
        tile["shingles"], tile["earlier"], *tile_block_indices(tile), similarity.percent
    ):
        accumulator.add(left, right)
    return accumulator.table()


def query_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents whose 4-word shingles have a Jaccard similarity of 0.85 or more."""
    return jaccard_join(
        read_table(spark, data_dir, "documents"), SimilarityConfig(words=4, percent=85)
    )


JACCARD_GROUPS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, unnest(range(len(words))) AS place FROM worded
), shingles AS (
    SELECT DISTINCT doc_id, shingle
    FROM (SELECT *, concat_ws(' ', word, lead(word, 1) OVER w, lead(word, 2) OVER w, lead(word, 3) OVER w) AS shingle
          FROM placed WINDOW w AS (PARTITION BY doc_id ORDER BY place))
    WHERE place = 0 OR place + 4 <= n
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS (
    SELECT src, dst
    FROM (SELECT a.doc_id AS src, b.doc_id AS dst, count(*) AS common
          FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id GROUP BY ALL)
    JOIN sizes x ON x.doc_id = src JOIN sizes y ON y.doc_id = dst
    WHERE 100 * common >= 85 * (x.n_shingles + y.n_shingles - common)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, dst FROM reached JOIN links ON src = other
)
SELECT doc_id, n_shingles, (SELECT min(other) FROM reached WHERE reached.doc_id = sizes.doc_id) AS component_id,
       (SELECT count(*) FROM links WHERE src = doc_id) AS n_links
FROM sizes
"""
