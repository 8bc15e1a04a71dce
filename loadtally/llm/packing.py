"""Pack tokenised documents into training sequences using sum-of-squares bin packing.

Let ``N(g)`` be the number of open sequences with ``g`` tokens of free space. Each piece is placed to minimise the
sum of all ``N(g)**2`` (Csirik et al., 2006). This keeps gaps of many sizes available, so later pieces tend to fit
exactly. Gaps that remain at the end would be wasted, so a second pass repacks the pieces of the unfilled
sequences by the same rule, opening a new sequence only when a piece fits in no existing one.

Only lengths are shuffled to compute the placements; the token ids stay in the pieces table.
"""

import zlib
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count_if,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from loadtally.llm.arrays import to_binary_array, lengths_to_offsets
from loadtally.llm.tokens import DocumentEncoder, map_token_ids, tokenizer_path
from loadtally.sources.tables import read_table
from loadtally.sources.workspace import checkpoint_and_measure

_PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, ids binary"
_PLACEMENT_SCHEMA = "key bigint, sequence_id bigint, offset bigint"


def pack_documents(
    docs: DataFrame,
    encoder: DocumentEncoder,
    capacity: int = 1024,
    shard_pieces: int = 1 << 15,
) -> DataFrame:
    """Return one row per document piece, with its placement in a sequence of at most ``capacity`` tokens.

    Only documents longer than ``capacity`` are split: the first piece holds the remainder and the rest are full.
    The columns are ``doc_id``, ``piece``, ``start`` in the document, ``length``, ``ids_crc32`` over little-endian
    uint32, ``sequence_id``, ``offset`` in the sequence, and ``ids`` as bytes of ``encoder.dtype``.

    Each full piece forms its own sequence. The others are hash-partitioned into shards of about ``shard_pieces``,
    so that each shard reflects the corpus's length distribution, and the shards are packed in parallel.

    A null or empty text is encoded as just the end id. Every row is packed, including duplicates and rows with a
    null id. Other columns are ignored.
    """
    if min(capacity, shard_pieces) < 1:
        raise ValueError("capacity and shard_pieces must be positive")
    split = map_token_ids(
        docs, encoder, partial(_split_into_pieces, capacity), _PIECE_SCHEMA
    )
    short = col("length") < capacity
    pieces, count = checkpoint_and_measure(
        split.withColumn("key", monotonically_increasing_id()), count_if(short)
    )

    shard = pmod(xxhash64("key"), lit(count // shard_pieces + 1))
    shards = (
        pieces.filter(short)
        .select("key", "length", shard.alias("shard"))
        .groupBy("shard")
    )
    placements = shards.applyInArrow(
        lambda rows: _pack_shard(rows, capacity), _PLACEMENT_SCHEMA
    )
    full_pieces = pieces.filter(~short).withColumns(
        {"sequence_id": col("key"), "offset": lit(0).cast("bigint")}
    )
    packed = pieces.filter(short).join(placements, "key").unionByName(full_pieces)
    return packed.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


def sequences(pieces: DataFrame) -> DataFrame:
    """Concatenate packed pieces into one row per ``sequence_id``, with ``ids``, ``doc_ids`` and ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            aggregate(
                "pieces.ids", lit(b""), lambda ids, piece_ids: concat(ids, piece_ids)
            ).alias("ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def pack_sum_of_squares(
    lengths: list[int], capacity: int, keep_stock: bool = True
) -> tuple[list[int], list[int]]:
    """Pack items in input order, and return each item's bin id and its offset in that bin.

    A bin's id is the index of its first item. Ties go to the tightest fit. If ``keep_stock`` is false, a new bin
    is opened only when the item fits in no existing one.
    """
    bins_by_gap = [[] for _ in range(capacity + 1)]
    # Change in the sum of squares when a gap size gains or loses a bin. Full and unopened bins are not counted.
    add_cost = np.ones(capacity + 1)
    remove_cost = np.full(capacity + 1, np.inf)
    add_cost[0], remove_cost[capacity] = 0, 0 if keep_stock else 2 * len(lengths)
    bin_ids, offsets = [], []
    for item, length in enumerate(lengths):
        gap = length + int(
            (remove_cost[length:] + add_cost[: capacity + 1 - length]).argmin()
        )
        bin_id = bins_by_gap[gap].pop() if gap < capacity else item
        bins_by_gap[gap - length].append(bin_id)
        for changed_gap in (gap, gap - length):
            if 0 < changed_gap < capacity:
                count = len(bins_by_gap[changed_gap])
                add_cost[changed_gap], remove_cost[changed_gap] = 2 * count + 1, (
                    1 - 2 * count if count else np.inf
                )
        bin_ids.append(bin_id)
        offsets.append(capacity - gap)
    return bin_ids, offsets


def _pack_shard(rows: pa.Table, capacity: int) -> pa.Table:
    # Sort longest first, so the short pieces at the end fill the remaining gaps.
    rows = rows.sort_by([("length", "descending"), ("key", "ascending")])
    lengths = rows["length"].to_numpy()
    bin_ids, offsets = map(np.array, pack_sum_of_squares(lengths.tolist(), capacity))
    repack_idx = np.flatnonzero(np.bincount(bin_ids, lengths)[bin_ids] < capacity)
    new_bin_ids, offsets[repack_idx] = pack_sum_of_squares(
        lengths[repack_idx].tolist(), capacity, keep_stock=False
    )
    bin_ids[repack_idx] = repack_idx[new_bin_ids]
    return pa.table(
        {
            "key": rows["key"],
            "sequence_id": rows["key"].take(bin_ids),
            "offset": offsets,
        }
    )


def _split_into_pieces(
    capacity: int, doc_ids: pa.Array, ids: np.ndarray, offsets: np.ndarray
) -> dict:
    doc_lengths = np.diff(offsets)
    piece_counts = (doc_lengths + capacity - 1) // capacity
    doc_idx = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    piece_idx = np.arange(len(doc_idx)) - lengths_to_offsets(piece_counts)[doc_idx]
    ends = doc_lengths[doc_idx] - (piece_counts[doc_idx] - 1 - piece_idx) * capacity
    starts = np.maximum(ends - capacity, 0)
    bounds = lengths_to_offsets(ends - starts)
    ids_uint32 = ids.astype("<u4")
    return {
        "doc_id": doc_ids.take(doc_idx),
        "piece": piece_idx.astype(np.int32),
        "start": starts,
        "length": ends - starts,
        "ids_crc32": [
            zlib.crc32(ids_uint32[start:stop])
            for start, stop in zip(bounds, bounds[1:])
        ],
        "ids": to_binary_array(ids, bounds),
    }


def pack_for_training(docs: DataFrame) -> DataFrame:
    """Run `pack_documents` with 1,024-token sequences, the byte-level vocabulary and end id 2."""
    return pack_documents(
        docs,
        DocumentEncoder(tokenizer_path("byte_bpe_50k.json"), end_id=2),
        capacity=1024,
    )


def query_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the documents into training sequences, and return each piece's checksum and placement."""
    return pack_for_training(read_table(spark, data_dir, "documents")).drop("ids")
