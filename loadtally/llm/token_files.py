"""On-disk storage for token ids, Huffman-coded using corpus-wide token frequencies.

A token file directory contains three tables. Parquet is only a container format here, so that Spark's output
committer protects the files against executor loss on any file system.

``blocks``
    One file per ``shard``, sorted by ascending ``doc_id``, with one row per block of whole documents: its
    ``start`` token offset in the shard, the ``doc_ids`` and their ``lengths``, the encoded ``bits``, and the
    bit-offset ``checkpoints``. Each block can be decoded independently.
``shards``
    The global token offset of each shard, i.e. the number of ids in all preceding shards.
``code``
    The codeword ``length`` for each ``id``, which determines the canonical Huffman code. It is written last, so a
    partially written directory cannot be read.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, crc32, spark_partition_id, xxhash64

from loadtally.llm.arrays import (
    Batches,
    to_binary_array,
    get_bytes_and_offsets,
    chunks,
    to_list_array,
    lengths_to_offsets,
)
from loadtally.llm.corpus import shard_offsets
from loadtally.llm.huffman import HuffmanCode, code_lengths
from loadtally.llm.tokens import DocumentEncoder, map_token_ids, tokenizer_path
from loadtally.sources.tables import read_table, write_table
from loadtally.sources.workspace import checkpoint, make_unique_path

BLOCK_SCHEMA = """
    shard int, start bigint, n_ids bigint, doc_ids array<bigint>, lengths array<bigint>,
    checkpoints array<bigint>, bits binary"""
SHARD_SCHEMA = "shard int, shard_start bigint"
CODE_SCHEMA = "id bigint, length int"

# Blocks are large, incompressible rows, so Parquet must check the row group size after every row.
_BLOCK_FILE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}


def write_token_files(
    docs: DataFrame,
    path: str,
    encoder: DocumentEncoder,
    max_bits: int = 18,
    block_ids: int = 1 << 19,
) -> None:
    """Tokenize each full text and write the ids to the new directory ``path``, sorted by ascending ``doc_id``.

    Codewords are limited to ``max_bits``. A block holds up to ``block_ids`` ids, or a single longer document.

    A null or empty text is stored as just the end id. Duplicate rows are preserved, and rows with a null ``doc_id``
    sort first. Empty input produces a readable directory with no blocks. Other columns are ignored.
    """
    spark = docs.sparkSession
    encoded = map_token_ids(docs, encoder, _document_rows, "doc_id bigint, ids binary")
    tokens = checkpoint(encoded, compression="zstd")

    count_ids = partial(_count_ids, encoder.dtype, encoder.id_count)
    partial_counts = tokens.select("ids").mapInArrow(
        count_ids, "id bigint, count bigint"
    )
    counts = _collect_array_by_id(partial_counts.groupBy("id").agg(F.sum("count")))
    code = HuffmanCode(code_lengths(counts, max_bits))

    # The hash is a tiebreaker that spreads rows with the same doc_id (e.g. null) across partitions.
    sort_keys = ["doc_id", xxhash64("ids")]
    sorted_tokens = (
        tokens.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn("shard", spark_partition_id())
    )
    blocks = sorted_tokens.mapInArrow(
        partial(_encode_blocks, code, encoder.dtype, block_ids), BLOCK_SCHEMA
    )
    written_blocks = write_table(blocks, f"{path}/blocks", **_BLOCK_FILE_OPTIONS)
    shard_offsets(written_blocks, F.sum("n_ids")).coalesce(1).write.parquet(
        f"{path}/shards"
    )
    code_table = pa.table(
        {"id": code.ids, "length": code.lengths[code.ids].astype(np.int32)}
    )
    spark.createDataFrame(code_table, CODE_SCHEMA).coalesce(1).write.parquet(
        f"{path}/code"
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, global ``start`` offset, ``n_tokens``, and ``ids`` as little-endian uint32."""
    code = HuffmanCode(
        _collect_array_by_id(
            spark.read.schema(CODE_SCHEMA).parquet(f"{path}/code")
        ).astype(np.uint8)
    )
    shards = spark.read.schema(SHARD_SCHEMA).parquet(f"{path}/shards")
    blocks = (
        spark.read.schema(BLOCK_SCHEMA)
        .parquet(f"{path}/blocks")
        .join(broadcast(shards), "shard")
    )
    return blocks.mapInArrow(
        partial(_decode_blocks, code),
        "doc_id bigint, start bigint, n_tokens bigint, ids binary",
    )


def _collect_array_by_id(df: DataFrame) -> np.ndarray:
    """Collect (id, value) rows into an array indexed by id. The row count is bounded by the vocabulary size."""
    ids, values = (column.to_numpy() for column in df.toArrow().columns)
    array = np.zeros(ids.max(initial=0) + 1, np.int64)
    array[ids] = values
    return array


def _document_rows(doc_ids: pa.Array, ids: np.ndarray, offsets: np.ndarray) -> dict:
    return {"doc_id": doc_ids, "ids": to_binary_array(ids, offsets)}


def _count_ids(dtype: np.dtype, id_count: int, batches: Batches) -> Batches:
    counts = np.zeros(id_count, np.int64)
    for chunk in chunks(batches, "ids"):
        counts += np.bincount(
            get_bytes_and_offsets(chunk["ids"])[0].view(dtype), minlength=id_count
        )
    yield pa.record_batch({"id": np.flatnonzero(counts), "count": counts[counts > 0]})


def _encode_blocks(
    code: HuffmanCode, dtype: np.dtype, block_ids: int, batches: Batches
) -> Batches:
    start = 0
    for block in chunks(batches, "ids", block_ids * dtype.itemsize):
        data, offsets = get_bytes_and_offsets(block["ids"])
        ids = data.view(dtype)
        bits, checkpoints = code.encode(ids)
        yield pa.record_batch(
            {
                "shard": block["shard"][:1],
                "start": [start],
                "n_ids": [len(ids)],
                "doc_ids": to_list_array(block["doc_id"], [0, len(block)]),
                "lengths": to_list_array(
                    np.diff(offsets) // dtype.itemsize, [0, len(block)]
                ),
                "checkpoints": to_list_array(checkpoints, [0, len(checkpoints)]),
                "bits": [bits],
            }
        )
        start += len(ids)


def _decode_blocks(code: HuffmanCode, batches: Batches) -> Batches:
    for batch in batches:
        for row in range(len(batch)):
            block = {name: batch[name][row] for name in batch.column_names}
            lengths = block["lengths"].values.to_numpy()
            ids = code.decode(
                block["bits"].as_buffer(),
                block["checkpoints"].values.to_numpy(),
                block["n_ids"].as_py(),
            )
            offsets = lengths_to_offsets(lengths)
            starts = (
                block["shard_start"].as_py() + block["start"].as_py() + offsets[:-1]
            )
            ids = to_binary_array(ids.astype("<u4", copy=False), offsets)
            yield pa.record_batch(
                {
                    "doc_id": block["doc_ids"].values,
                    "start": starts,
                    "n_tokens": lengths,
                    "ids": ids,
                }
            )


def query_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the documents through token files and return each one's offset, token count and checksum."""
    path = make_unique_path(spark, "token-files")
    encoder = DocumentEncoder(tokenizer_path("word_bpe_49k.json"), end_id=2)
    write_token_files(read_table(spark, data_dir, "documents"), path, encoder)
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )
