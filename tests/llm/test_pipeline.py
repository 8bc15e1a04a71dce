"""Tests for the corpus pipeline on sample data and edge cases. The injected texts are synthetic."""

import numpy as np
from pyspark.sql.functions import col
from tokenizers import Tokenizer

import corpus_pipeline
from loadtally.llm.tokens import tokenizer_path
from loadtally.sources.readers import create_dataframe
from loadtally.sources.tables import read_table, table_path, write_table
from tests.llm.odd_rows import with_conflicting_columns


def test_each_stage_removes_expected_content(spark, sample_dir, tmp_path):
    sample_df = read_table(spark, sample_dir, "documents")
    clean_df = sample_df.join(
        read_table(spark, sample_dir, "labels").filter("toxic = 0 AND quality = 1"),
        "doc_id",
    )
    first_text, second_text = (
        row.text
        for row in clean_df.filter("lang = 'en' AND n_chars > 3000")
        .orderBy("doc_id")
        .take(2)
    )
    reversed_texts = [
        " ".join(reversed(text.split())) for text in (first_text, second_text)
    ]
    injected_texts = {
        10**6: None,
        10**6 + 1: "12 34",
        10**6 + 2: reversed_texts[0] + " you stupid worthless idiot",
        10**6 + 3: first_text + " and the",
        10**6 + 4: (reversed_texts[1] + " ") * 40 + "someone@mail.example.com",
    }
    rows = [(doc_id, text, None, None, None) for doc_id, text in injected_texts.items()]
    docs_df = with_conflicting_columns(
        sample_df.union(create_dataframe(spark, [*rows, rows[-1]], sample_df.schema))
    )
    expected_dtypes = docs_df.dtypes
    row_count = docs_df.count()

    for (name, stage), expected_id_offsets in zip(
        corpus_pipeline.STAGES, ([2, 3, 4, 4], [3, 4, 4], [4], [4])
    ):
        docs_df = write_table(stage(spark, docs_df, sample_dir), f"{tmp_path}/{name}")
        assert (
            sorted(
                row.doc_id - 10**6
                for row in docs_df.filter("doc_id >= 1000000").collect()
            )
            == expected_id_offsets
        ), name
        assert docs_df.dtypes == expected_dtypes and docs_df.count() > 0.8 * row_count
        row_count = docs_df.count()

    redacted_doc = docs_df.filter("doc_id >= 1000000").first()
    assert "someone@" not in redacted_doc.text and redacted_doc.n_chars == len(
        redacted_doc.text
    )
    chunks_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, sample_dir)
    doc_chunks = (
        chunks_df.filter(col("doc_id") == redacted_doc.doc_id)
        .orderBy("piece")
        .collect()
    )
    token_ids = np.frombuffer(b"".join(row.ids for row in doc_chunks), "<u2")
    assert (
        Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json")).decode(
            token_ids[:-1].tolist()
        )
        == redacted_doc.text
    )
    assert chunks_df.filter("piece = 0").count() == row_count


def test_empty_corpus_returns_empty_output(spark, sample_dir, tmp_path):
    for name in ("documents", "labels"):
        read_table(spark, sample_dir, name).limit(0).write.parquet(
            table_path(tmp_path, name)
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
