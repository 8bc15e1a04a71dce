"""Test load verification, data quality rules and schema drift detection."""

import datetime

import pytest
from pyspark.sql.functions import col, least, lit, when

from loadtally.functions.columns import row_fingerprint
from loadtally.ingest.json_schema import detect_schema_drift
from loadtally.ingest.load import Load
from loadtally.ingest.quality import DataQualityError, GatedSink, Rule
from loadtally.ingest.verify import TableComparison
from loadtally.sources.readers import LiteralSource, create_dataframe
from loadtally.sources.stored import BatchTable
from tests.builders import table
from tests.compare import to_sorted_rows


def test_comparison_detects_missing_duplicate_and_changed_rows(spark):
    source_df = spark.range(5000).select(
        least("id", lit(3000)).alias("a.b"), lit("x").alias("side")
    )
    key = col("`a.b`")
    target_df = source_df.filter(key != 1).union(source_df.filter(key == 2))
    target_df = target_df.select(
        when(key == 3, None).otherwise(col("side")).alias("side"), key
    )
    comparison = TableComparison(source_df, target_df)
    assert not comparison.equal and to_sorted_rows(comparison.summary()) == [
        (5000, 5000, 2, 2)
    ]
    differences = {
        (*row, count_diff) for row, count_diff in comparison.differences().collect()
    }
    assert differences == {(1, "x", -1), (2, "x", 1), (3, "x", -1), (3, None, 1)}


def test_equal_tables_are_not_rescanned(spark, tmp_path):
    spark.range(100).write.parquet(f"{tmp_path}/landed")
    comparison = TableComparison(
        spark.range(99, -1, -1), spark.read.parquet(f"{tmp_path}/landed")
    )
    assert comparison.equal and comparison.differences().inputFiles() == []


@pytest.mark.parametrize(
    ("schema", "rows"),
    [
        ("a int, b int", [(None, 1), (1, None), (None, None), (0, 1), (1, 0)]),
        ("a string, b string", [("ab", ""), ("a", "b"), ("", "ab"), (None, "ab")]),
        (
            "a array<int>",
            [(None,), ([],), ([None],), ([1, 2],), ([2, 1],), ([1, None, 2],)],
        ),
        (
            "a map<string,int>",
            [(None,), ({},), ({"k": None},), ({"k": 1, "l": 2},), ({"k": 2, "l": 1},)],
        ),
        (
            "a struct<x:int,y:int>",
            [(None,), ((None, None),), ((1, None),), ((None, 1),)],
        ),
    ],
)
def test_fingerprints_distinguish_nulls_empty_values_and_positions(spark, schema, rows):
    df = create_dataframe(spark, rows, schema)
    assert df.select(row_fingerprint(df.schema)).distinct().count() == len(rows)


def test_fingerprints_ignore_map_key_order(spark):
    df = create_dataframe(
        spark,
        [([{"a": 1, "b": 2}],), ([{"b": 2, "a": 1}],)],
        "maps array<map<string,int>>",
    )
    assert df.select(row_fingerprint(df.schema)).distinct().count() == 1


def test_rejected_batch_is_audited_uncommitted_and_retryable(spark, tmp_path):
    target_table = BatchTable(spark, str(tmp_path), "size int")
    events = []
    sink = GatedSink(
        target_table,
        "monday",
        [Rule("positive", "size > 0", max_share=0.25), Rule("any", "true")],
    )

    def load_batch(*sizes):
        return (
            Load(LiteralSource(sizes, "size int"), sink, audit=events.append)
            .run(spark)
            .result
        )

    with pytest.raises(DataQualityError, match=r"positive \(2 of 4\)$"):
        load_batch(1, 2, 0, None)
    assert target_table.read().isEmpty() and (events[-1].event, events[-1].records) == (
        "error",
        4,
    )
    assert load_batch(1, 2, 3, None) == [("positive", 4, 1, True), ("any", 4, 0, True)]
    assert load_batch(9) == [] and to_sorted_rows(target_table.read()) == [
        (1,),
        (2,),
        (3,),
        (None,),
    ]


def test_detects_schema_drift_and_ignores_occasional_bad_lines(spark):
    # Synthetic data. One line on 2025-03-05 is intentionally truncated.
    lines_by_day = {
        "2025-03-03": ['{"id":1,"old":true}'],
        "2025-03-05": [
            '{"id":2,"new":[]}',
            '{"id":3,"old":null}',
            '{"id":"4"}',
            '{"cut":',
        ],
        "2025-03-06": ['{"id":"5","new":[]}'],
        "undated": ['{"other":1}'],
    }
    rows = [
        (0, f"drop/{day}/feed.json", line)
        for day, lines in lines_by_day.items()
        for line in lines
    ]
    assert to_sorted_rows(detect_schema_drift(table(spark, "feed_lines", rows))) == [
        (datetime.date(2025, 3, 5), "new", "added", None, "array"),
        (datetime.date(2025, 3, 5), "old", "removed", "boolean", None),
        (datetime.date(2025, 3, 6), "id", "retyped", "bigint", "string"),
    ]
