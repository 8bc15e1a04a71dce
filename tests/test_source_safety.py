"""Test that a load never overwrites its source or silently alters values."""

import pytest
from pyspark.errors import PySparkException

from loadtally.ingest.job import configured_load
from loadtally.ingest.load import Load
from loadtally.sources.readers import LiteralSource, PathSource
from loadtally.sources.workspace import has_data
from loadtally.sources.writers import PathSink
from tests.awkward import TEXTS
from tests.compare import to_sorted_rows


@pytest.fixture
def source(spark, tmp_path):
    spark.range(6).selectExpr("id", "id % 2 AS day").write.partitionBy("day").parquet(
        f"{tmp_path}/my data"
    )
    (tmp_path / "link").symlink_to(tmp_path)
    yield f"{tmp_path}/my data"
    assert spark.read.parquet(f"{tmp_path}/my data").count() == 6


@pytest.mark.parametrize("rebalance", ["true", "false"])
@pytest.mark.parametrize(
    "target",
    [
        "file:{}",
        "file://{}/",
        "{}/../y/../my data",
        "file:{}/..",
        "file:{}/day=1",
        "file:{}/new",
        "{}/../link/my data",
    ],
)
def test_rejects_overwrite_of_paths_overlapping_source(
    spark, source, target, rebalance
):
    settings = {"read.path": source, "write.path": target.format(source)}
    settings |= {"write.mode": "overwrite", "write.rebalance": rebalance}
    with pytest.raises(ValueError, match="would delete"):
        configured_load(settings).run(spark)


def test_rejects_overwrite_of_custom_reader_input_files(spark, source):
    def read(spark):
        return spark.read.parquet(source.replace("my data", "link/my*")).filter(
            "id > 2"
        )

    with pytest.raises(ValueError, match="would delete"):
        Load(read, PathSink(source, mode="overwrite")).run(spark)
    assert (
        Load(read, PathSink(f"{source} too", mode="overwrite")).run(spark).records == 3
    )


@pytest.mark.parametrize("columns", [1, 2])
def test_csv_round_trip_preserves_newlines_quotes_empty_strings_and_nulls(
    spark, tmp_path, columns
):
    texts = [
        "\ufefffirst",
        "a\r\nb",
        *TEXTS,
        '"',
        '\\"',
        "a,b",
        "#comment",
        "\n",
        "ends\\",
        None,
    ]
    schema = ", ".join(f"c{i} string" for i in range(columns))
    df = LiteralSource([(text,) * columns for text in texts], schema)(spark)
    sink = PathSink(str(tmp_path / "out"), "csv")
    sink(df.coalesce(1))
    assert to_sorted_rows(sink.source(df.schema)(spark)) == to_sorted_rows(df)


def test_default_csv_source_reads_lf_and_crlf_line_endings(spark, tmp_path):
    PathSink(str(tmp_path), "csv", "append")(
        LiteralSource(["a\nb", "", None, "x"])(spark)
    )
    (tmp_path / "foreign.csv").write_bytes(b'y\r\n"say ""z"""\r\n')
    rows = PathSource(str(tmp_path), "csv", "name string")(spark).collect()
    assert {row.name for row in rows} == {"a\nb", "", None, "x", "y", 'say "z"'}


@pytest.mark.parametrize(
    ("file_format", "value"), [("csv", "\\N"), ("text", "a\nb"), ("text", None)]
)
def test_load_fails_when_format_cannot_represent_value(
    spark, tmp_path, file_format, value
):
    with pytest.raises(PySparkException, match="cannot hold"):
        Load(
            LiteralSource(["fine", value]), PathSink(f"{tmp_path}/out", file_format)
        ).run(spark)
    assert not has_data(spark, f"{tmp_path}/out")
