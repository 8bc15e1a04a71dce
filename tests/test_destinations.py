"""Test loads into non-empty destinations and safeguards against data loss or corruption."""

import datetime
import itertools

import pytest
from pyspark.sql.functions import col, spark_partition_id

from loadtally.ingest.convert import CountMismatchError, run_chained_loads
from loadtally.ingest.deliveries import DailyDeliveries
from loadtally.ingest.job import configured_load
from loadtally.ingest.json_feed import JsonField, JsonLanding
from loadtally.ingest.json_schema import infer_fields
from loadtally.ingest.load import Hooks, Load
from loadtally.ingest.upsert import UpsertTable
from loadtally.sources.readers import LiteralSource, PathSource
from loadtally.sources.writers import PathSink
from tests.builders import table
from tests.compare import to_sorted_rows
from tests.conftest import settings

MONDAY, TUESDAY, FRIDAY = (datetime.date(2025, 3, day) for day in (3, 4, 7))


def get_parquet_mtimes(directory):
    return {path: path.stat().st_mtime_ns for path in directory.rglob("*.parquet")}


@pytest.mark.parametrize(
    ("mode", "status", "values", "keeps_monday"),
    [
        ("error", "error", {"old monday", "old tuesday"}, True),
        ("ignore", "success", {"old monday", "old tuesday"}, True),
        ("append", "success", {"old monday", "old tuesday", "new"}, True),
        ("overwrite", "success", {"new"}, False),
        ("replace_partitions", "success", {"old monday", "new"}, True),
    ],
)
def test_save_modes(spark, tmp_path, mode, status, values, keeps_monday):
    output_dir = tmp_path / "out"
    schema = "day date, value string"
    initial_source = LiteralSource(
        [(MONDAY, "old monday"), (TUESDAY, "old tuesday")], schema
    )
    Load(initial_source, PathSink(str(output_dir), partition_by=["day"])).run(spark)
    monday_mtimes = get_parquet_mtimes(output_dir / f"day={MONDAY}")

    rerun = Load(
        LiteralSource([(TUESDAY, "new")], schema),
        PathSink(str(output_dir), mode=mode, partition_by=["day"]),
    )
    assert rerun.attempt(spark).status == status
    assert {
        row.value for row in spark.read.parquet(str(output_dir)).collect()
    } == values
    assert (
        get_parquet_mtimes(output_dir / f"day={MONDAY}") == monday_mtimes
    ) == keeps_monday


@pytest.mark.parametrize("mode", ["replace_partitions", "merge"])
def test_sink_rejects_invalid_save_mode(mode):
    with pytest.raises(ValueError):
        PathSink("/anywhere", mode=mode)


def test_rebalance_coalesces_small_partitions_and_splits_skewed_partition(
    spark, tmp_path
):
    skewed_df = spark.range(0, 40_000, 1, 8).selectExpr(
        "xxhash64(id) AS id", "least(id % 1000, 20) AS part"
    )
    write_settings = {
        "write.path": f"{tmp_path}/out",
        "write.partition_by": "part",
        "write.rebalance": "true",
    }
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "150k"}):
        assert (
            configured_load(write_settings, read=lambda spark: skewed_df)
            .run(spark)
            .records
            == 40_000
        )

    # A small partition is split only if it hashes to the same shuffle partition as the skewed one.
    shuffle_ids = dict(
        skewed_df.repartition(8, "part")
        .select("part", spark_partition_id())
        .distinct()
        .collect()
    )
    for part, shuffle_id in shuffle_ids.items():
        assert (len(get_parquet_mtimes(tmp_path / f"out/part={part}")) == 1) == (
            shuffle_id != shuffle_ids[20]
        )


def test_chained_loads_detect_row_count_mismatch(spark, tmp_path):
    LiteralSource(["one", "two"], "value string")(spark).coalesce(1).write.parquet(
        f"{tmp_path}/in"
    )
    sinks = [
        PathSink(f"{tmp_path}/text", "text", options={"wholetext": "true"}),
        PathSink(f"{tmp_path}/out"),
    ]
    with pytest.raises(CountMismatchError):
        run_chained_loads(spark, PathSource(f"{tmp_path}/in"), sinks)


def test_load_fails_on_malformed_json_by_default(spark, tmp_path):
    # The second line is intentionally truncated.
    (tmp_path / "in.json").write_text('{"id":1}\n{"id":')
    load = Load(
        PathSource(f"{tmp_path}/in.json", "json", "id bigint"),
        PathSink(f"{tmp_path}/out"),
    )
    assert load.attempt(spark).status == "error"


def test_bad_json_lines_are_quarantined_unchanged_and_counts_reconcile(spark, tmp_path):
    # Synthetic data. The last three lines are intentionally invalid or malformed.
    lines = [
        '{"id":1,"ok":true,"size":1e999}',
        '{"id":2}',
        '{"id":3,"ok":"true"}',
        '{"ID":4}',
        ' {"id":5} x',
    ]
    fields = [
        JsonField("id", "bigint", required=True),
        JsonField("ok", "boolean"),
        JsonField("size", "double"),
    ]
    landing = JsonLanding(spark, f"{tmp_path}/out", fields)
    report = landing.load(
        table(
            spark,
            "feed_lines",
            [(line_id, "f", line) for line_id, line in enumerate(lines)],
        )
    )

    assert (report.records, report.measures) == (5, {"loaded": 2, "quarantined": 3})
    assert to_sorted_rows(landing.records()) == [
        (0, 1, True, float("inf")),
        (1, 2, None, None),
    ]
    statuses = {2: "invalid", 3: "invalid", 4: "malformed"}
    assert to_sorted_rows(landing.quarantine()) == [
        (line_id, "f", lines[line_id], status) for line_id, status in statuses.items()
    ]


def test_schema_inference_parses_long_escaped_line_and_skips_truncated_line(spark):
    line = '{"text":"' + r"a\"" * 300_000 + '","after":1}'
    # The second line is intentionally truncated inside its string value.
    truncated_line = line[:800_000].replace("text", "cut")
    inferred_df = infer_fields(
        table(spark, "feed_lines", [(1, "f", line), (2, "f", truncated_line)])
    )
    assert to_sorted_rows(inferred_df.select("field", "data_type")) == [
        ("after", "bigint"),
        ("text", "string"),
    ]


def test_deliveries_load_exactly_once_after_failure_between_data_and_ledger_writes(
    spark, tmp_path
):
    source_df = LiteralSource(
        [(MONDAY, 1), (TUESDAY, 2), (TUESDAY, 2), (FRIDAY, 3)], "day date, id int"
    )(spark)
    sink = PathSink(
        f"{tmp_path}/table", mode="replace_partitions", partition_by=["day"]
    )

    def make_job():
        return DailyDeliveries(spark, sink, f"{tmp_path}/ledger")

    assert make_job().load_new(source_df.filter(col("day") == TUESDAY)).records == 2
    tuesday_mtimes = get_parquet_mtimes(tmp_path / "table")
    with pytest.raises(ZeroDivisionError):
        make_job().load_new(source_df, Hooks(on_success=[lambda spark: 1 / 0]))
    assert to_sorted_rows(make_job().ledger.read()) == [(TUESDAY, 2)]
    assert to_sorted_rows(make_job().reconcile()) == [
        (MONDAY, None, 1, None),
        (TUESDAY, 2, 2, 1),
        (FRIDAY, None, 1, None),
    ]

    assert make_job().load_new(source_df).records == 2
    assert make_job().load_new(source_df) is None
    assert to_sorted_rows(make_job().ledger.read()) == [
        (MONDAY, 1),
        (TUESDAY, 2),
        (FRIDAY, 1),
    ]
    assert to_sorted_rows(
        spark.read.parquet(sink.path).select("day", "id")
    ) == to_sorted_rows(source_df)
    assert tuesday_mtimes.items() <= get_parquet_mtimes(tmp_path / "table").items()


def test_deliveries_reject_append_mode_and_null_days(spark, tmp_path):
    with pytest.raises(ValueError, match="double rows"):
        DailyDeliveries(
            spark,
            PathSink(f"{tmp_path}/t", mode="append", partition_by=["day"]),
            f"{tmp_path}/l",
        )
    sink = PathSink(f"{tmp_path}/t", mode="replace_partitions", partition_by=["day"])
    with pytest.raises(ValueError, match="have no day"):
        DailyDeliveries(spark, sink, f"{tmp_path}/l").load_new(
            LiteralSource([(None, 1)], "day date, id int")(spark)
        )


@pytest.mark.parametrize("order", [(0, 1, 1), (1, 0, 1)])
def test_upsert_is_idempotent_and_order_independent(spark, tmp_path, order):
    schema = "row_id int, key int, time int, attrs map<string,string>"
    batches = [
        [
            (1, 10, 5, {"v": "newest"}),
            (2, 20, None, {"v": "no time"}),
            (3, 30, 1, {"v": "loses the tie"}),
        ],
        [
            (4, 10, 4, {"v": "late and old"}),
            (0, 20, 0, {}),
            (5, 30, 1, None),
            (6, None, 9, {}),
        ],
    ]
    upsert = UpsertTable(spark, str(tmp_path), schema, "key", ["time", "row_id"])
    for index in order:
        assert Load(LiteralSource(batches[index], schema), upsert).run(
            spark
        ).records == len(batches[index])
    rows_by_id = {row[0]: row for row in itertools.chain(*batches)}
    assert sorted(map(tuple, upsert.records.read().collect())) == [
        rows_by_id[0],
        rows_by_id[1],
        rows_by_id[5],
    ]
    assert list(map(tuple, upsert.quarantined().collect())) == [rows_by_id[6]]
