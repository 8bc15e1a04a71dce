"""Tests for schema evolution and type widening. Input lines are synthetic, and one is intentionally malformed."""

from pyspark.sql.functions import variant_get

from loadtally.ingest.evolving import EvolvingTable
from loadtally.sources.readers import LiteralSource
from tests.compare import to_sorted_rows


def load(table, delivery_id, *lines):
    return table.load(delivery_id, LiteralSource(lines, "line string")(table.spark))


def test_all_rows_remain_readable_as_schema_evolves(spark, tmp_path):
    table = EvolvingTable(spark, str(tmp_path))
    report = load(table, "1", '{"n":9007199254740993}', '{"n":')
    assert (report.records, report.measures) == (2, {"quarantined": 1})
    assert to_sorted_rows(table.read()) == [("1", 9007199254740993)]
    initial_files = set(table.read().inputFiles())

    load(table, "2", '{"n":0.5,"ok":true}')
    assert to_sorted_rows(table.read()) == [
        ("1", 9007199254740992.0, None),
        ("2", 0.5, True),
    ]

    for _ in range(2):
        load(table, "3", '{"n":["it\'s",{"a":"\'"}],"ok":"yes"}')
    assert to_sorted_rows(table.read()) == [
        ("1", "9007199254740993", None),
        ("2", "0.5", "true"),
        ("3", '["it\'s",{"a":"\'"}]', "yes"),
    ]
    assert initial_files < set(table.read().inputFiles()) and to_sorted_rows(
        table.quarantined()
    ) == [("1", '{"n":')]


def test_nested_values_and_special_field_names_become_columns(spark, tmp_path):
    table = EvolvingTable(spark, str(tmp_path))
    load(
        table,
        "",
        '{"id":1,"ID":"a","a_20b é":null,"delivery":2,"point":{"x":[1,{"y":7}]}}',
    )
    assert table.data_types() == {
        "ID": "string",
        "a_20b é": "string",
        "delivery": "bigint",
        "id": "bigint",
        "point": "struct",
    }
    assert table.read().select(variant_get("point", "$.x[1].y", "int")).first()[0] == 7
