"""Check that the README example runs and that the documented queries match the catalog."""

import re
from pathlib import Path

from loadtally.catalog import discover_queries
from loadtally.ingest.measured import run_totals

ROOT = Path(__file__).parent.parent
README = (ROOT / "README.md").read_text("utf-8")


def test_readme_example_loads_table_and_records_metrics(spark, tmp_path):
    spark.range(12).write.parquet(f"{tmp_path}/landing/orders")
    namespace = {"spark": spark, "root": tmp_path}
    exec(re.search(r"```python\n(.*?)```", README, re.DOTALL)[1], namespace)
    totals = run_totals(namespace["registry"], namespace["report"]).first()
    assert (
        totals.records_observed == totals.records_read == totals.records_written == 12
    )


def test_queries_referenced_in_readme_exist():
    query_cells = "".join(re.findall(r"\? \|(.*)", README))
    assert set() < set(re.findall(r"`(\w+)`", query_cells)) <= set(discover_queries())


def test_docs_list_all_queries():
    documented_queries = re.findall(
        r"(?m)^\| `(\w+)`", (ROOT / "docs/queries.md").read_text("utf-8")
    )
    assert sorted(documented_queries) == list(discover_queries())
