"""A data quality gate that validates a batch during the write and commits it only if it passes."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, count_if, expr

from loadtally.ingest.load import Load
from loadtally.sources.readers import create_dataframe
from loadtally.sources.stored import BatchTable
from loadtally.sources.tables import read_table
from loadtally.sources.workspace import make_unique_path


@dataclass(frozen=True)
class Rule:
    """A SQL ``condition`` with a maximum violation rate of ``max_share``. A null result counts as a violation."""

    name: str
    condition: str
    max_share: float = 0.0

    def violations(self) -> Column:
        """Return an aggregate expression that counts the rows violating this rule."""
        return count_if(~expr(self.condition).eqNullSafe(True))


class RuleResult(NamedTuple):
    """The result of evaluating one rule against a batch."""

    rule: str
    records: int
    violations: int
    passed: bool


RULE_RESULT_SCHEMA = "rule string, records bigint, violations bigint, passed boolean"

FEED_RULES = (
    Rule("has a row id", "row_id IS NOT NULL"),
    Rule("names its record", "record_id IS NOT NULL", max_share=0.05),
    Rule("has a name", "length(name) > 0", max_share=0.1),
    Rule(
        "was updated by its delivery day",
        "CAST(updated_at AS DATE) <= delivery_day",
        max_share=0.05,
    ),
)


class DataQualityError(RuntimeError):
    """Raised when a batch exceeds a rule's violation threshold. ``findings`` holds the result of every rule."""

    def __init__(self, results: Sequence[RuleResult]):
        failed = (
            f"{rule} ({violations} of {records})"
            for rule, records, violations, passed in results
            if not passed
        )
        super().__init__(f"too many rows break the rules: {', '.join(failed)}")
        self.findings = list(results)


@dataclass(frozen=True)
class GatedSink:
    """Appends rows to ``table`` as ``batch`` if they pass all ``rules``; otherwise raises `DataQualityError`.

    Violations are counted during the write, so the source is read only once. Returns the rule results,
    or an empty list if the table already contains the batch. A rejected batch can be retried.
    """

    table: BatchTable
    batch: str
    rules: Sequence[Rule]

    def __call__(self, rows: DataFrame) -> list[RuleResult]:
        observation, results = Observation(), []
        counts = [
            rule.violations().alias(str(index)) for index, rule in enumerate(self.rules)
        ]

        def validate() -> None:
            metrics = observation.get
            for index, rule in enumerate(self.rules):
                records = metrics["records"]
                violations = metrics[str(index)]
                results.append(
                    RuleResult(
                        rule.name,
                        records,
                        violations,
                        violations / max(records, 1) <= rule.max_share,
                    )
                )
            if not all(result.passed for result in results):
                raise DataQualityError(results)

        self.table.append(
            self.batch,
            rows.observe(observation, count("*").alias("records"), *counts),
            check=validate,
        )
        return results


def query_ingest_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ``feed_records`` through the quality gate and return each rule result with the committed row count."""
    feed_df = read_table(spark, data_dir, "feed_records")
    table = BatchTable(spark, make_unique_path(spark, "gated-feed"), feed_df.schema)
    try:
        results = (
            Load(lambda spark: feed_df, GatedSink(table, "feed", FEED_RULES))
            .run(spark)
            .result
        )
    except DataQualityError as error:
        results = error.findings
    committed_count = table.read().agg(count("*")).scalar()
    return create_dataframe(spark, results, RULE_RESULT_SCHEMA).withColumn(
        "records_landed", committed_count
    )


_RULE_COUNTS_SQL = " UNION ALL ".join(
    f"""SELECT '{rule.name}' AS rule, count(*) AS records, count(*) - count(*) FILTER ({rule.condition}) AS violations,
               violations <= {rule.max_share} * records AS passed FROM feed_records"""
    for rule in FEED_RULES
)
FEED_RULE_RESULTS_SQL = f"SELECT *, if(bool_and(passed) OVER (), records, 0) AS records_landed FROM ({_RULE_COUNTS_SQL})"
