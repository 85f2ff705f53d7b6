"""Data quality gate that evaluates all rules in one pass, for a whole table or per group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import concat, concat_ws, count, count_if, lit, when

from recordflow.operators.rules import BATCH_RULES, Rule, violates_any_rule

# Alerts match on the wording of these messages.
PASSED_MESSAGE = "All data quality checks passed."
FAILED_MESSAGE = "Data quality check failed:"

VERDICT_SCHEMA = "rows_read bigint, bad_rows bigint, passed boolean, message string"


class QualityGateError(ValueError):
    """Raised when rows violate data quality rules. The message gives the row count per rule."""

    def __init__(self, verdict: Row):
        super().__init__(verdict.message)
        self.verdict = verdict


def evaluate_quality_gate(
    rows: DataFrame, rules: Sequence[Rule] = BATCH_RULES, by: Sequence[str] = ()
) -> DataFrame:
    """Evaluate the rules and return one `VERDICT_SCHEMA` row per `by` group.

    A single invalid row fails its group and is counted under every rule it violates.
    """
    violation_messages = []
    for rule in rules:
        violation_count = count_if(rule.broken())
        message = concat(
            violation_count.cast("string"), lit(f" rows have {rule.complaint}.")
        )
        violation_messages.append(when(violation_count > 0, message))
    invalid_count = count_if(violates_any_rule(rules))
    failure_message = concat_ws("\n", lit(FAILED_MESSAGE), *violation_messages)
    return rows.groupBy(*by).agg(
        count("*").alias("rows_read"),
        invalid_count.alias("bad_rows"),
        (invalid_count == 0).alias("passed"),
        when(invalid_count == 0, PASSED_MESSAGE)
        .otherwise(failure_message)
        .alias("message"),
    )


def require_quality(rows: DataFrame, rules: Sequence[Rule] = BATCH_RULES) -> None:
    """Raise `QualityGateError` if any row violates a rule."""
    verdict = evaluate_quality_gate(rows, rules).first()
    if not verdict.passed:
        raise QualityGateError(verdict)
