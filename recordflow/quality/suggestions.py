"""Inference of data quality rules from mostly valid data, and their evaluation on other data."""

import json
import math
import os.path
from itertools import compress

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    element_at,
    get_json_object,
    lit,
    min_by,
    monotonically_increasing_id,
    nanvl,
    percentile_approx,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType, StringType, StructField

from recordflow.operators.rules import rule_from_settings, single_line_length
from recordflow.quality.rule_reports import rule_report
from recordflow.sources.literals import literal_rows

_EVALUATION_SCHEMA = "column_name string, kind string, settings string, failing_rows bigint, total_rows bigint"
# Random sample size. The common prefix is taken from the middle third of the sorted sample.
_DRAWS = 9
_MULTILINE_LENGTH = 2**31 - 1


def suggest_rules(df: DataFrame, tolerance: float = 0.01) -> list[dict]:
    """Suggest strict rules, in `rule_from_settings` format, with failure rates within `tolerance`.

    Bounds are quantiles, so a few outliers don't widen them. A rule isn't suggested if the
    column's nulls alone would exceed the tolerance. All columns are processed in two scans.
    """
    if not 0 < tolerance < 1:
        raise ValueError("The tolerance is a share of the rows, above 0 and below 1")
    fields = [f for f in df.schema if isinstance(f.dataType, NumericType | StringType)]
    hashed_df = df.withColumn("_lot", xxhash64(monotonically_increasing_id()))
    summaries = hashed_df.agg(
        *(_summarize_column(field, tolerance) for field in fields)
    ).first()
    candidates = [
        {"column": field.name, **settings}
        for field, summary in zip(fields, summaries, strict=True)
        for settings in (
            _suggest_text_rules
            if field.dataType == StringType()
            else _suggest_numeric_rules
        )(summary)
    ]
    if not candidates:
        return []
    failure_rates = df.agg(
        *(avg(rule_from_settings(c).broken().cast("int")) for c in candidates)
    )
    within_tolerance = compress(
        candidates, (rate <= tolerance for rate in failure_rates.first())
    )
    # Stricter candidates come later, so keep the last one per column and kind.
    return list(
        {(rule["column"], rule["kind"]): rule for rule in within_tolerance}.values()
    )


def evaluate_suggested_rules(df: DataFrame, suggestions: list[dict]) -> DataFrame:
    """Count the rows that each suggested rule would reject."""
    if not suggestions:
        return literal_rows(df.sparkSession, _EVALUATION_SCHEMA)
    report = rule_report(df, [rule_from_settings(settings) for settings in suggestions])
    settings = element_at(
        lit([json.dumps(rule) for rule in suggestions]), col("rule_no")
    )
    return report.select(
        col("rule").alias("column_name"),
        get_json_object(settings, "$.kind").alias("kind"),
        settings.alias("settings"),
        "failing_rows",
        "total_rows",
    )


def _summarize_column(field: StructField, tolerance: float) -> Column:
    """Aggregate numbers to quantile bounds, or strings to a length quantile and a sorted sample.

    Each tail gets a quarter of the tolerance, leaving room for nulls and approximation error.
    """
    value = col(field.name)
    tail = tolerance / 4
    accuracy = math.ceil(100 / tolerance)
    if field.dataType != StringType():
        number = nanvl(value.cast("double"), lit(None))
        return percentile_approx(number, [tail, 1 - tail], accuracy)
    length = when(
        value.isNotNull(), coalesce(single_line_length(value), lit(_MULTILINE_LENGTH))
    )
    sample_keys = (
        when(value.isNotNull(), xxhash64("_lot", lit(seed))) for seed in range(_DRAWS)
    )
    return struct(
        percentile_approx(length, tail, accuracy).alias("length"),
        sort_array(array(*(min_by(value, key) for key in sample_keys))).alias("drawn"),
    )


def _suggest_numeric_rules(bounds: list[float] | None) -> list[dict]:
    return [{"kind": "in_range", "low": bounds[0], "high": bounds[1]}] if bounds else []


def _suggest_text_rules(summary: Row) -> list[dict]:
    if summary.length is None:
        return []
    rules: list[dict] = [{"kind": "non_empty"}]
    if 1 < summary.length < _MULTILINE_LENGTH:
        rules.append({"kind": "not_short", "length": summary.length})
    prefix = os.path.commonprefix(summary.drawn[_DRAWS // 3 : -_DRAWS // 3])
    # Try every prefix length up to 32, then only powers of two.
    lengths = (n for n in range(1, len(prefix) + 1) if n <= 32 or n.bit_count() == 1)
    return rules + [
        {"kind": "starts_with", "prefix": prefix[:length]} for length in lengths
    ]
