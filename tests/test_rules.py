"""Boundary-value tests for validation rules, null filling, decade derivation and the quality gate."""

import json
import math

import pytest

from recordflow.operators.cleaning import clean_and_flag
from recordflow.operators.gate import (
    QualityGateError,
    evaluate_quality_gate,
    require_quality,
)
from recordflow.operators.rules import (
    BATCH_RULES,
    batch_rules,
    failing_columns,
    rule_from_settings,
)
from recordflow.operators.validation import validate_records
from recordflow.quality.queries import rules_on_any_table
from recordflow.quality.queries import suggested_rules
from recordflow.quality.rule_reports import split_by_rules
from recordflow.quality.suggestions import suggest_rules, evaluate_suggested_rules
from recordflow.schemas import RECORD, RECORD_FIELDS
from recordflow.sources.tables import read_table
from tests.building import INT_MIN, make_dataframe, record, write_tables
from tests.comparing import assert_same_rows

# Each case is (field, value, passes batch validation, passes stream validation).
RULE_CASES = [
    ("title", None, False, True),
    ("title", "", False, False),
    ("title", " ", True, True),
    ("rating", None, False, False),
    ("rating", math.nan, False, False),
    ("rating", 0.0, True, False),
    ("rating", 1.0, True, True),
    ("rating", 10.0, True, True),
    ("rating", 10.01, False, False),
    ("year", None, False, False),
    ("year", 1899, False, False),
    ("year", 1900, True, True),
    ("year", 2025, True, True),
    ("year", 2026, False, False),
    ("vote_count", None, False, False),
    ("vote_count", -1, False, False),
    ("vote_count", 0, True, True),
    ("image", None, True, False),
    ("image", "", False, False),
    ("image", "httpfoo", True, True),
    ("image", "HTTP://a", False, True),
    ("plot", None, True, False),
    ("plot", "", False, False),
    ("plot", "123456789", False, True),
    ("plot", "1234567890", True, True),
    ("plot", "short\n", False, True),
    ("plot", "short\n\n", True, True),
    ("plot", "a\N{LINE SEPARATOR}b", True, True),
    ("plot", "\U0001f30a" * 9 + "\N{PARAGRAPH SEPARATOR}", False, True),
    ("plot", "\U0001f30a" * 10, True, True),
]


def test_batch_and_stream_validate_boundary_values(spark):
    records = make_dataframe(
        spark, RECORD, [record(**{field: value}) for field, value, *_ in RULE_CASES]
    )
    validated_df = validate_records(
        records.withColumn("broken", failing_columns(BATCH_RULES))
    )
    expected = [
        ("" if batch_valid else field, "" if stream_valid else field, stream_valid)
        for field, _, batch_valid, stream_valid in RULE_CASES
    ]
    assert [
        (row.broken, row.reasons, row.is_valid) for row in validated_df.collect()
    ] == expected


def test_decade_truncates_toward_zero(spark):
    decades = {
        1999: 1990,
        2000: 2000,
        9: 0,
        -5: 0,
        -15: -10,
        INT_MIN: -2147483640,
        None: None,
    }
    cleaned_df = clean_and_flag(
        make_dataframe(spark, RECORD, [record(year=year) for year in decades])
    )
    assert {row.year: row.decade for row in cleaned_df.collect()} == decades


def test_cleaning_flags_only_filled_values(spark):
    rows = [
        record(None, rating=math.nan),
        record("", rating=None),
        record("Unknown", rating=-1.0),
    ]
    cleaned_df = clean_and_flag(make_dataframe(spark, RECORD, rows))
    assert_same_rows(
        cleaned_df.select("title", "title_filled", "rating", "rating_filled"),
        [
            ("Unknown", True, 0.0, True),
            ("", False, 0.0, True),
            ("Unknown", False, -1.0, False),
        ],
    )


def test_quality_gate_reports_failed_rules_in_order(spark):
    rows = [
        record(),
        record("", plot="tiny"),
        record(None, year=1800),
        record(None, year=1800),
    ]
    with pytest.raises(QualityGateError) as exc_info:
        require_quality(make_dataframe(spark, RECORD, rows))
    assert str(exc_info.value).splitlines() == [
        "Data quality check failed:",
        "3 rows have null or empty titles.",
        "2 rows have invalid years.",
        "1 rows have very short plot descriptions.",
    ]
    assert (exc_info.value.verdict.rows_read, exc_info.value.verdict.bad_rows) == (4, 3)


def test_max_year_is_configurable(spark):
    future_df = make_dataframe(spark, RECORD, [record(year=2030)])
    assert not evaluate_quality_gate(future_df).first().passed
    assert (
        evaluate_quality_gate(future_df, batch_rules(2030)).first().message
        == "All data quality checks passed."
    )


def test_split_preserves_all_rows_and_valid_rows_pass_quality_gate(spark, awkward):
    records = spark.read.parquet(f"{awkward}/movies.parquet")
    valid_df, invalid_df = split_by_rules(records)
    require_quality(valid_df)
    assert_same_rows(invalid_df.select(*RECORD_FIELDS), records.exceptAll(valid_df))


def test_rules_are_built_from_settings(spark, tmp_path):
    tables_dir = write_tables(
        tmp_path, movies=[record(rating=r) for r in (2.0, 5.0, math.nan, None)]
    )
    settings = {
        "movies": [
            {"kind": "in_range", "column": "rating", "low": 5},
            {"kind": "starts_with", "column": "title", "prefix": "Harbour"},
        ],
        "index_docs": [{"kind": "not_short", "column": "body", "length": 3}],
    }
    assert_same_rows(
        rules_on_any_table(spark, tables_dir, settings),
        [
            ("movies", "rating", 4, 3, False),
            ("movies", "title", 4, 0, False),
            ("index_docs", "body", 0, 0, True),
        ],
    )


def test_suggested_rules_fit_baseline_and_flag_deviations(spark):
    other = record(
        "Up", image="https://posters.example/up.jpg", year=2009, rating=None, plot=None
    )
    baseline_df = make_dataframe(spark, RECORD, [record(plot=""), other])
    suggestions = suggest_rules(baseline_df)
    assert suggestions == [
        {"column": "title", "kind": "non_empty"},
        {"column": "title", "kind": "not_short", "length": 2},
        {"column": "image", "kind": "non_empty"},
        {"column": "image", "kind": "not_short", "length": 30},
        {
            "column": "image",
            "kind": "starts_with",
            "prefix": "https://posters.example/",
        },
        {"column": "year", "kind": "in_range", "low": 1994, "high": 2009},
        {"column": "vote_count", "kind": "in_range", "low": 100, "high": 100},
    ]
    outlier = record(image="https://elsewhere.example/harbour.jpg", year=2010)
    results_df = evaluate_suggested_rules(
        baseline_df.union(make_dataframe(spark, RECORD, [outlier])), suggestions
    )
    assert [json.loads(row.settings) for row in results_df.collect()] == suggestions
    failed_rules_df = results_df.filter("failing_rows > 0").drop("settings")
    assert_same_rows(
        failed_rules_df, [("image", "starts_with", 1, 3), ("year", "in_range", 1, 3)]
    )


def test_suggested_rules_ignore_rare_outliers(spark):
    rows = [
        record(year=1950 + n % 50, plot=["Ten chars!\n", "a\nb"][n % 2])
        for n in range(998)
    ]
    outliers = [record(year=year, image="ftp://x", plot="?") for year in (-15, 20244)]
    df = make_dataframe(spark, RECORD, rows + outliers).select("year", "plot", "image")
    suggested = {
        (rule.pop("column"), rule.pop("kind")): rule for rule in suggest_rules(df)
    }
    assert suggested["year", "in_range"] == {"low": 1950, "high": 1999}
    assert suggested["plot", "not_short"] == {"length": 10}
    assert suggested["image", "starts_with"]["prefix"].startswith(
        "https://posters.example/"
    )


def test_rules_inferred_from_snapshots_are_stricter_than_quality_gate(spark, data_root):
    tables_dir = str(data_root / "sf0.01")
    rules = [
        json.loads(row.settings) for row in suggested_rules(spark, tables_dir).collect()
    ]
    upper_bounds = {
        rule["column"]: rule["high"] for rule in rules if rule["kind"] == "in_range"
    }
    assert upper_bounds["vote_count"] < 10**8 and upper_bounds["rating"] < 10
    results = evaluate_suggested_rules(
        read_table(spark, tables_dir, "movie_snapshots"), rules
    ).collect()
    assert all(row.failing_rows <= 0.01 * row.total_rows for row in results)


def test_unknown_rule_kind_is_rejected():
    with pytest.raises(ValueError, match="choose from non_empty"):
        rule_from_settings({"kind": "unique", "column": "title"})
