"""Tests for the physical plan properties that determine how the jobs scale."""

import re

import pytest

from recordflow.catalog import discover_queries
from recordflow.operators.extraction import good_pages, page_records, parse_pages
from recordflow.operators.skew import repeated_lookup
from recordflow.operators.validation import valid_messages
from recordflow.sources.tables import read_table


@pytest.fixture
def plan_of(capsys, set_conf):
    set_conf("spark.sql.maxMetadataStringLength", 1000)

    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


def test_messages_are_parsed_once_and_validated_without_shuffle(
    spark, awkward, plan_of
):
    messages_df = read_table(spark, awkward, "movie_messages")
    plan = plan_of(
        valid_messages(messages_df).filter("log_partition = 1").select("title")
    )
    assert (
        len(re.findall(r"from_json\([^\n]*?StructField\(year,IntegerType", plan)) == 1
    )
    assert "EqualTo(log_partition,1)" in plan
    assert not re.search("Exchange|Sort|Python", plan)


def test_page_extraction_runs_regex_once_without_shuffle(spark, awkward, plan_of):
    pages_df = read_table(spark, awkward, "chart_pages")
    plan = plan_of(page_records(good_pages(parse_pages(pages_df))))
    assert plan.count("regexp_extract_all") == 1
    assert "ReadSchema: struct<html:string>" in plan
    assert not re.search("Exchange|Sort|Python", plan)


@pytest.mark.parametrize(
    ("name", "scans", "shuffles", "pushed_down"),
    [
        ("quality_report", 1, 1, ""),
        ("rule_set_agreement", 1, 1, ""),
        ("column_profile", 1, 2, ""),
        ("top_rated_per_decade", 1, 2, "GreaterThanOrEqual(year,1900)"),
        ("vote_momentum", 1, 2, "GreaterThanOrEqual(vote_count,0)"),
        ("table_snapshot_difference", 2, 2, "EqualTo(snapshot_date,"),
    ],
)
def test_report_scans_shuffles_and_pushdown(
    spark, awkward, plan_of, name, scans, shuffles, pushed_down
):
    plan = plan_of(discover_queries()[name](spark, awkward))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (scans, shuffles)
    assert pushed_down in plan


def test_top_n_applies_partial_limit_before_shuffle(spark, awkward, plan_of):
    plan = plan_of(discover_queries()["top_rated_per_decade"](spark, awkward))
    assert re.search(r"WindowGroupLimit.*Partial", plan)


def test_repeated_lookup_shuffles_only_the_lookup_table(spark, plan_of):
    df = spark.range(100).selectExpr("id % 7 AS key", "id AS other")
    with repeated_lookup(df, ["key"], ["other"], small_table=False) as join:
        plan = plan_of(join(spark.range(7).selectExpr("id AS key", "id AS value")))
    assert plan.count("ENSURE_REQUIREMENTS") == 1 and "InMemoryTableScan" in plan
