"""Query tests using small synthetic datasets with hand-calculated expected results."""

import math

import pytest

from recordflow.catalog import discover_queries
from recordflow.sources.metrics import BATCH_JOB
from tests.building import (
    at,
    day,
    document,
    entry,
    message,
    page,
    push,
    record,
    write_tables,
)
from tests.comparing import assert_same_rows

VALID = "valid_rows_processed"
INVALID = "invalid_rows_processed"


@pytest.fixture
def query(spark, tmp_path):
    return lambda name, **tables: discover_queries()[name](
        spark, write_tables(tmp_path, **tables)
    )


def test_chart_stay_spans_failed_page_and_ends_at_empty_page(query):
    pages = [
        page(1, [entry(""), entry("A"), entry("A")]),
        page(2, html=None),
        page(3, [entry("A")]),
        page(4),
        page(5, [entry(None), entry("A")]),
    ]
    stays_df = query("chart_stays", chart_pages=pages).drop("url", "title", "year")
    assert_same_rows(stays_df, [(1, at(30), at(90), 2, 1), (2, at(150), at(150), 1, 2)])


def test_rating_drift_is_max_distance_between_distributions(query):
    ratings = {
        0: [2.0, 4.0],
        1: [math.nan, 11.0],
        2: [2.0, 2.0, 4.0, 4.0],
        3: [3.0, 5.0, 5.0, 7.0],
    }
    rows = [
        {"snapshot_date": day(n), **record(rating=r)}
        for n in ratings
        for r in ratings[n]
    ]
    assert_same_rows(
        query("rating_drift", movie_snapshots=rows),
        [
            (day(0), 2, 3.0, None, None),
            (day(2), 4, 3.0, day(0), 0.0),
            (day(3), 4, 5.0, day(2), 0.75),
        ],
    )


def test_search_scores_latest_plot_per_movie(query):
    documents = [
        document("old", record("A", plot="murder")),
        document("new", record("A", plot="War, WAR; peace"), minutes=1),
        document("other", record("B", plot="wars")),
    ]
    expected_score = math.log(2) * 2.2 * 2 / (2 + 1.2 * (0.25 + 0.75 * 3 / 2))
    results_df = query("index_search", index_docs=documents)
    assert_same_rows(results_df, [("war", 1, "A", 1994, "new", expected_score)])


def test_similar_titles_match_within_edit_distance_one(query):
    titles = ["Heat 😀", " HEAT  😀", "Heeat 😀", "Heat 2", "Haet 2", "Heat", "Heal"]
    movies = [*map(record, titles), record("Heat 3", year=1995)]
    assert_same_rows(
        query("similar_titles", movies=movies + movies).drop("year"),
        [
            (" HEAT  😀", "Heat 😀", 0),
            (" HEAT  😀", "Heat 2", 1),
            (" HEAT  😀", "Heeat 😀", 1),
            ("Heat 2", "Heat 😀", 1),
            ("Heat 😀", "Heeat 😀", 1),
        ],
    )


def test_schema_drift_reports_observed_keys_and_types(query):
    payloads = [
        '{"year": 1, "year": "1", "Tags": []}',
        '{"year": "\\""}',
        "{}",
        '{"a": "1',
        None,
    ]
    messages = [message(index, payload) for index, payload in enumerate(payloads)]
    assert_same_rows(
        query("message_schema_drift", movie_messages=messages),
        [
            ("year", "string", True, 2, at(0), at(1)),
            ("Tags", "array", False, 1, at(0), at(0)),
            ("", "unreadable", False, 2, at(3), at(4)),
        ],
    )


def test_counter_reset_is_detected_only_when_value_decreases(query):
    pushes = [
        push(n, VALID, value) for n, value in enumerate([5, 5, math.nan, 9, 2, -1, 4])
    ]
    totals_df = query("counter_lifetime_totals", metric_pushes=pushes * 2).drop(
        "instance", "metric"
    )
    assert_same_rows(
        totals_df, [(1, at(0), at(3), 3, 9.0, 9.0), (2, at(4), at(6), 2, 4.0, 13.0)]
    )


def test_alert_fires_above_20_percent_invalid_and_ends_at_hour_without_data(query):
    totals = {0: (80, 20), 1: (90, 30), 2: (120, 40), 4: (120, 1)}
    pushes = [
        push(hour, VALID, valid, 60 * hour) for hour, (valid, _) in totals.items()
    ]
    pushes += [
        push(hour, INVALID, invalid, 60 * hour) for hour, (_, invalid) in totals.items()
    ]
    assert_same_rows(
        query("invalid_share_alerts", metric_pushes=pushes).drop("instance"),
        [(at(60), at(180), 2, 40.0, 20.0, 0.5), (at(240), at(300), 1, 0.0, 1.0, 1.0)],
    )


def test_write_losses_reconcile_processed_rows_with_index_growth(query):
    counts = [
        push(minute, VALID, value)
        for minute, value in {10: 7, 15: 57, 20: 5, 40: 9}.items()
    ]
    index_sizes = [
        push(100 + i, "stream_valid_rows_total", size, minute, job=BATCH_JOB)
        for i, (minute, size) in enumerate([(10, 100), (15, 0), (20, 140), (20, 130)])
    ]
    assert_same_rows(
        query("index_write_losses", metric_pushes=counts + index_sizes).drop(
            "instance"
        ),
        [
            (102, at(10), at(20), 40.0, 55.0, 15.0),
            (103, at(20), at(20), -10.0, 0.0, 10.0),
        ],
    )


def test_chart_is_indexed_daily_until_replaced_by_later_page(query):
    pages = [
        page(1, [entry("A"), entry("A")]),
        page(50, html=None),
        page(200, [entry("A"), entry("B", year=1800)]),
    ]
    results_df = query("continuous_ingest_daily_batch", chart_pages=pages)
    counts_df = results_df.select(
        "title", "table_rows", "snapshot_rows", "messages", "batch_docs"
    )
    assert_same_rows(counts_df, [("A", 1, 1, 3, 4), ("B", 1, 1, 1, 0)])


def test_daily_run_counts_messages_received_before_midnight_cutoff(query):
    titles = ["A", "", "A"]
    runs_df = query(
        "stream_and_batch_shared_indexes",
        index_docs=[
            document("s", "{"),
            document("b", "{", "movies_batch"),
            document("x", "", "x"),
        ],
        movie_messages=[message(-1, record()), message(0, record()), message(1, None)],
        movie_snapshots=[
            {"snapshot_date": day(n), **record(titles[n])} for n in range(3)
        ],
    )
    expected = [
        (day(0), 1, True, 2, 2),
        (day(1), 1, False, 2, None),
        (day(2), 1, True, 3, 3),
    ]
    assert_same_rows(runs_df, expected)
