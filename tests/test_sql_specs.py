"""Check that each query with a SQL spec returns the same rows as its spec."""

import pytest

from recordflow.catalog import discover_queries
from recordflow.sql_specs import has_sql_spec
from tests.comparing import assert_matches_spec, spec_rows

QUERIES = discover_queries()
QUERIES_WITH_SQL_SPEC = sorted(filter(has_sql_spec, QUERIES))
FILM_TABLE_QUERIES = [
    name for name in QUERIES_WITH_SQL_SPEC if name != "rules_on_any_table"
]
# Queries that switch execution plans for skewed keys or large lookup tables.
ADAPTIVE_QUERIES = (
    "chart_rank_moves",
    "chart_stays",
    "counter_lifetime_totals",
    "counter_throughput_hourly",
    "film_identity_clusters",
    "frozen_charts",
    "index_write_losses",
    "ingest_outages",
    "log_offset_gaps",
    "message_snapshot_asof",
    "pages_to_batch_index",
    "publish_changed_records",
    "rating_drift",
    "repair_from_snapshots",
    "scrape_count_drops",
    "similar_titles",
    "stream_delivery_audit",
    "stream_table_check",
    "vote_count_regressions",
)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL_SPEC)
def test_matches_spec_on_sample_tables(spark, data_root, name):
    tables_dir = str(data_root / "sf0.01")
    assert_matches_spec(QUERIES[name](spark, tables_dir), name, tables_dir)


@pytest.mark.parametrize("name", FILM_TABLE_QUERIES)
def test_matches_spec_on_edge_case_tables(spark, awkward, name):
    assert spec_rows(name, awkward), "The tables give this query nothing to find"
    assert_matches_spec(QUERIES[name](spark, awkward), name, awkward)


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("name", ADAPTIVE_QUERIES)
def test_matches_spec_with_hot_keys_split(spark, awkward, name):
    assert_matches_spec(QUERIES[name](spark, awkward), name, awkward)


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - {"rules_on_any_table"}))
def test_handles_empty_tables(spark, empty, name):
    result = QUERIES[name](spark, empty)
    if has_sql_spec(name):
        assert_matches_spec(result, name, empty)
    elif name == "model_evaluation":
        assert [(row.train_rows, row.result) for row in result.collect()] == [
            (0, None)
        ] * 2
    else:
        assert result.collect() == []
