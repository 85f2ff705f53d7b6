"""Tests for the results and idempotency of maintenance jobs that modify stored state.

The malformed documents and messages are synthetic test data.
"""

import json
import math
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col, concat_ws, substring_index

from recordflow.functions.times import HOUR
from recordflow.indexes.film_index import FilmIndex
from recordflow.indexes.upkeep import (
    compact_indexes,
    expire_documents,
    get_index_sizes,
    open_removed_documents_table,
    revalidate_indexes,
)
from recordflow.messages.quarantine import (
    open_message_quarantine,
    quarantine_rows,
    replay_repairable,
)
from recordflow.messages.queries import records_sorted_by_rating
from recordflow.monitoring.gateway import (
    apply_pushes,
    exposition_lines,
    write_exposition,
)
from recordflow.monitoring.queries import metrics_exposition
from recordflow.operators.snapshot_days import snapshot_dates, snapshot_on
from recordflow.operators.validation import validate_messages, valid_messages
from recordflow.plans.drills import PlannedStop, stop
from recordflow.schemas import INDEX_DOCUMENT, MESSAGE, METRIC_PUSH, PAGE
from recordflow.snapshots.history import FilmHistory
from recordflow.sources.document_index import FolderIndex, IndexCatalog, IndexSnapshot
from recordflow.sources.folder_table import FolderTable
from recordflow.sources.tables import read_table
from recordflow.sources.topics import FolderTopic
from recordflow.streaming.republish import REPUBLISHED_KEY, republish
from tests.awkward_tables import EDGE_CASE_TABLES
from tests.building import document, entry, make_dataframe, message, page, push, record
from tests.comparing import assert_matches_spec, assert_same_rows, spec_rows


def create_index_catalog(spark, base_dir, documents) -> IndexCatalog:
    catalog = IndexCatalog(spark, f"{base_dir}/indexes")
    catalog.load(make_dataframe(spark, INDEX_DOCUMENT, documents))
    return catalog


def test_compaction_keeps_earliest_duplicate_per_index(spark, tmp_path):
    reordered_body = json.dumps(record(decade=1), sort_keys=True, indent=1)
    documents = [
        document("late", record(), minutes=5),
        document("b", record()),
        document("B", reordered_body),
        document("other-index", record(), "movies_batch"),
    ]
    catalog = create_index_catalog(spark, tmp_path, documents)
    for copies in (3, 1):
        deduplicated_df = compact_indexes(catalog).select("doc_id", "copies")
        assert_same_rows(deduplicated_df, [("B", copies), ("other-index", 1)])
    assert_same_rows(
        catalog["movies_stream"].read().select("body"), [(reordered_body,)]
    )


def test_revalidation_corrects_decades_and_quarantines_invalid_documents(
    spark, tmp_path
):
    documents = [
        document("right", record(decade=1990)),
        document("wrong", record(decade=1980, note={"decade": 1})),
        document("untitled", record(None)),
        document("quoted", record(year="1994")),
    ]
    catalog = create_index_catalog(spark, tmp_path, documents)
    quarantine = open_removed_documents_table(spark, f"{tmp_path}/quarantine")
    assert [revalidate_indexes(catalog, quarantine).count() for _ in range(2)] == [3, 0]
    assert quarantine.read().toArrow().to_pylist() == documents[3:]
    stored_rows = catalog["movies_stream"].read().collect()
    assert {row.doc_id: json.loads(row.body) for row in stored_rows} == {
        "right": record(decade=1990),
        "wrong": record(decade=1990, note={"decade": 1}),
        "untitled": record(None, decade=1990),
    }


@pytest.mark.parametrize("job", [compact_indexes, revalidate_indexes])
def test_maintenance_is_idempotent_on_edge_case_documents(spark, tmp_path, job):
    catalog = create_index_catalog(spark, tmp_path, EDGE_CASE_TABLES["index_docs"])
    extra_args = (
        [open_removed_documents_table(spark, f"{tmp_path}/out")]
        if job is revalidate_indexes
        else []
    )
    states = []
    for _ in range(2):
        job(catalog, *extra_args)
        states.append(
            [row for name in catalog.names() for row in catalog[name].read().collect()]
        )
    assert_same_rows(*states)


def test_spark_job_count_does_not_grow_with_index_count(spark, tmp_path):
    sc = spark.sparkContext

    def count_spark_jobs(num_indexes):
        names = [f"films/{n} ü" for n in range(num_indexes)]
        documents = [
            document(doc_id, record(), name) for name in names for doc_id in "ab"
        ]
        catalog = create_index_catalog(spark, tmp_path / str(num_indexes), documents)
        sc.setLocalProperty("spark.jobGroup.id", f"upkeep-{num_indexes}")
        compact_indexes(catalog)
        sizes = get_index_sizes(catalog)
        sc.setLocalProperty("spark.jobGroup.id", None)
        assert_same_rows(
            sizes.drop("last_indexed_at"), [(name, True, 1) for name in names]
        )
        return len(sc.statusTracker().getJobIdsForGroup(f"upkeep-{num_indexes}"))

    assert 0 < count_spark_jobs(12) <= count_spark_jobs(2)


def test_revalidation_can_empty_an_index_and_does_not_rewrite_valid_indexes(
    spark, tmp_path
):
    documents = [
        document("a", record(decade=1990)),
        document("a", record(None), "movies_batch"),
    ]
    catalog = create_index_catalog(spark, tmp_path, documents)
    commits_before = catalog["movies_stream"].commits()
    revalidate_indexes(
        catalog, open_removed_documents_table(spark, f"{tmp_path}/quarantine")
    )
    sizes = get_index_sizes(catalog).drop("last_indexed_at")
    assert_same_rows(sizes, [("movies_batch", True, 0), ("movies_stream", True, 1)])
    assert catalog["movies_stream"].commits() == commits_before


def test_corrupt_index_is_reported_and_other_indexes_are_counted(spark, tmp_path):
    catalog = create_index_catalog(
        spark, tmp_path, [document("1", record(), name) for name in "abc"]
    )
    for file in Path(catalog["b"].path).rglob("*.parquet"):
        file.write_bytes(b"damaged")
    sizes = get_index_sizes(catalog, expected=["absent"]).drop("last_indexed_at")
    assert_same_rows(
        sizes, [("a", True, 1), ("b", False, 0), ("c", True, 1), ("absent", False, 0)]
    )


def test_rewrite_preserves_documents_appended_after_snapshot(spark, tmp_path):
    catalog = create_index_catalog(
        spark, tmp_path, [document(doc_id, record()) for doc_id in "ab"]
    )
    snapshot = IndexSnapshot(catalog)
    create_index_catalog(spark, tmp_path, [document("c", record())])
    snapshot.replace(snapshot.read().filter("doc_id != 'a'"))
    assert_same_rows(catalog["movies_stream"].read().select("doc_id"), [("b",), ("c",)])


def test_lost_records_are_republished_exactly_once(spark, tmp_path):
    pages = make_dataframe(
        spark, PAGE, [page(1, [entry("A"), entry("B"), entry("B")]), page(2, [entry()])]
    )
    topic = FolderTopic(spark, str(tmp_path))

    def run_republish(positions, target_topic=topic):
        lost_keys_df = make_dataframe(
            spark, REPUBLISHED_KEY, [{"page_id": 1, "position": n} for n in positions]
        )
        republish(
            pages,
            lost_keys_df,
            Mock(publish=target_topic.publish, read=stop),
            f"{tmp_path}/ledger",
        )

    fails_before_publish = Mock(publish=stop)
    fails_after_publish = Mock(publish=lambda *args: stop(topic.publish(*args)))
    for failing_topic in (fails_before_publish, fails_after_publish):
        with pytest.raises(PlannedStop):
            run_republish([2], failing_topic)
    for positions in ([2], [2, 3], [2, 3]):
        run_republish(positions)
    assert [json.loads(row.value) for row in topic.read().collect()] == [
        record("B")
    ] * 2


def test_expiry_archives_old_documents_and_retains_latest_per_film(
    spark, tmp_path, monkeypatch
):
    documents = [
        document("superseded", record()),
        document("unreadable", "{", minutes=-600),
        document("only-one", record("Other")),
        document("just-in-time", record(), minutes=1),
        document("newest", record(), minutes=61),
    ]
    catalog = create_index_catalog(spark, tmp_path, documents)
    archive = open_removed_documents_table(spark, f"{tmp_path}/archive")
    with monkeypatch.context() as patch, pytest.raises(PlannedStop):
        patch.setattr(FolderIndex, "replace_files", lambda *_, **__: stop())
        expire_documents(catalog, archive, 2 * HOUR)
    assert [expire_documents(catalog, archive, HOUR).count() for _ in range(2)] == [
        2,
        0,
    ]
    assert_same_rows(archive.read(), documents[:2])
    retained_df = catalog["movies_stream"].read().select("doc_id")
    assert_same_rows(retained_df, [(row["doc_id"],) for row in documents[2:]])


def test_index_upsert_is_idempotent(spark, tmp_path, awkward):
    index = FilmIndex(spark, str(tmp_path))
    index.seed(
        read_table(spark, awkward, "index_docs").filter("index_name = 'movies_stream'")
    )
    for _ in range(2):
        index.merge(valid_messages(read_table(spark, awkward, "movie_messages")))
    assert_matches_spec(index.read(), "index_upsert", awkward)


def test_interrupted_replay_does_not_index_duplicates(spark, tmp_path, monkeypatch):
    messages = [
        message(1, record(year="1994")),
        message(2, record(year="1994")),
        message(3, "{"),
    ]
    quarantine = open_message_quarantine(spark, f"{tmp_path}/quarantine")
    quarantine.append(
        quarantine_rows(validate_messages(make_dataframe(spark, MESSAGE, messages)))
    )
    index = FolderIndex(spark, f"{tmp_path}/index")
    with monkeypatch.context() as patch, pytest.raises(PlannedStop):
        patch.setattr(quarantine, "replace", lambda *_, **__: stop())
        replay_repairable(quarantine, index)
    for _ in range(2):
        replay_repairable(quarantine, index)
    assert_same_rows(index.read().select("message_id"), [(1,), (2,)])
    assert_same_rows(quarantine.read().select("message_id", "value"), [(3, b"{")])


def test_incremental_history_merge_matches_backfill(spark, tmp_path, awkward):
    snapshots = read_table(spark, awkward, "movie_snapshots")
    dates = snapshot_dates(snapshots)
    history = FilmHistory(spark, str(tmp_path))
    for day in [*dates, dates[-1]]:
        history.merge(snapshot_on(snapshots, day), day)
    assert_matches_spec(history.read(), "film_history", awkward)
    with pytest.raises(ValueError, match="Can't merge"):
        history.merge(snapshot_on(snapshots, dates[0]), dates[0])


@pytest.mark.usefixtures("as_on_a_cluster")
def test_sorted_export_is_written_in_position_order(spark, awkward):
    export_df = records_sorted_by_rating(spark, awkward)
    stored_rows = export_df.orderBy(
        "_metadata.file_name", "_metadata.row_index"
    ).collect()
    assert len(export_df.inputFiles()) > 1
    assert [row.position for row in stored_rows] == list(range(1, len(stored_rows) + 1))
    assert stored_rows == sorted(
        stored_rows, key=lambda row: (-row.rating, row.message_id)
    )


def test_newer_push_replaces_stored_metrics_and_late_push_is_ignored(spark, tmp_path):
    state_table = FolderTable(spark, str(tmp_path), METRIC_PUSH)
    for pushes in (
        [push(2, "a", 1), push(2, "b", 1)],
        [push(3, "a", 2)],
        [push(1, "c", 9)],
    ):
        apply_pushes(state_table, make_dataframe(spark, METRIC_PUSH, pushes))
    assert_same_rows(state_table.read().select("metric", "value"), [("a", 2.0)])


def test_exposition_lines_are_escaped_and_values_round_trip(spark, awkward):
    def escape(text, escape_quotes=True):
        text = text.replace("\\", "\\\\").replace("\n", "\\n")
        return text.replace('"', '\\"') if escape_quotes else text

    expected = []
    for row in spec_rows("gateway_state", awkward):
        name = row["metric"]
        metric_type = row["type"] or "untyped"
        help_text = row["help"]
        name = (
            f"{name.removesuffix('_total')}_total" if metric_type == "counter" else name
        )
        series = f'{name}{{instance="{escape(row["instance"])}",job="{row["job"]}"}}'
        help_line = (
            help_text and f"# HELP {name} {escape(help_text, escape_quotes=False)}"
        )
        expected.append(
            (help_line, f"# TYPE {name} {metric_type}", series, row["value"], True)
        )
    lines = metrics_exposition(spark, awkward)
    sample_value = substring_index("sample_line", " ", -1)
    is_well_formed = concat_ws(" ", "series", sample_value) == col("sample_line")
    actual_df = lines.select(
        "help_line", "type_line", "series", sample_value.cast("double"), is_well_formed
    )
    assert_same_rows(actual_df, expected)


def test_exposition_file_has_one_header_per_metric(spark, tmp_path):
    pushes = [
        push(1, "rows", math.inf, instance="b"),
        push(2, "rows", math.nan, instance="a", help=None),
        push(3, "age", -math.inf, type=None, help=None, job="é"),
    ]
    exposition_table = write_exposition(
        exposition_lines(make_dataframe(spark, METRIC_PUSH, pushes)), str(tmp_path)
    )
    files = sorted(Path(exposition_table.folders()[0]).glob("part-*"))
    assert "".join(file.read_text("utf-8") for file in files).splitlines() == [
        "# TYPE age untyped",
        'age{instance="site-1",job="é"} -Inf',
        "# HELP rows_total Rows so far",
        "# TYPE rows_total counter",
        'rows_total{instance="a",job="spark_stream_job"} NaN',
        'rows_total{instance="b",job="spark_stream_job"} +Inf',
    ]
