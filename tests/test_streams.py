"""Tests for streaming jobs across micro-batches, restarts, failures and out-of-order data.

The malformed messages are synthetic test data.
"""

from dataclasses import replace
from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException

from recordflow.operators.codec import decode_documents
from recordflow.plans.drills import stop
from recordflow.schemas import (
    DOCUMENT_FIELDS,
    MESSAGE,
    PAGE,
    RECORD_FIELDS,
    STREAM_DOCUMENT_BODY,
)
from recordflow.sources.document_index import FolderIndex
from recordflow.sources.tables import read_table, stream_files, stream_in_micro_batches
from recordflow.streaming.activity import PublishSessions, ValidityTrend
from recordflow.streaming.chart_refresh import ChartOutputs, start_chart_refresh
from recordflow.streaming.dedup import start_dedup_index
from recordflow.streaming.delivery_audit import DeliveryAudit
from recordflow.streaming.drills import run_with_restart
from recordflow.streaming.film_state import FilmState, TopRatedChart
from recordflow.streaming.stream_job import StreamOutputs, start_stream_job
from recordflow.streaming.table_check import TableCheck
from tests.awkward_tables import EDGE_CASE_TABLES
from tests.building import add_file, day, entry, message, page, record
from tests.comparing import assert_matches_spec, assert_same_rows, spec_rows

MESSAGES = EDGE_CASE_TABLES["movie_messages"]
PAGES = EDGE_CASE_TABLES["chart_pages"]


@pytest.fixture
def arrive(spark, tmp_path):
    """Return a helper that appends rows to a file source and reopens the stream, as on restart."""

    def append_and_open_stream(rows, schema=MESSAGE):
        source_dir = tmp_path / ("pages" if schema == PAGE else "messages")
        add_file(source_dir, schema, rows)
        return stream_files(spark, str(source_dir), schema)

    return append_and_open_stream


@pytest.fixture
def root(tmp_path) -> str:
    return f"{tmp_path}/outputs"


def counters(outputs) -> tuple[float, float]:
    values = dict(outputs.metrics.read().select("metric", "value").collect())
    return values["valid_rows_processed"], values["invalid_rows_processed"]


@pytest.mark.parametrize(
    ("view", "name"),
    [
        (FilmState, "stream_film_state"),
        (TopRatedChart, "stream_top_rated"),
        (ValidityTrend, "stream_validity_trend"),
        (PublishSessions, "stream_publish_sessions"),
    ],
)
def test_streaming_views_resume_after_restarts(arrive, root, awkward, view, name):
    for batch in (MESSAGES[:30], MESSAGES[30:450], MESSAGES[450:]):
        streaming_view = view(arrive(batch), root)
        streaming_view.start().awaitTermination()
    assert_matches_spec(streaming_view.read(), name, awkward)


def test_table_check_resumes_after_restart(spark, arrive, root, awkward):
    for batch in (MESSAGES[:200], MESSAGES[200:]):
        check = TableCheck(arrive(batch), read_table(spark, awkward, "movies"), root)
        check.start().awaitTermination()
    assert_matches_spec(check.read(), "stream_table_check", awkward)


def test_delivery_audit_handles_either_stream_arriving_first(arrive, root, awkward):
    sorted_messages = sorted(MESSAGES, key=lambda row: row["sent_at"])
    early = sorted_messages[:140]
    middle = sorted_messages[140:180]
    late = sorted_messages[180:]
    for pages, messages in (
        (PAGES[:60], []),
        ([], late),
        (PAGES[60:], early),
        ([], middle),
    ):
        audit = DeliveryAudit(arrive(pages, PAGE), arrive(messages), root)
        audit.start().awaitTermination()
    assert_matches_spec(audit.read(), "stream_delivery_audit", awkward)


def test_deduplication_state_is_recovered_after_failure(spark, arrive, root, awkward):
    index = FolderIndex(spark, f"{root}/index")
    checkpoint = f"{root}/checkpoint"
    start_dedup_index(arrive(MESSAGES[:200]), index, checkpoint).awaitTermination()
    with pytest.raises(StreamingQueryException):
        start_dedup_index(
            arrive(MESSAGES), Mock(append=stop), checkpoint
        ).awaitTermination()
    start_dedup_index(arrive(MESSAGES), index, checkpoint).awaitTermination()
    documents = decode_documents(index.read(), STREAM_DOCUMENT_BODY)
    assert_matches_spec(
        documents.select(*DOCUMENT_FIELDS), "stream_dedup_index", awkward
    )


def test_chart_refresh_matches_spec_and_publishes_once_with_late_pages_and_replay(
    spark, arrive, root, awkward
):
    outputs = ChartOutputs.in_folder(spark, root)
    checkpoint = f"{root}/checkpoint"
    failing_outputs = replace(outputs, metrics=Mock(push=stop))
    with pytest.raises(StreamingQueryException):
        start_chart_refresh(
            arrive(PAGES[:70], PAGE), failing_outputs, checkpoint
        ).awaitTermination()
    start_chart_refresh(
        arrive(PAGES[70:], PAGE), outputs, checkpoint
    ).awaitTermination()

    assert_matches_spec(outputs.records(), "ingest_refresh_runs", awkward)
    for refreshed_table in (outputs.table, outputs.snapshot):
        assert_same_rows(
            refreshed_table.read(), outputs.records().select(*RECORD_FIELDS)
        )
    assert outputs.topic.read().count() == len(spec_rows("page_records", awkward))
    assert outputs.quarantine.read().count() == len(PAGES) - len(
        spec_rows("good_pages", awkward)
    )


def test_chart_as_of_date_handles_out_of_order_pages(spark, arrive, root):
    outputs = ChartOutputs.in_folder(spark, root)
    first_day = [
        page(2, [entry("Evening")]),
        page(1, [entry("Morning")]),
        page(3, html=None),
    ]
    for pages in (
        [page(100, [entry("Third day")]), first_day[0]],
        [*first_day[1:], page(150)],
    ):
        start_chart_refresh(
            arrive(pages, PAGE), outputs, f"{root}/checkpoint"
        ).awaitTermination()
    assert outputs.days() == [day(0), day(2), day(3)]
    as_of_df = outputs.records_on([day(n) for n in range(4)]).select(
        "snapshot_date", "title"
    )
    assert_same_rows(
        as_of_df, [(day(0), "Evening"), (day(1), "Evening"), (day(2), "Third day")]
    )


def test_stream_logs_schema_on_start(spark, arrive, root, caplog):
    caplog.set_level("INFO", "recordflow")
    start_stream_job(
        arrive([]), StreamOutputs.in_folder(spark, root), root
    ).awaitTermination()
    assert " |-- rating: float" in caplog.text and " |-- decade: integer" in caplog.text


def test_film_reenters_chart_when_another_rating_drops(arrive, root):
    steps = [
        ({"A": 9.1, "B": 8.1, "C": 7.1}, ["A", "B"]),
        ({"D": 8.5, "E": 2.0}, ["A", "D"]),
        ({"A": 1.0}, ["D", "B"]),
        ({"B": 3.0, "D": 3.0}, ["C", "B"]),
    ]
    for step, (ratings, expected) in enumerate(steps):
        messages = [
            message(step, record(title, rating=rating))
            for title, rating in ratings.items()
        ]
        chart = TopRatedChart(arrive(messages), root, size=2)
        chart.start().awaitTermination()
        assert [row.title for row in chart.read().orderBy("rank").collect()] == expected


def test_late_message_merges_two_sessions(arrive, root):
    for minutes, expected in (([0, 20, 30.01], [1, 1, 1]), ([10], [3, 1])):
        sessions = PublishSessions(
            arrive([message(1, None, minute) for minute in minutes]), root
        )
        sessions.start().awaitTermination()
        assert [
            row.messages for row in sessions.read().sort("first_sent_at").collect()
        ] == expected


def test_micro_batch_is_replayed_after_write_failure(spark, arrive, root):
    outputs = StreamOutputs.in_folder(spark, root)
    checkpoint = f"{root}/checkpoint"
    messages = arrive([message(1, record()), message(2, record()), message(3, "{")])
    failing_outputs = replace(outputs, index=Mock(append=stop))
    with pytest.raises(StreamingQueryException):
        start_stream_job(messages, failing_outputs, checkpoint).awaitTermination()
    assert outputs.metrics.read().isEmpty()

    start_stream_job(messages, outputs, checkpoint).awaitTermination()
    assert (
        (outputs.index.count(), outputs.quarantine.read().count())
        == counters(outputs)
        == (2, 1)
    )


def test_running_stream_processes_new_messages_and_skips_empty_batches(
    spark, arrive, root
):
    outputs = StreamOutputs.in_folder(spark, root)
    query = start_stream_job(
        arrive([]), outputs, f"{root}/checkpoint", "100 milliseconds"
    )
    try:
        for rows in ([], [message(1, record())], [message(2, None)]):
            arrive(rows)
            query.processAllAvailable()
    finally:
        query.stop()
    assert (outputs.counts.read().count(), counters(outputs)) == (2, (1, 1))


def test_counters_persist_across_restart(spark, root, awkward):
    outputs = run_with_restart(
        stream_in_micro_batches(spark, awkward, "movie_messages", 3), root
    )
    valid_count = len(spec_rows("valid_messages", awkward))
    assert outputs.counts.read().count() >= 3
    assert counters(outputs) == (valid_count, len(MESSAGES) - valid_count)
    assert outputs.index.read().select("doc_id").distinct().count() == valid_count
