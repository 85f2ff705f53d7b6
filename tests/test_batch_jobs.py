"""Tests for all ingest and daily batch job outputs, including after retries and failures."""

from dataclasses import replace
from unittest.mock import Mock

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import udf

from recordflow.operators.cleaning import with_decade
from recordflow.operators.codec import decode_documents, decode_messages
from recordflow.operators.gate import QualityGateError
from recordflow.plans.batch import (
    SOURCE_VIEW,
    BatchOutputs,
    index_records,
    reset_failed_dates,
    run_batch,
    run_charts,
    run_dates,
)
from recordflow.plans.drills import PlannedStop, run_dates_with_restart, stop
from recordflow.plans.ingest import IngestError, IngestOutputs, IngestResult, run_ingest
from recordflow.schemas import PAGE, RECORD, RECORD_FIELDS, SNAPSHOT
from tests.building import day, entry, make_dataframe, page, record
from tests.comparing import assert_same_rows

RECORDS = [record(), record(), record(None, image=None, year=1800)]
GOOD_PAGE = page(1, [entry(**fields) for fields in RECORDS])
FAULTY_PAGE = page(2, [entry("Fine"), entry(year="TBA")])


@pytest.fixture
def ingested(spark, tmp_path) -> IngestOutputs:
    return IngestOutputs.in_folder(spark, str(tmp_path))


@pytest.fixture
def outputs(spark, tmp_path) -> BatchOutputs:
    return BatchOutputs.in_folder(spark, str(tmp_path))


class FakeSearchIndex(dict):
    """In-memory, non-transactional search index that upserts documents by ID."""

    def append(self, df, label=""):
        self.update(df.select("doc_id", "body").collect())

    def count(self):
        return len(self)


def read_pushed_metrics(outputs) -> dict[str, float]:
    return dict(outputs.metrics.read().select("metric", "value").collect())


def snapshots(spark, *daily_records: list[dict]):
    rows = [
        {"snapshot_date": day(n), **row}
        for n, records in enumerate(daily_records)
        for row in records
    ]
    return make_dataframe(spark, SNAPSHOT, rows)


def test_second_ingest_overwrites_table_and_republishes(spark, ingested):
    pages_df = make_dataframe(spark, PAGE, [GOOD_PAGE, FAULTY_PAGE])
    for run_id in ("first", "second", "second"):
        assert run_ingest(pages_df, ingested, run_id) == IngestResult(1, 1, 3)
    assert_same_rows(ingested.table.read(), RECORDS)
    assert_same_rows(ingested.snapshot.read(), RECORDS)
    published_df = decode_messages(ingested.topic.read(), RECORD)
    assert_same_rows(published_df.select(*RECORD_FIELDS), RECORDS * 2)
    quarantined_df = ingested.quarantine.read().select("html", "reason")
    assert_same_rows(quarantined_df, [(FAULTY_PAGE["html"], "faulty_entries")] * 2)
    assert read_pushed_metrics(ingested) == {"scraped_records_total": 3}


@pytest.mark.parametrize("earlier_runs", [0, 1])
def test_ingest_without_valid_pages_writes_empty_outputs_and_reports_zero(
    spark, ingested, earlier_runs
):
    for _ in range(earlier_runs):
        run_ingest(make_dataframe(spark, PAGE, [GOOD_PAGE]), ingested)
    assert run_ingest(
        make_dataframe(spark, PAGE, [FAULTY_PAGE]), ingested
    ) == IngestResult(0, 1, 0)
    for output in (ingested.table, ingested.snapshot):
        assert output.exists() and output.read().isEmpty()
    assert read_pushed_metrics(ingested) == {"scraped_records_total": 0}


def test_keep_on_outage_and_strict_mode_preserve_table_on_failure(spark, ingested):
    run_ingest(make_dataframe(spark, PAGE, [GOOD_PAGE]), ingested)
    with pytest.raises(IngestError):
        run_ingest(
            make_dataframe(spark, PAGE, [page(3, html=None)]),
            ingested,
            keep_on_outage=True,
        )
    with pytest.raises(IngestError):
        run_ingest(
            make_dataframe(spark, PAGE, [page(4), FAULTY_PAGE]), ingested, strict=True
        )
    assert_same_rows(ingested.table.read(), RECORDS)
    assert_same_rows(ingested.quarantine.read().select("page_id"), [(2,), (3,)])


def test_task_retries_do_not_lose_or_duplicate_records(spark, ingested, outputs):
    @udf("boolean")
    def flaky_filter(page_id):
        if page_id % 5 == 4 and TaskContext.get().attemptNumber() == 0:
            raise OSError("Stands in for a lost executor")
        return True

    pages_df = make_dataframe(
        spark, PAGE, [page(n, [entry(f"Film {n}", vote_count=n)]) for n in range(20)]
    )
    assert run_ingest(
        pages_df.filter(flaky_filter("page_id")), ingested
    ) == IngestResult(20, 0, 20)
    run_batch(ingested.table.read().filter(flaky_filter("vote_count")), outputs)
    titles_df = decode_documents(outputs.index.read()).select("title")
    assert_same_rows(titles_df, [(f"Film {n}",) for n in range(20)])


def test_record_count_is_pushed_only_after_topic_publish(spark, ingested):
    with pytest.raises(PlannedStop):
        run_ingest(
            make_dataframe(spark, PAGE, [GOOD_PAGE]),
            replace(ingested, topic=Mock(publish=stop)),
        )
    assert read_pushed_metrics(ingested) == {}


def test_valid_table_is_indexed_once_per_run(spark, outputs):
    valid_records = [record(), record(), record(image=None, plot=None, rating=0.0)]
    runs = [
        run_batch(make_dataframe(spark, RECORD, valid_records), outputs, run_id=run_id)
        for run_id in "aab"
    ]
    assert [run.docs_indexed for run in runs] == [3, 0, 3]
    docs_df = decode_documents(outputs.index.read())
    assert_same_rows(docs_df.select(*RECORD_FIELDS), valid_records * 2)
    assert docs_df.filter("decade = 1990").select("doc_id").distinct().count() == 6
    assert spark.table(SOURCE_VIEW).count() == 3
    assert read_pushed_metrics(outputs) == {
        "spark_batch_success": 1,
        "stream_valid_rows_total": 0,
    }


def test_single_invalid_row_blocks_indexing_of_entire_table(spark, outputs):
    with pytest.raises(QualityGateError, match="1 rows have invalid years"):
        run_batch(make_dataframe(spark, RECORD, RECORDS), outputs)
    assert not outputs.index.exists()
    assert read_pushed_metrics(outputs)["spark_batch_success"] == 0


def test_restart_completes_remaining_dates_and_rerun_is_idempotent(spark, tmp_path):
    snapshots_df = snapshots(spark, [record()], RECORDS, [record()] * 2, [record()] * 3)
    outputs = run_dates_with_restart(snapshots_df, str(tmp_path))
    versions = (outputs.index.version(), outputs.verdicts.version())
    run_dates(snapshots_df, outputs)
    assert (outputs.index.version(), outputs.verdicts.version()) == versions
    indexed_counts_df = outputs.index.read().groupBy("snapshot_date").count()
    assert_same_rows(indexed_counts_df, [(day(0), 1), (day(2), 2), (day(3), 3)])
    (failed_verdict,) = (
        outputs.verdicts.read().filter("spark_batch_success = 0").collect()
    )
    assert (
        failed_verdict.snapshot_date == day(1)
        and "invalid years" in failed_verdict.message
    )


def test_corrected_date_is_indexed_after_reset(spark, outputs):
    run_dates(snapshots(spark, [record()], RECORDS, RECORDS), outputs)
    reset_failed_dates(outputs, [day(0), day(1)])
    run_dates(snapshots(spark, [record()], [record()], [record()]), outputs)
    assert_same_rows(
        outputs.index.read().select("snapshot_date"), [(day(0),), (day(1),)]
    )
    verdicts_df = outputs.verdicts.read().select("snapshot_date", "passed")
    assert_same_rows(verdicts_df, [(day(0), True), (day(1), True), (day(2), False)])


def test_charts_are_validated_independently(spark, outputs):
    charts = {"clean": [record()], "faulty": RECORDS, None: RECORDS}
    rows = [{"url": url, **row} for url, records in charts.items() for row in records]
    run_charts(make_dataframe(spark, f"url string, {RECORD}", rows), outputs)
    assert_same_rows(outputs.index.read().select("url"), [("clean",)])
    assert outputs.verdicts.read().filter("message LIKE '%invalid years%'").count() == 2


def test_document_ids_are_independent_of_partitioning(spark):
    records_df = with_decade(
        make_dataframe(spark, RECORD, [record(vote_count=n % 40) for n in range(100)])
    )
    index = FakeSearchIndex()
    for num_partitions in (1, 7):
        index_records(records_df.repartition(num_partitions), index, "run")
        assert len(index) == 100


def test_retry_does_not_duplicate_documents_in_non_transactional_index(spark, outputs):
    snapshots_df = snapshots(spark, [record()] * 2, RECORDS, [record()])
    outputs = replace(
        outputs, index=FakeSearchIndex(), stream_index=FakeSearchIndex(earlier="{}")
    )
    with pytest.raises(PlannedStop):
        run_dates(snapshots_df, replace(outputs, metrics=Mock(push=stop)))
    run_dates(snapshots_df, outputs)
    assert outputs.index.count() == 3
    assert read_pushed_metrics(outputs) == {
        "spark_batch_success": 1,
        "stream_valid_rows_total": 1,
    }
