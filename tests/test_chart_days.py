"""Tests for daily batches of charts that stay current for several days. All pages are synthetic."""

import pytest

from recordflow.operators.codec import decode_documents
from recordflow.operators.gate import FAILED_MESSAGE, PASSED_MESSAGE
from recordflow.plans.batch import BatchOutputs, run_chart_days
from recordflow.schemas import PAGE
from recordflow.sources.folder_table import FolderTable
from recordflow.sources.tables import stream_files
from recordflow.streaming.catch_up import ingest_with_daily_batches
from recordflow.streaming.chart_refresh import ChartOutputs
from tests.building import add_file, day, entry, page
from tests.comparing import assert_same_rows

PAGES = [
    *[page(1, [entry("Twice"), entry("Twice")])] * 2,
    page(2, [entry(None), entry("Held back")], url=None),
    page(3, [entry("Dropped")], url="chart-b"),
    page(50, html=None),
    page(51, [], url="chart-b"),
    page(100, [entry("Mended")], url=None),
    page(101, [entry("Undated")], url="chart-c", fetched_at=None),
]


def run_catch_up(spark, base_dir, pages) -> tuple[ChartOutputs, BatchOutputs]:
    output_dir = f"{base_dir}/outputs"
    chart_outputs = ChartOutputs.in_folder(spark, output_dir)
    batch_outputs = BatchOutputs.in_folder(spark, output_dir)
    add_file(base_dir / "pages", PAGE, pages)
    stream_df = stream_files(spark, str(base_dir / "pages"), PAGE)
    ingest_with_daily_batches(
        stream_df, chart_outputs, batch_outputs, f"{output_dir}/checkpoint"
    )
    return chart_outputs, batch_outputs


@pytest.fixture(scope="module")
def caught_up(spark, tmp_path_factory) -> tuple[ChartOutputs, BatchOutputs]:
    return run_catch_up(spark, tmp_path_factory.mktemp("charts"), PAGES)


def assert_every_day_is_complete(batch_outputs: BatchOutputs) -> None:
    docs_df = decode_documents(batch_outputs.index.read()).select(
        "snapshot_date", "url", "title"
    )
    unchanged_rows = [(day(n), "chart-a", "Twice") for n in range(3)]
    single_day_rows = [(day(0), "chart-b", "Dropped"), (day(2), None, "Mended")]
    assert_same_rows(docs_df, [*unchanged_rows, *unchanged_rows, *single_day_rows])

    missing_title_message = f"{FAILED_MESSAGE}\n1 rows have null or empty titles."
    assert_same_rows(
        batch_outputs.verdicts.read().select(
            "snapshot_date", "url", "rows_read", "message"
        ),
        [
            *((day(n), "chart-a", 2, PASSED_MESSAGE) for n in range(3)),
            *((day(n), None, 2, missing_title_message) for n in range(2)),
            (day(0), "chart-b", 1, PASSED_MESSAGE),
            (day(2), None, 1, PASSED_MESSAGE),
        ],
    )


@pytest.mark.parametrize("table", ["raw", "with_decade"])
def test_page_spanning_multiple_days_is_staged_once(spark, caught_up, table):
    _, batch_outputs = caught_up
    staged_df = FolderTable(
        spark, f"{batch_outputs.staging}/{table}", "title string"
    ).read()
    titles = ["Twice", "Twice", None, "Held back", "Dropped", "Mended"]
    assert_same_rows(staged_df, [(title,) for title in titles])


def test_writes_verdicts_and_documents_for_every_day(caught_up):
    _, batch_outputs = caught_up
    assert_every_day_is_complete(batch_outputs)


def test_accepts_records_with_single_snapshot_date(spark, caught_up, tmp_path):
    chart_outputs, _ = caught_up
    batch_outputs = BatchOutputs.in_folder(spark, str(tmp_path))
    run_chart_days(chart_outputs.records_on(chart_outputs.days()), batch_outputs)
    assert_every_day_is_complete(batch_outputs)


def test_empty_micro_batch_writes_no_outputs_or_metrics(spark, tmp_path):
    chart_outputs, batch_outputs = run_catch_up(spark, tmp_path, [])
    assert not chart_outputs.day_ends.exists() and not batch_outputs.verdicts.exists()
    assert chart_outputs.metrics.read().isEmpty()
