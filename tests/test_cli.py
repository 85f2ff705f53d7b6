"""Tests for the CLI, running the jobs of a single deployment in sequence."""

import pytest

from recordflow.catalog import discover_queries
from recordflow.cli import main
from recordflow.plans.ingest import json_snapshot
from recordflow.sources.document_index import IndexCatalog
from recordflow.sources.metrics import MetricFolder
from tests.building import day, entry, message, page, record, write_tables


@pytest.fixture
def run(spark, capsys, tmp_path):
    """Provide a helper that runs a command, asserts its exit status and returns its output."""

    def run_command(command: str, status: int = 0) -> str:
        assert main(command.format(here=tmp_path).split()) == status
        return "".join(capsys.readouterr())

    return run_command


def test_ingested_pages_populate_batch_and_stream_indexes(spark, run, tmp_path):
    pages = [
        page(1, [entry(), entry(), entry("Unloved", rating=0.5)]),
        page(2, html=None),
    ]
    write_tables(tmp_path, chart_pages=pages)
    ingest_cmd = "ingest --root {here}/out --pages {here}/chart_pages.parquet"
    assert "1 pages failed" in run(f"{ingest_cmd} --strict", status=1)
    assert "3 records from 1 pages; 1 failed." in run(ingest_cmd)
    run("stream --root {here}/out --checkpoint {here}/progress")
    assert "passed. 3 documents were indexed." in run("batch --root {here}/out")
    assert "|1   |Harbour Lights|" in run("live top-rated --root {here}/out")
    assert "Unloved" in run("rejected --root {here}/out")

    metrics_df = MetricFolder(spark, f"{tmp_path}/out/metrics").read()
    assert dict(metrics_df.select("metric", "value").collect()) == {
        "scraped_records_total": 3,
        "valid_rows_processed": 2,
        "invalid_rows_processed": 1,
        "spark_batch_success": 1,
        "stream_valid_rows_total": 2,
    }
    assert "|movies_stream|true    |2 " in run("expire --root {here}/out")
    assert "|movies_stream|true    |1 " in run("compact --root {here}/out")
    assert "|movies_batch |drop  |2 " in run(
        "revalidate --root {here}/out --last-year 1990"
    )
    assert "indexes/index-movies_batch-" in run("superseded --root {here}/out")


def test_batch_fails_with_quality_check_message(run, tmp_path):
    write_tables(tmp_path, movies=[record(year=2030)])
    batch_cmd = "batch --root {here}/out --table {here}/movies.parquet"
    assert "Data quality check failed:\n1 rows have invalid years." in run(
        batch_cmd, status=1
    )
    run(f"{batch_cmd} --last-year 2030")


def test_batch_dates_runs_selected_dates_and_retries_failures(run, tmp_path):
    write_tables(
        tmp_path,
        movie_snapshots=[
            {"snapshot_date": day(n), **record(year=2030)} for n in (0, 1)
        ],
    )
    dates_cmd = (
        "batch-dates --root {here}/out --snapshots {here}/movie_snapshots.parquet"
    )
    output = run(f"{dates_cmd} --dates {day(0)}")
    assert "invalid years" in output and str(day(1)) not in output
    assert (
        run(f"{dates_cmd} --retry-held-back --last-year 2030").count("checks passed")
        == 2
    )


def test_all_jobs_support_indexes_outside_root(spark, run, tmp_path):
    messages = [message(1, record(year="1994")), message(2, None), message(3, record())]
    snapshots = [{"snapshot_date": day(0), **record()}]
    write_tables(tmp_path, movie_messages=messages, movie_snapshots=snapshots)
    path_args = "--root {here}/out --indexes {here}/elsewhere"
    run(
        "stream --checkpoint {here}/c --messages {here}/movie_messages.parquet "
        + path_args
    )
    assert "1 messages stay" in run(f"replay {path_args}")
    run("batch-dates --snapshots {here}/movie_snapshots.parquet " + path_args)
    metrics_df = (
        MetricFolder(spark, f"{tmp_path}/out/metrics").read().select("metric", "value")
    )
    assert dict(metrics_df.collect())["stream_valid_rows_total"] == 2
    assert "|movies_stream|true    |2 " in run(f"expire {path_args}")
    assert "|movies_stream|true    |1 " in run(f"compact {path_args}")
    assert "|movies_batch |drop  |1 " in run(f"revalidate {path_args} --last-year 1990")
    assert not (tmp_path / "out" / "indexes").exists()


@pytest.mark.parametrize("command", ["compact", "revalidate", "expire"])
def test_maintenance_commands_reject_non_folder_indexes(run, command):
    output = run(
        command + " --root {here} --indexes es://search.example:9200", status=1
    )
    assert "needs them in a folder" in output


def test_streaming_ingest_writes_table_for_batch_job(spark, run, tmp_path):
    write_tables(tmp_path, chart_pages=[page(1, [entry()]), page(2, [entry("Later")])])
    source_args = "--checkpoint {here}/c --pages {here}/chart_pages.parquet"
    run(
        "ingest-stream --root {here}/out --table {here}/t --snapshot {here}/s "
        + source_args
    )
    assert MetricFolder(spark, f"{tmp_path}/out/metrics").read().first().value == 2
    assert json_snapshot(spark, f"{tmp_path}/s").read().first().title == "Later"
    assert "1 documents were indexed" in run("batch --root {here}/out --table {here}/t")
    assert "|true  |1     |" in run("batch-charts --root {here}/out")


def test_live_state_shows_latest_fetch(spark, run, tmp_path):
    pages = [page(n, [entry(vote_count=100 + n)]) for n in reversed(range(20))]
    write_tables(tmp_path, chart_pages=pages)
    run("ingest --root {here}/out --pages {here}/chart_pages.parquet")
    assert "|119       |19       |" in run("live film-state --root {here}/out")


def test_catch_up_processes_backlog_by_day(spark, run, tmp_path):
    pages = [page(1, [entry()]), page(50, html=None), page(100, [entry(year=1)])]
    snapshots = [{"snapshot_date": day(9), **record()}]
    write_tables(tmp_path, chart_pages=pages, movie_snapshots=snapshots)
    path_args = " --root {here}/out --indexes {here}/elsewhere"
    command = (
        "catch-up-pages --checkpoint {here}/c --pages {here}/chart_pages.parquet"
        + path_args
    )
    indexes = IndexCatalog(spark, f"{tmp_path}/elsewhere")
    assert str(day(1)) not in run(f"{command} --through {day(0)}")
    assert f"|{day(2)}   |false " in run(command)
    assert indexes["movies_batch"].count() == 2

    snapshot_args = (
        "--checkpoint {here}/d --snapshots {here}/movie_snapshots.parquet" + path_args
    )
    assert str(day(9)) in run(f"catch-up-messages {snapshot_args}")
    assert (indexes["movies_batch"].count(), indexes["movies_stream"].count()) == (3, 1)


def test_lists_and_runs_queries(spark, run, tmp_path):
    assert [line.split()[0] for line in run("queries").splitlines()] == list(
        discover_queries()
    )
    write_tables(tmp_path, movies=[record()])
    run("query quality_report --tables {here} --output {here}/report")
    assert spark.read.parquet(f"{tmp_path}/report").count() == 6
