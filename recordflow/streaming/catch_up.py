"""Process a backlog with a stream and the daily batch together, for example after an outage."""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame

from recordflow.operators.rules import (
    BATCH_RULES,
    LAST_YEAR,
    Rule,
    batch_rules,
    stream_rules,
)
from recordflow.operators.snapshot_days import snapshot_dates
from recordflow.plans.batch import (
    BatchOutputs,
    index_dates,
    report_backfilled_dates,
    run_chart_days,
)
from recordflow.session import run_concurrently
from recordflow.streaming.chart_refresh import ChartOutputs, start_chart_refresh
from recordflow.streaming.stream_job import StreamOutputs, start_stream_job


def ingest_with_daily_batches(
    pages: DataFrame,
    ingest: ChartOutputs,
    batch: BatchOutputs,
    checkpoint: str,
    end_date: date = date.max,
    rules: Sequence[Rule] = BATCH_RULES,
) -> None:
    """Ingest the available pages, then run the batch for each unprocessed day through `end_date`.

    Each batch reads the charts as of the end of its day, regardless of page arrival order.
    A processed day is not rerun for pages that arrive afterwards.
    """
    start_chart_refresh(pages, ingest, checkpoint).awaitTermination()
    processed_dates = snapshot_dates(batch.verdicts.read())
    if days := [
        day for day in ingest.days() if day <= end_date and day not in processed_dates
    ]:
        run_chart_days(ingest.records_on(days, list_dates=True), batch, rules)


def stream_with_daily_batches(
    messages: DataFrame,
    snapshots: DataFrame,
    stream: StreamOutputs,
    batch: BatchOutputs,
    checkpoint: str,
    dates: Collection[date] | None = None,
    last_year: int = LAST_YEAR,
) -> None:
    """Run the stream job and the pending daily batches concurrently, writing to folder indexes.

    Each date then reports the index sizes it would have seen had it run on schedule.
    """

    def run_stream() -> None:
        rules = stream_rules(last_year)
        start_stream_job(messages, stream, checkpoint, rules=rules).awaitTermination()

    verdicts, _ = run_concurrently(
        snapshots.sparkSession,
        lambda: index_dates(snapshots, batch, dates, batch_rules(last_year)),
        run_stream,
    )
    report_backfilled_dates(verdicts, batch)
