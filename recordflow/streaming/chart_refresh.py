"""Streaming ingest: each successful fetch replaces its chart's records and is published."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, coalesce, col, expr, lead, lit, struct
from pyspark.sql.streaming import StreamingQuery

from recordflow.functions.times import utc_day
from recordflow.operators.extraction import (
    ENTRIES,
    FETCH_ORDER,
    is_good,
    latest_valid_pages,
    page_records,
)
from recordflow.operators.groups import max_row_per_group
from recordflow.operators.snapshot_days import DATE_LIST, row_per_date, snapshot_dates
from recordflow.plans.ingest import (
    IngestOutputs,
    count_pages,
    failed_pages,
    messages_from_valid_pages,
    parse_pages_for_delivery,
)
from recordflow.schemas import RECORD_FIELDS
from recordflow.session import run_concurrently
from recordflow.sources.folder_table import FolderTable
from recordflow.sources.keyed_table import KeyedTable
from recordflow.sources.metrics import INGEST_JOB, SCRAPED_RECORDS
from recordflow.streaming.micro_batches import start_micro_batches

_CHART_SCHEMA = f"url string, fetched_at timestamp, page_id bigint, {ENTRIES}"
_DAY_END_SCHEMA = f"snapshot_date date, is_good boolean, {_CHART_SCHEMA}"


@dataclass(frozen=True)
class ChartOutputs(IngestOutputs):
    """The ingest outputs, plus the state tables the stream uses to refresh them.

    `charts` stores one row per chart, so a chart's records are updated atomically. `day_ends`
    stores each micro-batch's latest page per chart and UTC day, preferring valid pages.
    """

    charts: KeyedTable
    day_ends: FolderTable

    @classmethod
    def in_folder(cls, spark: SparkSession, root: str) -> "ChartOutputs":
        return cls(
            **vars(IngestOutputs.in_folder(spark, root)),
            charts=KeyedTable(spark, f"{root}/charts", _CHART_SCHEMA, ["url"]),
            day_ends=FolderTable(spark, f"{root}/day_ends", _DAY_END_SCHEMA),
        )

    def deliver(self, pages: DataFrame, label: str) -> None:
        """Write one micro-batch, unless it is empty."""

        def update_charts() -> None:
            self.charts.upsert(self._newer(latest_valid_pages(pages)))
            self.refresh()

        counts = count_pages(pages)
        if not counts.good_pages + counts.failed_pages:
            return
        dated = pages.withColumns(
            {"snapshot_date": utc_day("fetched_at"), "is_good": is_good()}
        )
        writes = [lambda: self.day_ends.append(_latest_pages_per_day(dated), label)]
        if counts.failed_pages:
            writes.append(lambda: self.quarantine.append(failed_pages(pages), label))
        if counts.good_pages:
            writes += [
                update_charts,
                lambda: self.topic.publish(messages_from_valid_pages(pages), label),
            ]
        run_concurrently(pages.sparkSession, *writes)
        self.metrics.push(INGEST_JOB, {SCRAPED_RECORDS: counts.records})

    def refresh(self) -> None:
        """Overwrite the record table and the snapshot with the current chart records."""
        records = self.records().select(*RECORD_FIELDS)
        run_concurrently(
            records.sparkSession,
            lambda: self.table.replace(records),
            lambda: self.snapshot.replace(records),
        )

    def records(self) -> DataFrame:
        """Return one row per entry of every chart."""
        records = page_records(self.charts.read(), "url", *FETCH_ORDER)
        return records.select(
            "url", "position", "page_id", "fetched_at", *RECORD_FIELDS
        )

    def days(self) -> list[date]:
        """Return the sorted UTC dates on which any page was fetched."""
        return snapshot_dates(self.day_ends.read())

    def records_on(self, days: list[date], list_dates: bool = False) -> DataFrame:
        """Return the records of every chart (`url`) as of the end of each `snapshot_date`.

        With `list_dates`, each page's records appear once, with all their dates in `DATE_LIST`.
        """
        valid_from = col("snapshot_date")
        versions = _latest_pages_per_day(self.day_ends.read().filter("is_good"))
        # Each window partition has at most one row per day.
        replaced_on = lead(valid_from).over(
            Window.partitionBy("url").orderBy(valid_from)
        )
        active_dates = F.filter(
            lit(days).cast("array<date>"),
            lambda day: (day >= valid_from)
            & coalesce(day < col("replaced_on"), lit(True)),
        )
        versions = versions.withColumn("replaced_on", replaced_on)
        active = versions.withColumn(DATE_LIST, active_dates).filter(
            array_size(DATE_LIST) > 0
        )
        records = page_records(active, DATE_LIST, "url").drop("position")
        return records if list_dates else row_per_date(records)

    def _newer(self, pages: DataFrame) -> DataFrame:
        """Filter out pages that are no newer than the stored version of their chart."""
        version = struct(*FETCH_ORDER)
        stored_version = col("held_fetch")
        stored = (
            self.charts.read().select("url", version).toDF("held_url", "held_fetch")
        )
        joined = pages.join(stored, expr("url <=> held_url"), "left")
        return joined.filter(
            stored_version.isNull() | (version > stored_version)
        ).select(pages.columns)


def start_chart_refresh(
    pages: DataFrame,
    outputs: ChartOutputs,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Ingest a stream of pages. The table is created up front so batch jobs can always read it."""
    outputs.table.create_if_absent()
    outputs.snapshot.create_if_absent()
    parsed = parse_pages_for_delivery(pages)
    return start_micro_batches(
        parsed, outputs.deliver, checkpoint, interval, skip_empty=False
    )


def _latest_pages_per_day(pages: DataFrame) -> DataFrame:
    keys = ["url", "snapshot_date"]
    order_by = ["is_good", *FETCH_ORDER]
    return max_row_per_group(pages.select(*keys, *order_by, "entries"), keys, order_by)
