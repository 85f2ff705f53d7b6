"""Ingest job: load fetched chart pages into a JSON snapshot, the record table and the topic."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, coalesce, col, count_if, lit, when

from recordflow.operators.codec import encode_messages
from recordflow.operators.extraction import is_good, page_records, parse_pages
from recordflow.schemas import PAGE, RECORD, RECORD_FIELDS
from recordflow.session import run_concurrently
from recordflow.sources.folder_table import FolderTable
from recordflow.sources.jdbc_table import JdbcTable
from recordflow.sources.metrics import (
    INGEST_JOB,
    SCRAPED_RECORDS,
    MetricFolder,
    MetricSink,
)
from recordflow.sources.scratch import save_scratch_table
from recordflow.sources.topics import FolderTopic, Topic


def json_snapshot(spark: SparkSession, path: str) -> FolderTable:
    """Return a JSON Lines record table. Unlike a JSON array, it supports parallel I/O."""
    return FolderTable(spark, path, RECORD, "json")


def page_quarantine_table(spark: SparkSession, path: str) -> FolderTable:
    return FolderTable(
        spark, path, f"{PAGE}, reason string, faulty_entries int, origin string"
    )


@dataclass(frozen=True)
class IngestOutputs:
    snapshot: FolderTable
    table: FolderTable | JdbcTable
    topic: Topic
    quarantine: FolderTable
    metrics: MetricSink

    @classmethod
    def in_folder(cls, spark: SparkSession, root: str) -> "IngestOutputs":
        return cls(
            snapshot=json_snapshot(spark, f"{root}/snapshot"),
            table=FolderTable(spark, f"{root}/movies", RECORD),
            topic=FolderTopic(spark, f"{root}/topics"),
            quarantine=page_quarantine_table(spark, f"{root}/quarantine/pages"),
            metrics=MetricFolder(spark, f"{root}/metrics"),
        )


@dataclass(frozen=True)
class IngestResult:
    good_pages: int
    failed_pages: int
    records: int


class IngestError(ValueError):
    """Raised when pages fail to parse. They are quarantined, and no other output is modified."""


def run_ingest(
    pages: DataFrame,
    outputs: IngestOutputs,
    run_id: str = "",
    strict: bool = False,
    keep_on_outage: bool = False,
) -> IngestResult:
    """Parse the pages once and write the records from valid pages to all outputs.

    A run with no valid pages empties the table and snapshot and pushes a record count of 0, or
    raises `IngestError` if `keep_on_outage` is set. A `strict` run raises it if any page fails.
    Retrying with the same `run_id` does not publish duplicates to a folder topic.
    """
    parsed_df = save_scratch_table(parse_pages_for_delivery(pages))
    result = count_pages(parsed_df)
    quarantine_failed_pages = partial(
        outputs.quarantine.append, failed_pages(parsed_df), run_id
    )
    if (strict and result.failed_pages) or (keep_on_outage and not result.good_pages):
        quarantine_failed_pages()
        summary = (
            f"{result.failed_pages} pages failed and {result.good_pages} were good"
        )
        raise IngestError(f"{summary}, so nothing was delivered.")

    records = records_from_valid_pages(parsed_df)
    run_concurrently(
        pages.sparkSession,
        quarantine_failed_pages,
        lambda: outputs.snapshot.replace(records),
        lambda: outputs.table.replace(records),
        lambda: outputs.topic.publish(messages_from_valid_pages(parsed_df), run_id),
    )
    outputs.metrics.push(INGEST_JOB, {SCRAPED_RECORDS: result.records})
    return result


def parse_pages_for_delivery(pages: DataFrame) -> DataFrame:
    """Parse the pages, keeping entries only for valid pages and HTML only for failed pages."""
    pruned_cols = {
        "entries": when(is_good(), col("entries")),
        "html": when(~is_good(), col("html")),
    }
    return parse_pages(pages).withColumns(pruned_cols).drop("faults")


def records_from_valid_pages(parsed_df: DataFrame) -> DataFrame:
    return page_records(parsed_df.filter(is_good())).select(*RECORD_FIELDS)


def messages_from_valid_pages(parsed_df: DataFrame) -> DataFrame:
    """Encode messages with the page fetch time as their send time, to preserve backlog order."""
    records = page_records(parsed_df.filter(is_good()), "fetched_at")
    return encode_messages(records, sent_at="fetched_at")


def failed_pages(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter(~is_good()).drop("entries", "faults")


def count_pages(parsed_df: DataFrame) -> IngestResult:
    record_count = coalesce(F.sum(when(is_good(), array_size("entries"))), lit(0))
    return IngestResult(
        *parsed_df.agg(count_if(is_good()), count_if(~is_good()), record_count).first()
    )
