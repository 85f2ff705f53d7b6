"""Batch job entry points. Each reads a data directory and returns its output from a new workspace."""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    json_object_keys,
    lit,
    sort_array,
    when,
)

from recordflow.charts.current import get_current_charts
from recordflow.operators.cleaning import clean_and_flag, with_decade
from recordflow.operators.codec import (
    decode_documents,
    decode_messages,
    encode_messages,
)
from recordflow.operators.extraction import page_records
from recordflow.operators.gate import QualityGateError
from recordflow.operators.snapshot_days import earliest_snapshot, latest_snapshot
from recordflow.plans.batch import (
    BatchOutputs,
    index_records,
    run_batch,
    run_charts,
    run_dates,
)
from recordflow.plans.cycle import push_cycle_metrics
from recordflow.plans.drills import simulate_failed_refresh, run_dates_with_restart
from recordflow.plans.ingest import IngestOutputs, json_snapshot, run_ingest
from recordflow.schemas import DOCUMENT_FIELDS, RECORD, RECORD_FIELDS
from recordflow.sources.document_index import BATCH_INDEX, STREAM_INDEX, FolderIndex
from recordflow.sources.folder_table import overwrite_and_read
from recordflow.sources.locations import open_table
from recordflow.sources.metrics import MetricFolder
from recordflow.sources.scratch import new_workspace
from recordflow.sources.tables import read_for_parsing, read_table
from recordflow.sources.topics import FolderTopic


def ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all chart pages and return the record table.

    Returns one unvalidated row per entry of every valid page. The run also writes the JSON
    snapshot, publishes the records, quarantines failed pages and pushes the count metric.
    """
    outputs = IngestOutputs.in_folder(spark, new_workspace(spark))
    run_ingest(read_for_parsing(spark, data_dir, "chart_pages"), outputs)
    return outputs.table.read()


def batch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily batch job on the record table and return a one-row summary.

    If any record violates a rule, nothing is indexed, so a partially valid table never reaches the
    index. `message` then has one line per violated rule.
    """
    outputs = BatchOutputs.in_folder(spark, new_workspace(spark))
    with suppress(QualityGateError):
        run_batch(read_table(spark, data_dir, "movies"), outputs)
    docs_indexed = lit(outputs.index.count()).cast("bigint").alias("docs_indexed")
    return outputs.verdicts.read().select(
        "passed", "rows_read", docs_indexed, "message"
    )


def batch_daily_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch job for every daily snapshot and return the batch index.

    Returns one row per document, with the date of the run that indexed it. A snapshot that fails
    the quality gate is skipped entirely and does not affect other dates.
    """
    outputs = BatchOutputs.in_folder(spark, new_workspace(spark))
    run_dates(read_table(spark, data_dir, "movie_snapshots"), outputs)
    return decode_documents(outputs.index.read()).select(
        "snapshot_date", *DOCUMENT_FIELDS
    )


def batch_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt and restart the daily runs, then return each date's status and document count.

    The interruption occurs between writing a date's documents and its quality gate result, where a
    naive restart would index that date twice. `docs_indexed` is counted in the final index.
    """
    snapshots = read_table(spark, data_dir, "movie_snapshots")
    outputs = run_dates_with_restart(snapshots, new_workspace(spark))
    document_counts = outputs.index.read().groupBy("snapshot_date").count()
    daily_results = outputs.verdicts.read().join(
        document_counts, "snapshot_date", "left"
    )
    return daily_results.select(
        "snapshot_date",
        "rows_read",
        "bad_rows",
        when(col("passed"), "indexed").otherwise("held_back").alias("status"),
        coalesce("count", lit(0)).alias("docs_indexed"),
    )


def pages_to_batch_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage, validate and index each chart's latest valid page, and return the batch index.

    Returns one row per document, with its chart URL. Each chart is validated independently, with
    no fallback to an older page if it fails the quality gate.
    """
    workspace = new_workspace(spark)
    latest_pages = get_current_charts(read_for_parsing(spark, data_dir, "chart_pages"))
    records = overwrite_and_read(
        page_records(latest_pages, "url").drop("position"), f"{workspace}/movies"
    )
    outputs = BatchOutputs.in_folder(spark, workspace)
    run_charts(records, outputs)
    return decode_documents(outputs.index.read()).select("url", *DOCUMENT_FIELDS)


def all_jobs_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one ingest, stream and batch cycle and return the five metrics pushed to the gateway.

    Returns one row per job and metric. The stream index size includes documents that existed
    before the cycle.
    """
    documents = read_table(spark, data_dir, "index_docs")
    gateway = MetricFolder(spark, new_workspace(spark))
    push_cycle_metrics(
        read_for_parsing(spark, data_dir, "chart_pages"),
        read_for_parsing(spark, data_dir, "movie_messages"),
        read_table(spark, data_dir, "movies"),
        documents.filter(col("index_name") == STREAM_INDEX),
        gateway,
    )
    return gateway.read()


def records_fill_and_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the record table with missing titles and ratings filled and the decade added.

    No rows are dropped. `title_filled` and `rating_filled` let downstream steps distinguish
    defaults from original values.
    """
    return overwrite_and_read(
        clean_and_flag(read_table(spark, data_dir, "movies")), new_workspace(spark)
    )


def publish_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the record table to a topic and return each payload, its keys and decoded fields.

    Publishes one message per row, without validation. Null fields are serialized, so every payload
    has the same six keys.
    """
    topic = FolderTopic(spark, new_workspace(spark))
    topic.publish(encode_messages(read_table(spark, data_dir, "movies")))
    payload = col("value").cast("string")
    return decode_messages(topic.read(), RECORD).select(
        payload.alias("payload"),
        array_join(json_object_keys(payload), ",").alias("field_names"),
        *RECORD_FIELDS,
    )


def index_append_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk load the record table into the existing batch index and return the new documents.

    Appends one document per row, without a quality gate. Null fields are omitted, so `field_names`
    lists the keys present in each body.
    """
    index = FolderIndex(spark, new_workspace(spark))
    existing_docs = read_table(spark, data_dir, "index_docs").filter(
        col("index_name") == BATCH_INDEX
    )
    index.append(existing_docs.drop("index_name"))
    index_records(with_decade(read_table(spark, data_dir, "movies")), index)
    new_docs = decode_documents(index.read(index.commits()[-1:]))
    field_names = array_join(sort_array(json_object_keys("body")), ",")
    return new_docs.select(
        "doc_id", "body", field_names.alias("field_names"), *DOCUMENT_FIELDS
    )


def snapshot_json_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite an older JSON snapshot with the record table and read it back.

    The round trip is lossless: duplicates, nulls, empty strings, NaN and exact ratings are all
    preserved.
    """
    snapshot = json_snapshot(spark, new_workspace(spark))
    snapshot.replace(earliest_snapshot(read_table(spark, data_dir, "movie_snapshots")))
    snapshot.replace(read_table(spark, data_dir, "movies"))
    return snapshot.read()


def table_full_refresh(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return a table after an initial load, a refresh from the latest snapshot and a failed refresh.

    `target` is a directory or a relational table; see `locations.open_table`.
    """
    records = read_table(spark, data_dir, "movies")
    table = open_table(spark, target or new_workspace(spark))
    table.replace(records)
    table.replace(latest_snapshot(read_table(spark, data_dir, "movie_snapshots")))
    simulate_failed_refresh(table, records)
    table.read().createOrReplaceTempView("refreshed_movies")
    return spark.table("refreshed_movies")
