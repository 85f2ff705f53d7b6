"""Queries that run streaming jobs over all input in a data directory and return their output."""

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from recordflow.operators.codec import (
    decode_documents,
    decode_keyed_records,
    decode_messages,
)
from recordflow.plans.batch import BatchOutputs
from recordflow.plans.ingest import IngestOutputs, run_ingest
from recordflow.schemas import (
    DOCUMENT_FIELDS,
    RECORD,
    RECORD_FIELDS,
    STREAM_DOCUMENT_BODY,
)
from recordflow.sources.document_index import (
    BATCH_INDEX,
    STREAM_INDEX,
    FolderIndex,
    IndexCatalog,
)
from recordflow.sources.scratch import new_workspace
from recordflow.sources.tables import (
    read_for_parsing,
    read_table,
    stream_in_micro_batches,
    stream_table,
)
from recordflow.sources.topics import FolderTopic
from recordflow.streaming.activity import PublishSessions, ValidityTrend
from recordflow.streaming.catch_up import (
    ingest_with_daily_batches,
    stream_with_daily_batches,
)
from recordflow.streaming.chart_refresh import ChartOutputs, start_chart_refresh
from recordflow.streaming.dedup import start_dedup_index
from recordflow.streaming.delivery_audit import DeliveryAudit
from recordflow.streaming.drills import run_with_redelivery, run_with_restart
from recordflow.streaming.film_state import FilmState, TopRatedChart
from recordflow.streaming.live_table import LiveTable
from recordflow.streaming.republish import REPUBLISHED_KEY, republish
from recordflow.streaming.stream_job import StreamOutputs, start_stream_job
from recordflow.streaming.table_check import TableCheck

# A drill needs one micro-batch before the batch with the injected fault, and one after it.
_DRILL_MICRO_BATCHES = 3


def stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stream index after the stream job has consumed the whole topic.

    One row per valid message, with defaults filled in and the decade added. Resent records are not
    deduplicated.
    """
    outputs = _consume(_messages(spark, data_dir), new_workspace(spark))
    return _stream_documents(outputs.index.read()).select(*DOCUMENT_FIELDS)


def stream_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages the stream job quarantined, with their raw bytes and invalid fields.

    One row per rejected message. `reasons` lists the failing fields; a malformed payload fails
    on all but the title, which gets a default.
    """
    outputs = _consume(_messages(spark, data_dir), new_workspace(spark))
    return outputs.quarantine.read().select(
        "message_id", "value", *DOCUMENT_FIELDS, "reasons"
    )


def stream_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stream job's two counters after one micro-batch is delivered twice.

    The counters are summed from one stored row per micro-batch. Redelivery overwrites that row, so
    they still add up to the message count.
    """
    messages = stream_in_micro_batches(
        spark, data_dir, "movie_messages", _DRILL_MICRO_BATCHES
    )
    return run_with_redelivery(messages, new_workspace(spark)).counters()


def stream_restart_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the index and quarantine per log partition after a stop and restart.

    The job stops after a micro-batch is written but before Spark commits it, so the restart
    replays that batch. The results match those of an uninterrupted run.
    """
    messages = stream_in_micro_batches(
        spark, data_dir, "movie_messages", _DRILL_MICRO_BATCHES
    )
    outputs = run_with_restart(messages, new_workspace(spark))
    columns = ("log_partition", "log_offset", "vote_count")
    documents = _stream_documents(outputs.index.read(), "vote_count int")
    indexed = documents.select(*columns, lit(True).alias("kept"))
    stored = indexed.union(outputs.quarantine.read().select(*columns, lit(False)))
    return stored.groupBy("log_partition").agg(
        count_if("kept").alias("indexed"),
        count_if(~col("kept")).alias("quarantined"),
        F.sum(when(col("kept"), col("vote_count")).otherwise(0)).alias("vote_sum"),
        F.min("log_offset").alias("first_offset"),
        F.max("log_offset").alias("last_offset"),
    )


def pages_to_stream_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each record's copies in the stream index after ingesting pages through the topic.

    One row per distinct document. `copies` shows the duplication caused by republishing whole
    charts to an append-only index every half hour.
    """
    root = new_workspace(spark)
    ingest_outputs = IngestOutputs.in_folder(spark, root)
    run_ingest(read_for_parsing(spark, data_dir, "chart_pages"), ingest_outputs)
    outputs = _consume(ingest_outputs.topic.stream(), root)
    # Equal records serialize identically, so only distinct bodies need decoding.
    body_counts = outputs.index.read().groupBy("body").agg(count("*").alias("copies"))
    return _stream_documents(body_counts).select(*DOCUMENT_FIELDS, "copies")


def ingest_refresh_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every chart's records after ingesting all fetched pages as a stream.

    One row per entry of each chart's latest valid page. Failed pages and stale, out-of-order pages
    leave the chart unchanged.
    """
    root = new_workspace(spark)
    outputs = ChartOutputs.in_folder(spark, root)
    pages = stream_table(spark, data_dir, "chart_pages")
    start_chart_refresh(pages, outputs, f"{root}/checkpoint").awaitTermination()
    return outputs.records()


def stream_dedup_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deduplicated index of the topic's valid records.

    Records are duplicates if their six fields match after defaults are filled in, regardless of
    how or when they were sent.
    """
    root = new_workspace(spark)
    index = FolderIndex(spark, f"{root}/index")
    start_dedup_index(
        _messages(spark, data_dir), index, f"{root}/checkpoint"
    ).awaitTermination()
    return _stream_documents(index.read()).select(*DOCUMENT_FIELDS)


def stream_validity_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid, invalid and late messages per half-hour window, with running totals.

    Messages are assigned to windows by send time. A message also counts as `late` if it was
    received after its window ended.
    """
    return _refresh_and_read(
        ValidityTrend(_messages(spark, data_dir), new_workspace(spark))
    )


def stream_publish_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each producer's sessions, with total and invalid message counts.

    One row per session. A gap of over ten minutes ends a session, and a late message can merge two.
    """
    return _refresh_and_read(
        PublishSessions(_messages(spark, data_dir), new_workspace(spark))
    )


def stream_film_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each film's first and latest metrics from the topic.

    One row per film, from its valid messages ordered by send time, so a late message never
    overwrites newer values.
    """
    return _refresh_and_read(
        FilmState(_messages(spark, data_dir), new_workspace(spark))
    )


def stream_top_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 250 films by latest rating.

    Ties are broken by highest vote count, then title and year. The stored chart is overwritten
    after each micro-batch.
    """
    return _refresh_and_read(
        TopRatedChart(_messages(spark, data_dir), new_workspace(spark))
    )


def stream_table_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each valid message's vote count with the record table.

    `status` indicates whether the count is below, equal to or above the film's maximum in the
    table, or whether the film or its vote count is missing from the table.
    """
    records = read_table(spark, data_dir, "movies")
    return _refresh_and_read(
        TableCheck(_messages(spark, data_dir), records, new_workspace(spark))
    )


def stream_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records of each valid page that reached the topic within half an hour.

    Records are matched to messages on title, year and vote count. `status` is 'complete',
    'partial' or 'lost'. Pages without entries are omitted.
    """
    pages = stream_table(spark, data_dir, "chart_pages")
    return _refresh_and_read(
        DeliveryAudit(pages, _messages(spark, data_dir), new_workspace(spark))
    )


def republish_lost_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish undelivered records to a new topic and return its contents.

    One row per message, with the page and position of the original entry.
    """
    root = new_workspace(spark)
    pages = stream_table(spark, data_dir, "chart_pages")
    audit = DeliveryAudit(pages, _messages(spark, data_dir), f"{root}/audit")
    audit.start().awaitTermination()
    topic = FolderTopic(spark, f"{root}/topics")
    stored_pages = read_for_parsing(spark, data_dir, "chart_pages")
    republish(stored_pages, audit.undelivered(), topic, f"{root}/republished")
    return decode_keyed_records(topic.read(), REPUBLISHED_KEY)


def continuous_ingest_daily_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each record's copies per sink after running the streaming ingest and daily batches.

    One row per distinct record, with its counts in the record table, the JSON snapshot, the topic
    and the batch index. The first two hold the current charts. The topic holds every successful
    fetch, and the index holds every chart that passed validation, as of the end of each day.
    """
    root = new_workspace(spark)
    ingest = ChartOutputs.in_folder(spark, root)
    batch = BatchOutputs.in_folder(spark, root)
    pages = stream_table(spark, data_dir, "chart_pages")
    ingest_with_daily_batches(pages, ingest, batch, f"{root}/checkpoint")
    sinks = {
        "table_rows": ingest.table.read(),
        "snapshot_rows": ingest.snapshot.read(),
        "messages": decode_messages(ingest.topic.read(), RECORD),
        "batch_docs": decode_documents(batch.index.read()),
    }
    tagged = (
        df.select(*RECORD_FIELDS, lit(name).alias("in")) for name, df in sinks.items()
    )
    counts = (count_if(col("in") == name).alias(name) for name in sinks)
    return reduce(DataFrame.union, tagged).groupBy(*RECORD_FIELDS).agg(*counts)


def stream_and_batch_shared_indexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily validation results and index sizes when both jobs append to existing indexes.

    One row per date. `batch_docs` is the size of the batch index after that day's run. A run that
    passed also reports the size of the stream index at the start of its day.
    """
    indexes = IndexCatalog(spark, new_workspace(spark))
    root = new_workspace(spark)
    existing_docs = read_table(spark, data_dir, "index_docs")
    indexes.load(
        existing_docs.filter(col("index_name").isin(BATCH_INDEX, STREAM_INDEX))
    )
    stream = replace(StreamOutputs.in_folder(spark, root), index=indexes[STREAM_INDEX])
    batch = BatchOutputs.in_folder(spark, root)
    batch = replace(batch, index=indexes[BATCH_INDEX], stream_index=stream.index)

    sources = _messages(spark, data_dir), read_table(spark, data_dir, "movie_snapshots")
    stream_with_daily_batches(*sources, stream, batch, f"{root}/checkpoint")
    size_columns = ("batch_docs", "stream_valid_rows_total")
    return batch.verdicts.read().select(
        "snapshot_date", "rows_read", "passed", *size_columns
    )


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "movie_messages")


def _consume(messages: DataFrame, root: str) -> StreamOutputs:
    outputs = StreamOutputs.in_folder(messages.sparkSession, root)
    start_stream_job(messages, outputs, f"{root}/checkpoint").awaitTermination()
    return outputs


def _refresh_and_read(view: LiveTable | TableCheck | DeliveryAudit) -> DataFrame:
    view.start().awaitTermination()
    return view.read()


def _stream_documents(
    documents: DataFrame, schema: str = STREAM_DOCUMENT_BODY
) -> DataFrame:
    return decode_documents(documents, schema)
