"""Topic report queries that run against a directory of tables."""

from pyspark.sql import DataFrame, SparkSession

from recordflow.messages.as_of import join_latest_snapshot
from recordflow.messages.producers import (
    compare_failure_rates,
    profile_schema,
    build_producer_scorecard,
)
from recordflow.messages.quarantine import (
    open_message_quarantine,
    quarantine_rows,
    replay_repairable,
    sample_rejected_records,
)
from recordflow.messages.sequences import offset_gaps, sort_by_rating, vote_regressions
from recordflow.messages.traffic import hourly_traffic
from recordflow.operators.codec import decode_documents, decode_messages
from recordflow.operators.validation import validate_messages, valid_messages
from recordflow.schemas import DOCUMENT_FIELDS, RECORD_FIELDS, STREAM_DOCUMENT_BODY
from recordflow.sources.document_index import FolderIndex
from recordflow.sources.folder_table import overwrite_and_read
from recordflow.sources.scratch import materialize, new_workspace
from recordflow.sources.tables import read_for_parsing, read_table


def message_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every message into a typed record, with nulls for unparseable fields.

    No defaults or validation are applied. A value of the wrong type, such as a quoted year, nulls
    only that field.
    """
    return decode_messages(_messages(spark, data_dir)).select(
        "message_id", *RECORD_FIELDS
    )


def records_sorted_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all valid records, globally sorted by descending rating.

    `position` is a consecutive row number starting at 1, with ties broken by message id. The files
    are written in that order.
    """
    return overwrite_and_read(
        sort_by_rating(valid_messages(_messages(spark, data_dir))), new_workspace(spark)
    )


def rejected_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 20 rejected records in full, with the total rejected count.

    Selects the highest-rated records, whose loss matters most. Fields are shown after filling.
    """
    rejected_df = quarantine_rows(validate_messages(_messages(spark, data_dir)))
    return sample_rejected_records(
        materialize(rejected_df.select("message_id", *DOCUMENT_FIELDS))
    )


def quarantine_repair_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay rejected messages with numeric coercion and return those that get indexed.

    Quoted numbers and fractional years or votes are accepted, as they are for pages. All other
    messages remain quarantined.
    """
    workspace = new_workspace(spark)
    quarantine = open_message_quarantine(spark, f"{workspace}/quarantine")
    quarantine.append(quarantine_rows(validate_messages(_messages(spark, data_dir))))
    index = FolderIndex(spark, f"{workspace}/index")
    replay_repairable(quarantine, index)
    documents = decode_documents(index.read(), STREAM_DOCUMENT_BODY)
    return documents.select("message_id", *DOCUMENT_FIELDS)


def message_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the keys and value types observed in message payloads.

    Returns one row per top-level key and JSON type, with when it was first and last received. This
    exposes schema drift, since decoding silently ignores unknown keys and nulls mistyped values.
    """
    return profile_schema(_messages(spark, data_dir))


def producer_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid, unparseable, duplicate and late messages per producer.

    `blank` messages decode to six nulls, `repeats` are byte-identical duplicates, `late` messages
    took over ten minutes to arrive, and `clock_ahead` messages have `received_at` before `sent_at`.
    """
    return build_producer_scorecard(_messages(spark, data_dir))


def rejection_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare per-field validation failure rates across producers."""
    return compare_failure_rates(validate_messages(_messages(spark, data_dir)))


def topic_traffic_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report message count, bytes and delivery latency per hour and log partition."""
    return hourly_traffic(read_table(spark, data_dir, "movie_messages"))


def log_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of topic offsets that were never ingested.

    Returns one row per gap in a log partition, with the arrival times of the messages on either
    side so the gap can be correlated with an outage.
    """
    return offset_gaps(read_table(spark, data_dir, "movie_messages"))


def vote_count_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find valid messages whose vote count decreased, a sign of stale source data.

    Each is compared with the film's previous valid message by send time, across all producers.
    """
    return vote_regressions(valid_messages(_messages(spark, data_dir)))


def message_snapshot_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each valid message to its film's latest daily snapshot.

    Uses the film's top row (by vote count, then rating) from the latest date on or before the send
    date, with no lookback limit. The snapshot columns are null if there is no match.
    """
    snapshots = read_table(spark, data_dir, "movie_snapshots")
    return join_latest_snapshot(valid_messages(_messages(spark, data_dir)), snapshots)


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_for_parsing(spark, data_dir, "movie_messages")
