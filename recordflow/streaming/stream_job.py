"""Streaming job that indexes valid messages, quarantines invalid ones and counts both.

Writes are idempotent: every output is written under its micro-batch label, so a replay after a
failure or restart leaves existing data unchanged.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from recordflow.messages.quarantine import open_message_quarantine, quarantine_rows
from recordflow.operators.codec import encode_documents
from recordflow.operators.rules import STREAM_RULES, Rule
from recordflow.operators.validation import validate_messages, validity_counts
from recordflow.schemas import MESSAGE_ORIGIN
from recordflow.session import run_concurrently
from recordflow.sources.document_index import STREAM_INDEX, DocumentIndex, IndexCatalog
from recordflow.sources.folder_table import FolderTable
from recordflow.sources.keyed_table import KeyedTable
from recordflow.sources.literals import literal_rows
from recordflow.sources.metrics import (
    INVALID_ROWS,
    STREAM_JOB,
    VALID_ROWS,
    MetricFolder,
    MetricSink,
)
from recordflow.streaming.micro_batches import start_micro_batches

_COUNTS_SCHEMA = "batch string, valid bigint, invalid bigint, valid_total bigint, invalid_total bigint"

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StreamOutputs:
    """The job's sinks. `counts` has one row per micro-batch, with running totals that survive restarts."""

    index: DocumentIndex
    quarantine: FolderTable
    counts: KeyedTable
    metrics: MetricSink

    @classmethod
    def in_folder(cls, spark: SparkSession, root: str) -> "StreamOutputs":
        return cls(
            index=IndexCatalog(spark, f"{root}/indexes")[STREAM_INDEX],
            quarantine=open_message_quarantine(spark, f"{root}/quarantine/messages"),
            counts=KeyedTable(
                spark,
                f"{root}/stream_counts",
                _COUNTS_SCHEMA,
                ["batch"],
                compact_after=None,
            ),
            metrics=MetricFolder(spark, f"{root}/metrics"),
        )

    def deliver(self, validated_df: DataFrame, label: str) -> None:
        """Write a non-empty micro-batch to the index and quarantine, then record its counts.

        A replay reuses the stored counts, so its messages are read only if a sink needs them.
        """
        spark = validated_df.sparkSession
        is_new = not self.counts.has_label(label)
        last_counts = self.counts.last_written().first()
        if is_new or last_counts.batch != label:
            valid_count, invalid_count = validity_counts(validated_df).first()
        else:
            valid_count = last_counts.valid
            invalid_count = last_counts.invalid
        if not valid_count + invalid_count:
            return
        doc_id = concat_ws("-", lit(label), *MESSAGE_ORIGIN)
        origin_columns = (*MESSAGE_ORIGIN, "received_at")
        documents = encode_documents(
            validated_df.filter("is_valid"), doc_id, origin_columns
        )
        run_concurrently(
            spark,
            lambda: self.index.append(documents, label),
            lambda: self.quarantine.append(quarantine_rows(validated_df), label),
        )
        valid_total, invalid_total = (
            (last_counts.valid_total, last_counts.invalid_total)
            if last_counts
            else (0, 0)
        )
        if is_new:
            valid_total = valid_total + valid_count
            invalid_total = invalid_total + invalid_count
        counts_df = literal_rows(
            spark,
            _COUNTS_SCHEMA,
            [(label, valid_count, invalid_count, valid_total, invalid_total)],
        )
        totals = {VALID_ROWS: valid_total, INVALID_ROWS: invalid_total}
        run_concurrently(
            spark,
            lambda: self.counts.upsert(counts_df, label if is_new else ""),
            lambda: self.metrics.push(STREAM_JOB, totals),
        )
        _log.info(
            "Micro-batch %s: %d indexed, %d set aside",
            label,
            valid_count,
            invalid_count,
        )

    def counters(self) -> DataFrame:
        """Return the valid and invalid row counters, summed over all stored micro-batch counts."""
        samples = [
            struct(
                lit(metric.name).alias("metric"),
                lit(STREAM_JOB).alias("job"),
                lit(metric.type).alias("type"),
                zeroifnull(F.sum(column)).cast("double").alias("value"),
            )
            for metric, column in ((VALID_ROWS, "valid"), (INVALID_ROWS, "invalid"))
        ]
        return self.counts.read().agg(inline(array(*samples)))


def validate_for_delivery(
    messages: DataFrame, rules: Sequence[Rule] = STREAM_RULES
) -> DataFrame:
    """Validate messages. Only rejected ones keep their raw bytes, halving a cached batch's size."""
    raw_if_rejected = when(~col("is_valid"), col("value"))
    return validate_messages(messages, rules).withColumn("value", raw_if_rejected)


def start_stream_job(
    messages: DataFrame,
    outputs: StreamOutputs,
    checkpoint: str,
    interval: str | None = None,
    rules: Sequence[Rule] = STREAM_RULES,
) -> StreamingQuery:
    """Consume a message stream, triggering every `interval` or, if unset, running until caught up."""
    validated_df = validate_for_delivery(messages, rules)
    _log.info("Schema of the judged messages:\n%s", validated_df.schema.treeString())
    return start_micro_batches(
        validated_df, outputs.deliver, checkpoint, interval, skip_empty=False
    )
