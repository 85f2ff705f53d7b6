"""Fault-injection drills that verify stream job replays are idempotent on real storage."""

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from recordflow.plans.drills import PlannedStop, stop
from recordflow.streaming.micro_batches import Handler, start_micro_batches
from recordflow.streaming.stream_job import (
    StreamOutputs,
    validate_for_delivery,
    start_stream_job,
)


def run_with_restart(messages: DataFrame, root: str) -> StreamOutputs:
    """Stop after the second micro-batch is written but before it is checkpointed, then restart."""
    spark = messages.sparkSession
    checkpoint = f"{root}/checkpoint"
    try:
        _run_with_fault_injection(
            messages, StreamOutputs.in_folder(spark, root), checkpoint, stop
        )
    except StreamingQueryException as exc:
        if PlannedStop.__name__ not in str(exc):
            raise

    outputs = StreamOutputs.in_folder(spark, root)
    start_stream_job(messages, outputs, checkpoint).awaitTermination()
    return outputs


def run_with_redelivery(messages: DataFrame, root: str) -> StreamOutputs:
    """Deliver the second micro-batch twice."""
    outputs = StreamOutputs.in_folder(messages.sparkSession, root)
    _run_with_fault_injection(messages, outputs, f"{root}/checkpoint", outputs.deliver)
    return outputs


def _run_with_fault_injection(
    messages: DataFrame, outputs: StreamOutputs, checkpoint: str, inject_fault: Handler
) -> None:
    delivered_labels = []

    def deliver(batch: DataFrame, label: str) -> None:
        outputs.deliver(batch, label)
        # Skip empty micro-batches: they store no counts and have no writes to replay.
        if not outputs.counts.has_label(label):
            return
        delivered_labels.append(label)
        if len(delivered_labels) == 2:
            inject_fault(batch, label)

    stream = validate_for_delivery(messages)
    start_micro_batches(
        stream, deliver, checkpoint, skip_empty=False
    ).awaitTermination()
