"""Compute the metrics for one full cycle of all three jobs without writing their other outputs."""

from pyspark.sql import DataFrame

from recordflow.operators.extraction import parse_pages
from recordflow.operators.gate import evaluate_quality_gate
from recordflow.operators.validation import validate_messages, validity_counts
from recordflow.plans.ingest import count_pages
from recordflow.session import run_concurrently
from recordflow.sources import metrics


def push_cycle_metrics(
    pages: DataFrame,
    messages: DataFrame,
    records: DataFrame,
    stream_documents: DataFrame,
    sink: metrics.MetricSink,
) -> None:
    """Push the ingest, stream and batch metrics for these inputs, in that order.

    `stream_documents` is the stream index before the cycle. This restores a metrics gateway that
    has lost its state, at the cost of one scan per input.
    """
    ingest_result, stream_counts, verdict, initial_doc_count = run_concurrently(
        pages.sparkSession,
        lambda: count_pages(parse_pages(pages)),
        lambda: validity_counts(validate_messages(messages)).first(),
        lambda: evaluate_quality_gate(records).first(),
        stream_documents.count,
    )
    sink.push(metrics.INGEST_JOB, {metrics.SCRAPED_RECORDS: ingest_result.records})
    sink.push(
        metrics.STREAM_JOB,
        {
            metrics.VALID_ROWS: stream_counts.valid,
            metrics.INVALID_ROWS: stream_counts.invalid,
        },
    )
    sink.push(
        metrics.BATCH_JOB,
        {
            metrics.BATCH_SUCCESS: verdict.passed,
            metrics.STREAM_INDEX_SIZE: initial_doc_count + stream_counts.valid,
        },
    )
