"""Daily batch job: stage the records, add the decade, and index them if the quality gate passes.

`run_batch` validates one table as a whole. `run_dates`, `run_charts` and `run_chart_days` process
all dates or charts of a larger table at once, producing a separate verdict for each.
"""

import logging
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date
from operator import attrgetter
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    bool_and,
    col,
    concat_ws,
    current_timestamp,
    lit,
    monotonically_increasing_id,
    sha2,
    struct,
    substring,
)

from recordflow.functions.json_values import to_json_with_nulls
from recordflow.functions.times import utc_day
from recordflow.operators.cleaning import with_decade
from recordflow.operators.codec import encode_documents
from recordflow.operators.gate import (
    VERDICT_SCHEMA,
    QualityGateError,
    evaluate_quality_gate,
)
from recordflow.operators.multisets import number_copies
from recordflow.operators.rules import BATCH_RULES, Rule
from recordflow.operators.snapshot_days import DATE_LIST, row_per_date, snapshot_dates
from recordflow.sources.document_index import (
    BATCH_INDEX,
    READ_ERRORS,
    STREAM_INDEX,
    DocumentIndex,
    FolderIndex,
    IndexCatalog,
    count_or_zero,
)
from recordflow.sources.folder_table import FolderTable, overwrite_and_read
from recordflow.sources.literals import literal_rows
from recordflow.sources.metrics import (
    BATCH_JOB,
    BATCH_SUCCESS,
    STREAM_INDEX_SIZE,
    MetricFolder,
    MetricSink,
)
from recordflow.sources.scratch import materialize

SOURCE_VIEW = "batch_source"

_DATED_VERDICT_SCHEMA = f"snapshot_date date, {VERDICT_SCHEMA}"
# Document counts of the batch and stream indexes, stored for backfilled dates.
_INDEX_SIZES_SCHEMA = f"batch_docs bigint, {STREAM_INDEX_SIZE.name} bigint"
_STORED_VERDICT_SCHEMA = f"url string, {_DATED_VERDICT_SCHEMA}, {BATCH_SUCCESS.name} double, {_INDEX_SIZES_SCHEMA}, judged_at timestamp"

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BatchOutputs:
    """Batch sinks. `verdicts` stores results per run, date or chart, and tracks completed dates."""

    staging: str
    index: DocumentIndex
    verdicts: FolderTable
    metrics: MetricSink
    stream_index: DocumentIndex

    @classmethod
    def in_folder(cls, spark: SparkSession, root: str) -> "BatchOutputs":
        indexes = IndexCatalog(spark, f"{root}/indexes")
        return cls(
            staging=f"{root}/staging",
            index=indexes[BATCH_INDEX],
            verdicts=FolderTable(spark, f"{root}/verdicts", _STORED_VERDICT_SCHEMA),
            metrics=MetricFolder(spark, f"{root}/metrics"),
            stream_index=indexes[STREAM_INDEX],
        )


@dataclass(frozen=True)
class BatchResult:
    rows_read: int
    docs_indexed: int
    message: str


def run_batch(
    records: DataFrame,
    outputs: BatchOutputs,
    rules: Sequence[Rule] = BATCH_RULES,
    run_id: str = "",
) -> BatchResult:
    """Index all records, or raise `QualityGateError` without indexing any.

    The source is registered as the temp view `SOURCE_VIEW`. Retrying with the same `run_id`
    does not create duplicate documents.
    """
    records.createOrReplaceTempView(SOURCE_VIEW)
    staged_df = stage_records(records, outputs.staging)
    verdict = evaluate_quality_gate(staged_df, rules).first()
    docs_indexed = 0
    if verdict.passed:
        count_before = count_or_zero(outputs.index)
        index_records(staged_df, outputs.index, run_id)
        docs_indexed = outputs.index.count() - count_before
    _finalize_run(
        outputs,
        verdict.passed,
        literal_rows(records.sparkSession, VERDICT_SCHEMA, [verdict]),
    )
    if not verdict.passed:
        raise QualityGateError(verdict)
    return BatchResult(verdict.rows_read, docs_indexed, verdict.message)


def run_dates(
    snapshots: DataFrame,
    outputs: BatchOutputs,
    dates: Collection[date] | None = None,
    rules: Sequence[Rule] = BATCH_RULES,
) -> None:
    """Run the batch for each `snapshot_date`, optionally restricted to `dates`.

    Safe to interrupt at any point and rerun. Dates with a verdict are skipped without being read.
    Documents are committed before their verdict, so a date may be indexed without one. It is then
    revalidated, but its documents are not duplicated.
    """
    if verdicts := index_dates(snapshots, outputs, dates, rules):
        verdicts_df = literal_rows(
            snapshots.sparkSession, _DATED_VERDICT_SCHEMA, verdicts
        )
        _finalize_run(outputs, verdicts[-1].passed, verdicts_df.coalesce(1))


def index_dates(
    snapshots: DataFrame,
    outputs: BatchOutputs,
    dates: Collection[date] | None = None,
    rules: Sequence[Rule] = BATCH_RULES,
) -> list[Row]:
    """Validate and index pending dates. Return their verdicts in order, without storing them."""
    date_col = col("snapshot_date")
    pending_df = snapshots.filter(
        ~date_col.isin(snapshot_dates(outputs.verdicts.read()))
    )
    if dates is not None:
        pending_df = pending_df.filter(date_col.isin(list(dates)))
    if pending_df.isEmpty():
        return []

    staged_df = stage_records(pending_df, outputs.staging, apart_by=["snapshot_date"])
    # Safe to collect: one row per date.
    verdicts_df = evaluate_quality_gate(staged_df, rules, by=["snapshot_date"])
    verdicts = sorted(verdicts_df.collect(), key=attrgetter("snapshot_date"))
    passed_dates = {verdict.snapshot_date for verdict in verdicts if verdict.passed}
    _index_each_date_once(staged_df, passed_dates, outputs.index, ["snapshot_date"])
    return verdicts


def report_backfilled_dates(verdicts: Sequence[Row], outputs: BatchOutputs) -> None:
    """Push metrics and store verdicts from `index_dates` as if each date had run at 00:00 UTC.

    Both document counts are read from the folder indexes as of that time, excluding later
    snapshot dates and messages received since then.
    """
    batch_counts = _documents_by_day(outputs.index, col("snapshot_date"))
    stream_counts = _documents_by_day(outputs.stream_index, utc_day("received_at"))
    report_rows = []
    for verdict in verdicts:
        run_date = verdict.snapshot_date
        batch_docs = sum(
            count for day, count in batch_counts if day is None or day <= run_date
        )
        stream_docs = sum(
            count for day, count in stream_counts if day is None or day < run_date
        )
        if verdict.passed:
            outputs.metrics.push(
                BATCH_JOB, {BATCH_SUCCESS: True, STREAM_INDEX_SIZE: stream_docs}
            )
        report_rows.append(
            (*verdict, batch_docs, stream_docs if verdict.passed else None)
        )
    if report_rows:
        report_df = literal_rows(
            outputs.verdicts.spark,
            f"{_DATED_VERDICT_SCHEMA}, {_INDEX_SIZES_SCHEMA}",
            report_rows,
        )
        _record_verdicts(outputs, report_df.coalesce(1))


def reset_failed_dates(
    outputs: BatchOutputs, dates: Collection[date] | None = None
) -> None:
    """Delete the verdicts of failed dates so that `run_dates` reprocesses their corrected rows."""
    date_col = col("snapshot_date")
    should_reset = date_col.isNotNull() & ~col("passed")
    if dates is not None:
        should_reset &= date_col.isin(list(dates))
    outputs.verdicts.replace(outputs.verdicts.read().filter(~should_reset))


def run_charts(
    records: DataFrame,
    outputs: BatchOutputs,
    rules: Sequence[Rule] = BATCH_RULES,
    run_id: str = "",
) -> DataFrame:
    """Run the batch for each `url` and return the verdicts.

    A chart contains only one page of records, so the join keys are not skewed.
    """
    verdicts_df, valid_df = _validate_charts(
        stage_records(records, outputs.staging), rules, ["url"]
    )
    index_records(valid_df, outputs.index, run_id, ["url"])
    _finalize_run(outputs, verdicts_df.filter(~col("passed")).isEmpty(), verdicts_df)
    return verdicts_df


def run_chart_days(
    records: DataFrame, outputs: BatchOutputs, rules: Sequence[Rule] = BATCH_RULES
) -> None:
    """Run the batch for each `url` and `snapshot_date`. Safe to interrupt, like `run_dates`.

    An unchanged chart can list its dates in `DATE_LIST` instead. It is then staged and validated
    once, and its verdict and documents are written for each of those dates.
    """
    date_col_name = DATE_LIST if DATE_LIST in records.columns else "snapshot_date"
    gate_results = _validate_charts(
        stage_records(records, outputs.staging), rules, [date_col_name, "url"]
    )
    verdicts_df, valid_df = map(row_per_date, gate_results)
    # Safe to collect: one row per date.
    if passed_by_date := dict(
        verdicts_df.groupBy("snapshot_date").agg(bool_and("passed")).collect()
    ):
        _index_each_date_once(
            valid_df, set(passed_by_date), outputs.index, ["snapshot_date", "url"]
        )
        _finalize_run(outputs, passed_by_date[max(passed_by_date)], verdicts_df)


def stage_records(
    records: DataFrame, staging_dir: str, apart_by: Sequence[str] = ()
) -> DataFrame:
    """Stage the records raw and with `decade`, so validation and indexing read the same data."""
    raw_df = overwrite_and_read(records, f"{staging_dir}/raw", apart_by)
    return overwrite_and_read(
        with_decade(raw_df), f"{staging_dir}/with_decade", apart_by
    )


def index_records(
    records: DataFrame,
    index: DocumentIndex,
    run_id: str = "",
    origin: Sequence[str] = (),
) -> None:
    """Append one document per record, including its decade, with a generated ID.

    With a `run_id`, IDs are derived from a content hash, at the cost of a shuffle. Retries then
    produce the same IDs regardless of partitioning, which non-transactional indexes rely on.
    """
    if run_id:
        records = number_copies(records, "_copy")
        suffix = substring(sha2(to_json_with_nulls(records.columns), 256), 1, 32)
    else:
        suffix = monotonically_increasing_id()
    doc_id = concat_ws("-", lit(run_id or uuid4().hex), suffix)
    index.append(encode_documents(records, doc_id, origin), run_id)


def _validate_charts(
    staged_df: DataFrame, rules: Sequence[Rule], keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the verdicts and the records of the charts that passed the quality gate."""
    verdicts_df = materialize(evaluate_quality_gate(staged_df, rules, keys))
    failed_df = verdicts_df.filter(~col("passed")).select(struct(*keys).alias("faulty"))
    return verdicts_df, staged_df.join(
        failed_df, struct(*keys) == col("faulty"), "left_anti"
    )


def _index_each_date_once(
    records: DataFrame, dates: set[date], index: DocumentIndex, origin: Sequence[str]
) -> None:
    """Index idempotently: skip dates already in a folder index; use stable IDs for other types."""
    date_col = col("snapshot_date")
    if not isinstance(index, FolderIndex):
        for day in sorted(dates):
            index_records(
                records.filter(date_col == day), index, day.isoformat(), origin
            )
    elif new_dates := dates.difference(
        snapshot_dates(index.read().filter(date_col.isin(dates)))
    ):
        index_records(records.filter(date_col.isin(new_dates)), index, origin=origin)


def _documents_by_day(index: FolderIndex, date_col: Column) -> list[Row]:
    """Count documents per date (null if undated). Return no rows if the index is unreadable."""
    try:
        return index.read().groupBy(date_col).count().collect()
    except READ_ERRORS as error:
        _log.warning("Could not count the documents of %s: %s", index.path, error)
        return []


def _finalize_run(outputs: BatchOutputs, success: bool, verdicts_df: DataFrame) -> None:
    """Push the metrics, then store the verdicts as the final step."""
    stream_doc_count = count_or_zero(outputs.stream_index)
    outputs.metrics.push(
        BATCH_JOB, {BATCH_SUCCESS: success, STREAM_INDEX_SIZE: stream_doc_count}
    )
    _record_verdicts(outputs, verdicts_df)


def _record_verdicts(outputs: BatchOutputs, verdicts_df: DataFrame) -> None:
    audit_cols = {
        BATCH_SUCCESS.name: col("passed").cast("double"),
        "judged_at": current_timestamp(),
    }
    outputs.verdicts.append(verdicts_df.withColumns(audit_cols))
