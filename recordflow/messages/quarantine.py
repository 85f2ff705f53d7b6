"""Quarantine, inspect and replay messages rejected by the stream."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, desc, from_json, lit, struct

from recordflow.functions.json_values import convert_to_fraction, convert_to_int
from recordflow.operators.codec import encode_documents
from recordflow.operators.groups import top_rows
from recordflow.operators.projection import with_columns_once
from recordflow.operators.rules import STREAM_RULES, Rule
from recordflow.operators.validation import validate_records
from recordflow.schemas import DOCUMENT_FIELDS, MESSAGE_ORIGIN, STREAM_DOCUMENT_BODY
from recordflow.sources.document_index import DocumentIndex, FolderIndex
from recordflow.sources.folder_table import FolderTable
from recordflow.sources.scratch import materialize

_QUARANTINE_SCHEMA = (
    "message_id bigint, log_partition bigint, log_offset bigint, value binary, "
    f"{STREAM_DOCUMENT_BODY}, reasons string"
)
_REPAIRED = "repaired"


def open_message_quarantine(spark: SparkSession, path: str) -> FolderTable:
    return FolderTable(spark, path, _QUARANTINE_SCHEMA)


def quarantine_rows(validated_df: DataFrame) -> DataFrame:
    """Return invalid messages, including duplicates, with their raw payloads and filled fields."""
    rejected_df = validated_df.filter(~col("is_valid"))
    return rejected_df.select(*MESSAGE_ORIGIN, "value", *DOCUMENT_FIELDS, "reasons")


def sample_rejected_records(
    quarantined_df: DataFrame, sample_size: int = 20
) -> DataFrame:
    """Return the highest-rated rejected records in full, each with the total rejected count."""
    records = quarantined_df.select("message_id", *DOCUMENT_FIELDS)
    sample = top_rows(records, [desc("rating"), "message_id"], sample_size, "position")
    return sample.withColumn(
        "invalid_total", lit(quarantined_df.count()).cast("bigint")
    )


def replay_repairable(
    quarantine: FolderTable, index: DocumentIndex, rules: Sequence[Rule] = STREAM_RULES
) -> None:
    """Move messages to the index if they are valid after the numeric coercion used for pages.

    Document ids are derived from the source message, so the replay is idempotent: if interrupted
    between the two writes, it can be rerun without indexing duplicates.
    """
    commits = quarantine.commits()
    revalidated_df = materialize(
        validate_records(_with_converted_numbers(quarantine.read(commits)), rules)
    )
    repaired_df = revalidated_df.filter("is_valid")
    if repaired_df.isEmpty():
        return
    doc_id = concat_ws("-", lit(_REPAIRED), *MESSAGE_ORIGIN)
    documents = encode_documents(repaired_df, doc_id, MESSAGE_ORIGIN)
    if isinstance(index, FolderIndex):
        # Skip documents that are already indexed. Other index types upsert by document id.
        already_indexed_df = index.read().filter(col("doc_id").startswith(_REPAIRED))
        documents = documents.join(already_indexed_df, "doc_id", "left_anti")
    index.append(documents)
    quarantine.replace(
        revalidated_df.filter(~col("is_valid")).select("stored.*"), based_on=commits
    )


def _with_converted_numbers(quarantined_df: DataFrame) -> DataFrame:
    """Reparse the numeric fields from the raw payload, preserving the original row in `stored`."""
    variant_schema = "year variant, rating variant, vote_count variant"
    parsed_df = quarantined_df.select(
        struct("*").alias("stored"),
        from_json(col("value").cast("string"), variant_schema).alias("numbers"),
        *MESSAGE_ORIGIN,
        "title",
        "image",
        "plot",
    )
    converted_df = with_columns_once(
        parsed_df,
        year=convert_to_int(col("numbers.year")),
        rating=convert_to_fraction(col("numbers.rating"), "float"),
        vote_count=convert_to_int(col("numbers.vote_count")),
    )
    return converted_df.drop("numbers")
