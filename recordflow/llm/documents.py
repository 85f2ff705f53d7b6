"""Helpers for document tables: any DataFrame with an integer `doc_id` and a string `text`.

Ids should be unique, but no operator relies on it. Results are joined back to their rows using
`doc_id` and `text_hash` as a composite join key.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from recordflow.llm.workers import configure_workers
from recordflow.operators.skew import fits_broadcast, plan_lookup
from recordflow.sources.scratch import save_scratch_table

_DOCUMENT_KEY = ["doc_id", "text_hash"]


def sanitize_text(column: str = "text") -> Column:
    """Cast the column to string, replacing null with "" and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def text_hash() -> Column:
    return xxhash64(sanitize_text()).alias("text_hash")


def select_texts(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select `doc_id`, sanitized `text` and any extra columns as input for Arrow functions."""
    configure_workers(docs.sparkSession)
    return docs.select(_doc_id(), sanitize_text().alias("text"), *extra_columns)


def filter_documents(docs: DataFrame, keep_flags: DataFrame, once: bool) -> DataFrame:
    """Return the unmodified rows of `docs` marked as kept in `keep_flags` (doc_id, text_hash, kept).

    `keep_flags` must have one row per input row. If `once` is set, rows are also deduplicated by id
    and text. Only the keys to drop or deduplicate are joined to the documents, which avoids
    shuffling the texts when there are few such keys.
    """
    key_stats = keep_flags.groupBy(*_DOCUMENT_KEY).agg(
        F.max("kept").alias("kept"), count("*").alias("n")
    )
    affected_keys = key_stats.filter(~col("kept") | (lit(once) & (col("n") > 1))).drop(
        "n"
    )
    affected_keys = save_scratch_table(affected_keys)

    keyed_df = docs.select(_doc_id(), text_hash(), struct("*").alias("row"))
    joined_df = plan_lookup(
        keyed_df, _DOCUMENT_KEY, ["text_hash"], fits_broadcast(affected_keys)
    )(affected_keys)
    filtered_df = joined_df.filter(col("kept").isNull())
    if once and not affected_keys.filter("kept").isEmpty():
        filtered_df = filtered_df.unionByName(
            joined_df.filter("kept").dropDuplicates(_DOCUMENT_KEY)
        )
    return filtered_df.select("row.*")


def _doc_id() -> Column:
    return col("doc_id").cast("bigint").alias("doc_id")
