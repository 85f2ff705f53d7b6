"""Index counts, compaction, retention and revalidation. Safe with concurrent streaming appends.

Each job processes all indexes at once, so its query plan doesn't grow with the number of indexes.
"""

import logging
from collections.abc import Iterable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    count,
    format_string,
    from_json,
    lit,
    map_filter,
    regexp_replace,
    struct,
    to_json,
    when,
)

from recordflow.functions.times import to_micros, micros_between
from recordflow.indexes.film_index import get_latest_documents
from recordflow.operators.cleaning import fill_missing, with_decade
from recordflow.operators.codec import decode_documents
from recordflow.operators.rules import (
    LAST_YEAR,
    batch_rules,
    violates_any_rule,
    stream_rules,
)
from recordflow.schemas import INDEX_DOCUMENT, RECORD, RECORD_FIELDS
from recordflow.sources.document_index import (
    READ_ERRORS,
    STREAM_INDEX,
    IndexCatalog,
    IndexSnapshot,
)
from recordflow.sources.folder_table import FolderTable
from recordflow.sources.literals import literal_rows
from recordflow.sources.scratch import materialize

RETENTION = timedelta(days=14)

_INDEX_SIZE_SCHEMA = (
    "index_name string, readable boolean, documents bigint, last_indexed_at timestamp"
)
_DOCUMENT_COLUMNS = ("doc_id", "index_name", "indexed_at", "body")

_log = logging.getLogger(__name__)


def open_removed_documents_table(spark: SparkSession, path: str) -> FolderTable:
    """Open a quarantine or archive table for documents removed from an index."""
    return FolderTable(spark, path, INDEX_DOCUMENT)


def get_index_sizes(catalog: IndexCatalog, expected: Iterable[str] = ()) -> DataFrame:
    """Return the document count of every stored or expected index, flagging unreadable ones."""
    return _scan_index_sizes(catalog, sorted({*catalog.names(), *expected}))


def compact_indexes(catalog: IndexCatalog) -> DataFrame:
    """Deduplicate each index on the record fields, keeping and returning the earliest documents."""
    snapshot = IndexSnapshot(catalog)
    documents = snapshot.read()
    earliest = F.min(
        struct("indexed_at", "doc_id", struct(*documents.columns).alias("whole"))
    )
    deduplicated = materialize(
        decode_documents(documents, RECORD)
        .groupBy("index_name", *RECORD_FIELDS)
        .agg(
            earliest["whole"].alias("kept"),
            count("*").alias("copies"),
            F.max("indexed_at").alias("last_indexed_at"),
        )
        .select("kept.*", "copies", "last_indexed_at")
    )
    snapshot.replace(deduplicated.select(documents.columns))
    return deduplicated.select(*_DOCUMENT_COLUMNS, "copies", "last_indexed_at")


def revalidate_indexes(
    catalog: IndexCatalog, quarantine: FolderTable, last_year: int = LAST_YEAR
) -> DataFrame:
    """Quarantine documents that violate the current rules, fix decades and return the changes."""
    snapshot = IndexSnapshot(catalog)
    documents = snapshot.read()
    records = with_decade(
        decode_documents(documents).withColumnRenamed("decade", "old_decade")
    )
    # Batch rules apply before missing values are filled; stream rules apply afterward.
    records = fill_missing(
        records.withColumn("fails_batch", violates_any_rule(batch_rules(last_year)))
    )
    is_stream_doc = col("index_name") == STREAM_INDEX
    is_invalid = when(
        is_stream_doc, violates_any_rule(stream_rules(last_year))
    ).otherwise(col("fails_batch"))
    has_wrong_decade = ~col("old_decade").eqNullSafe(col("decade"))
    validated = materialize(
        records.select(
            *documents.columns,
            when(is_invalid, "drop")
            .when(has_wrong_decade, "fix_decade")
            .alias("action"),
            "old_decade",
            when(~is_invalid, col("decade")).alias("new_decade"),
        )
    )
    action = col("action")
    changes = validated.filter(action.isNotNull())
    if affected_indexes := _collect_index_names(changes):
        _save_removed_documents(validated.filter(action == "drop"), quarantine)
        body = col("body")
        body = when(action == "fix_decade", _with_new_decade(body)).otherwise(body)
        retained = validated.filter(~action.eqNullSafe("drop")).withColumn("body", body)
        snapshot.replace(retained.select(documents.columns), affected_indexes)
    return changes.select("doc_id", "index_name", "action", "old_decade", "new_decade")


def expire_documents(
    catalog: IndexCatalog, archive: FolderTable, retention: timedelta = RETENTION
) -> DataFrame:
    """Archive documents indexed more than `retention` before the newest document in their index.

    Each film's latest document is retained regardless of age, so every film remains searchable.
    Returns the archived documents.
    """
    snapshot = IndexSnapshot(catalog)
    documents = snapshot.read()
    join_keys = ["index_name", "doc_id"]
    latest_per_film = get_latest_documents(
        documents, "title string, year int", per=["index_name"]
    )
    # One row per index, so it is small enough to broadcast.
    max_indexed_at = documents.groupBy("index_name").agg(
        F.max("indexed_at").alias("newest")
    )
    is_past_retention = micros_between("indexed_at", "newest") > to_micros(retention)
    flagged = materialize(
        documents.join(broadcast(max_indexed_at), "index_name")
        .join(
            latest_per_film.select(*join_keys, lit(True).alias("is_latest")),
            join_keys,
            "left",
        )
        .select(
            *documents.columns,
            (is_past_retention & col("is_latest").isNull()).alias("expires"),
        )
    )
    expired = flagged.filter("expires").select(*_DOCUMENT_COLUMNS)
    if affected_indexes := _collect_index_names(expired):
        _save_removed_documents(expired, archive)
        snapshot.replace(
            flagged.filter(~col("expires")).drop("expires"), affected_indexes
        )
    return expired


def _scan_index_sizes(catalog: IndexCatalog, index_names: Sequence[str]) -> DataFrame:
    """Count documents per index in one scan, bisecting on failure to isolate unreadable indexes."""
    try:
        snapshot = IndexSnapshot(catalog, index_names)
        agg_exprs = count("*").alias("documents"), F.max("indexed_at").alias(
            "last_indexed_at"
        )
        index_stats = materialize(snapshot.read().groupBy("index_name").agg(*agg_exprs))
    except READ_ERRORS as error:
        if len(index_names) > 1:
            return _scan_index_sizes(catalog, index_names[::2]).union(
                _scan_index_sizes(catalog, index_names[1::2])
            )
        _log.warning("Could not read the index %s: %s", index_names, error)
        return literal_rows(
            catalog.spark,
            _INDEX_SIZE_SCHEMA,
            [(name, False, 0, None) for name in index_names],
        )
    statuses = [(name, snapshot.has(name)) for name in index_names]
    statuses = literal_rows(
        catalog.spark, "index_name string, readable boolean", statuses
    )
    return statuses.join(index_stats, "index_name", "left").fillna({"documents": 0})


def _collect_index_names(documents: DataFrame) -> list[str]:
    return [name for (name,) in documents.select("index_name").distinct().collect()]


def _save_removed_documents(documents: DataFrame, target_table: FolderTable) -> None:
    """Save documents before removal from the index. Idempotent when rerun after a crash."""
    target_table.append(
        documents.join(target_table.read(), ["index_name", "doc_id"], "left_anti")
    )


def _with_new_decade(body: Column) -> Column:
    """Replace the decade in a JSON body, preserving fields that aren't in any schema."""
    fields = from_json(body, "map<string,variant>")
    without_decade = to_json(map_filter(fields, lambda key, _: key != "decade"))
    # If parsing fails, the old decade remains and the appended duplicate key overrides it.
    unclosed_json = regexp_replace(coalesce(without_decade, body), r"\}[^}]*\z", "")
    return concat(unclosed_json, format_string(',"decade":%d}', "new_decade"))
