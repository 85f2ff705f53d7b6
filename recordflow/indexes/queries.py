"""Index jobs over a directory of tables. Jobs that modify an index run on a stored copy."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from recordflow.indexes.film_index import FilmIndex
from recordflow.indexes.reconcile import reconcile
from recordflow.indexes.search import search_plots
from recordflow.indexes.upkeep import (
    compact_indexes,
    expire_documents,
    get_index_sizes,
    open_removed_documents_table,
    revalidate_indexes,
)
from recordflow.operators.validation import valid_messages
from recordflow.sources.document_index import BATCH_INDEX, STREAM_INDEX, IndexCatalog
from recordflow.sources.scratch import new_workspace
from recordflow.sources.tables import read_for_parsing, read_table

MONITORED_INDEXES = (BATCH_INDEX, STREAM_INDEX, "movies_archive")
SAVED_SEARCHES = ("detective murder", "war", "family secret journey", "love letter")


def index_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the document count of each stored or monitored index, or zero if it is unreadable.

    `readable` distinguishes a missing index from an empty one, so monitoring can continue while
    an index is unavailable.
    """
    return get_index_sizes(_load_index_catalog(spark, data_dir), MONITORED_INDEXES)


def index_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate each index and return the remaining documents.

    Duplicates match on all six record fields, regardless of JSON formatting. The earliest is kept;
    `copies` and `last_indexed_at` summarize its duplicate group.
    """
    return compact_indexes(_load_index_catalog(spark, data_dir))


def index_revalidation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the current rules and return the documents that were dropped or given a new decade.

    The stream index uses the stream rules, and all other indexes use the batch rules. Document IDs
    are preserved, and dropped documents are quarantined.
    """
    quarantine = open_removed_documents_table(spark, new_workspace(spark))
    return revalidate_indexes(_load_index_catalog(spark, data_dir), quarantine)


def index_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive expired documents, except each film's latest, and return the archive.

    A document expires if it was indexed more than fourteen days before the newest in its index.
    """
    archive = open_removed_documents_table(spark, new_workspace(spark))
    expire_documents(_load_index_catalog(spark, data_dir), archive)
    return archive.read()


def index_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the topic's messages into the stream index and return one document per film.

    `action` is 'inserted' for a new film, 'updated' if its latest valid message was newer than its
    document, and 'kept' otherwise.
    """
    documents = read_for_parsing(spark, data_dir, "index_docs")
    index = FilmIndex(spark, new_workspace(spark))
    index.seed(documents.filter(col("index_name") == STREAM_INDEX))
    index.merge(valid_messages(read_for_parsing(spark, data_dir, "movie_messages")))
    return index.read()


def table_index_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each film's table row count, index document counts and reconciliation status.

    `status` is the first match among 'orphan' (not in the table), 'unindexed', 'one_index',
    'outdated' (fewer votes than the table) and 'ok'.
    """
    documents = read_for_parsing(spark, data_dir, "index_docs")
    return reconcile(read_table(spark, data_dir, "movies"), documents)


def index_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten plot matches for each saved search.

    Only each film's latest document across all indexes is searched. A plot matches if it contains
    any query term.
    """
    return search_plots(read_for_parsing(spark, data_dir, "index_docs"), SAVED_SEARCHES)


def _load_index_catalog(spark: SparkSession, data_dir: str) -> IndexCatalog:
    catalog = IndexCatalog(spark, new_workspace(spark))
    catalog.load(read_for_parsing(spark, data_dir, "index_docs"))
    return catalog
