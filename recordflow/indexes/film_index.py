"""An index that stores one current document per film instead of one per message."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from recordflow.functions.records import has_film_key
from recordflow.operators.cleaning import with_decade
from recordflow.operators.codec import decode_documents
from recordflow.operators.groups import max_row_per_group
from recordflow.schemas import DOCUMENT_FIELDS, FILM_KEY, RECORD, STREAM_DOCUMENT_BODY
from recordflow.sources.keyed_table import KeyedTable

_FILM_DOCUMENT_SCHEMA = f"{STREAM_DOCUMENT_BODY}, as_of timestamp, action string"


def get_latest_documents(
    documents: DataFrame, schema: str = RECORD, per: Sequence[str] = ()
) -> DataFrame:
    """Return each film's most recently indexed document, decoded with `schema`.

    `per` lists additional columns to group by alongside the film key.
    """
    records = decode_documents(
        documents.select(*per, "doc_id", "indexed_at", "body"), schema
    )
    films = records.filter(has_film_key()).drop("body")
    return max_row_per_group(films, [*per, *FILM_KEY], ["indexed_at", "doc_id"])


class FilmIndex:
    """A keyed table of each film's current document.

    `as_of` is the effective time of the document's data; `action` is the operation that wrote it.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._films = KeyedTable(spark, path, _FILM_DOCUMENT_SCHEMA, FILM_KEY)

    def read(self) -> DataFrame:
        return self._films.read()

    def seed(self, documents: DataFrame) -> None:
        """Populate an empty index from an append-only index."""
        latest = get_latest_documents(documents).withColumn(
            "rating", col("rating").cast("float")
        )
        as_of = col("indexed_at").alias("as_of")
        action = lit("kept").alias("action")
        self._films.upsert(with_decade(latest).select(*DOCUMENT_FIELDS, as_of, action))

    def merge(self, valid_messages: DataFrame) -> None:
        """Upsert each film's latest valid message, if newer than its document, in one commit."""
        messages = valid_messages.select(
            *DOCUMENT_FIELDS, col("sent_at").alias("as_of"), "message_id"
        )
        latest = max_row_per_group(messages, FILM_KEY, ["as_of", "message_id"])
        stored = self.read().select(*FILM_KEY, col("as_of").alias("stored_as_of"))
        is_new = col("stored_as_of").isNull()
        action = when(is_new, "inserted").otherwise("updated")
        self._films.upsert(
            latest.join(stored, list(FILM_KEY), "left")
            .filter(is_new | (col("as_of") > col("stored_as_of")))
            .select(*DOCUMENT_FIELDS, "as_of", action.alias("action"))
        )
