"""Per-film reconciliation of the record table with the batch and stream indexes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, least, when

from recordflow.functions.records import has_film_key
from recordflow.operators.codec import decode_documents
from recordflow.schemas import FILM_KEY
from recordflow.sources.document_index import BATCH_INDEX, STREAM_INDEX


def reconcile(records: DataFrame, documents: DataFrame) -> DataFrame:
    """Find missing, orphaned and outdated documents, with one aggregation and no join."""
    index_name = col("index_name")
    indexed_records = decode_documents(
        documents.filter(index_name.isin(BATCH_INDEX, STREAM_INDEX)),
        "title string, year int, vote_count int",
    )
    is_table_row = index_name.isNull()
    votes = col("vote_count")
    film_stats = (
        indexed_records.unionByName(records, allowMissingColumns=True)
        .filter(has_film_key())
        .groupBy(*FILM_KEY)
        .agg(
            count_if(is_table_row).alias("table_rows"),
            count_if(index_name == BATCH_INDEX).alias("batch_docs"),
            count_if(index_name == STREAM_INDEX).alias("stream_docs"),
            F.max(when(is_table_row, votes)).alias("table_votes"),
            F.max(when(~is_table_row, votes)).alias("index_votes"),
        )
    )
    status = (
        when(col("table_rows") == 0, "orphan")
        .when(greatest("batch_docs", "stream_docs") == 0, "unindexed")
        .when(least("batch_docs", "stream_docs") == 0, "one_index")
        .when(col("index_votes") < col("table_votes"), "outdated")
        .otherwise("ok")
    )
    return film_stats.withColumn("status", status)
