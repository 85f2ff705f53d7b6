"""Run the corpus operators on a directory of tables, replacing large outputs with digests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lower,
    sha2,
    size,
    transform,
)

from recordflow.llm import (
    decontamination,
    exact_dedup,
    jaccard_join,
    lm_scoring,
    packing,
    quality,
    secret_scan,
    substring_dedup,
)
from recordflow.llm.subwords import resolve_tokenizer_path
from recordflow.sources.tables import read_table

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts by kind, a digest of its pattern spans, and all spans.

    A pattern span covers the whole match, so an assignment's span starts at the keyword.
    """
    secrets = secret_scan.find_secrets(
        read_table(spark, data_dir, "documents"), whole_matches=True
    )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def count_secrets(kind: str) -> Column:
        return size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(formatted, ",")

    return secrets.select(
        "doc_id",
        *map(count_secrets, secret_scan.PATTERNS),
        sha2(format_spans(filter_by_kind(*secret_scan.PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("secrets")).alias("spans"),
        count_secrets(secret_scan.RANDOM_KIND),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's per-view and combined probabilities of good quality, and `keep` flag."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return quality.score_quality(docs, labels)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in previously seen 20-word windows and hash the remaining text."""
    docs = read_table(spark, data_dir, "documents")
    cleaned = substring_dedup.remove_repeated_passages(docs, window=20)
    digest = sha2("kept_text", 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", digest)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's 13-gram benchmark overlap: matched words and matched items."""
    docs, items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(docs, items).select(
        "doc_id",
        "n_words",
        size("hit_words").cast("bigint").alias("n_hit"),
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents, linking those whose 4-word shingle sets have Jaccard similarity >= 85%."""
    docs = read_table(spark, data_dir, "documents")
    return jaccard_join.cluster_near_duplicates(docs, shingle=4, percent=85).drop(
        "text_hash"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's token id checksum and its position in a packed sequence."""
    docs = read_table(spark, data_dir, "documents")
    chunks = packing.tokenize_and_chunk(
        docs, resolve_tokenizer_path(), SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    checksummed = chunks.withColumn("ids_crc32", crc32("ids")).drop("ids")
    return packing.pack_chunks(checksummed, SEQUENCE_TOKENS)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under models trained on 90% of the corpus."""
    is_held_out = crc32(col("doc_id").cast("string")) % 10 == 0
    docs = read_table(spark, data_dir, "documents")
    return lm_scoring.score_documents(docs, is_held_out, resolve_tokenizer_path())


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained among its exact duplicates, ignoring whitespace."""
    duplicates = exact_dedup.find_exact_duplicates(
        read_table(spark, data_dir, "documents")
    )
    digest = lower(F.hex("digest")).alias("text_sha256")
    return duplicates.select("doc_id", "keep_id", "group_size", "kept", digest)
