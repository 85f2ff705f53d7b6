"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the input table directory. All
stages except the last filter rows without modifying them. See the underlying operators for how
nulls, duplicate rows and empty tables are handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from recordflow.llm import decontamination, exact_dedup, jaccard_join, packing, quality
from recordflow.llm.queries import END_OF_DOCUMENT, SEQUENCE_TOKENS
from recordflow.llm.subwords import resolve_tokenizer_path
from recordflow.sources.scratch import save_scratch_table
from recordflow.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop blank documents and those rejected by a quality classifier co-trained on `labels`."""
    model = quality.train_quality_model(docs, read_table(spark, sf_dir, "labels"))
    return quality.drop_low_quality(docs, model)


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace. Keep the longest, breaking ties by smallest id."""
    return exact_dedup.drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (80% Jaccard similarity, 5-word shingles)."""
    return jaccard_join.drop_near_duplicates(docs, shingle=5, percent=80)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% of their words in 13-grams that appear in `benchmark`."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a packed sequence."""
    chunks = packing.tokenize_and_chunk(
        docs, resolve_tokenizer_path(), SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    return packing.pack_chunks(chunks, SEQUENCE_TOKENS).withColumn(
        "ids_crc32", crc32("ids")
    )


PIPELINE_STAGES = [
    ("quality_classifier", keep_good_quality),
    ("exact_dedup", keep_one_exact_copy),
    ("ngram_jaccard_join", keep_one_near_copy),
    ("benchmark_decontamination", keep_uncontaminated),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, writing each stage's output to Parquet and reading it back."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in PIPELINE_STAGES:
        docs = save_scratch_table(stage(spark, docs, sf_dir))
    return docs
