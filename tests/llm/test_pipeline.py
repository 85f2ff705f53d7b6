"""Tests for the corpus pipeline, using documents that target each filter stage."""

import pytest

import corpus_pipeline
from recordflow.sources.literals import literal_rows
from recordflow.sources.scratch import save_scratch_table
from recordflow.sources.tables import read_table
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ID_DOCS,
    documents,
    replace_random_words,
    generate_text,
)

CLEAN_DOCS = [(n, generate_text(n, 150)) for n in range(100, 140)] + [
    (140, generate_text(140, 3000, vocabulary=10**6))
]
# Synthetic, deliberately corrupted text.
LOW_QUALITY_DOCS = [
    (n, generate_text(n, 100).upper().replace(" ", "!!! ")) for n in range(200, 220)
]
REMOVED_DOCS_BY_STAGE = {
    "quality_classifier": [*LOW_QUALITY_DOCS, (300, None), (301, " ")],
    "exact_dedup": [
        (302, generate_text(100, 150).replace(" ", "\n")),
        EDGE_CASE_ID_DOCS[0],
        EDGE_CASE_ID_DOCS[3],
    ],
    "ngram_jaccard_join": [(303, replace_random_words(generate_text(101, 150), 2, 0))],
    "benchmark_decontamination": [
        (304, f"{generate_text(304, 120)} {generate_text(999, 20)}")
    ],
}
RETAINED_DOCS = [
    *CLEAN_DOCS,
    EDGE_CASE_ID_DOCS[1],
    EDGE_CASE_ID_DOCS[2],
    *EDGE_CASE_ID_DOCS[4:],
]


def write_corpus(spark, corpus_dir, rows):
    labels = (
        [(n, 1) for n, _ in CLEAN_DOCS[:25]]
        + [(n, 0) for n, _ in LOW_QUALITY_DOCS[:12]]
        + [(None, None)]
    )
    tables = {
        "documents": documents(spark, rows),
        "labels": literal_rows(spark, "doc_id bigint, quality int", labels),
        "benchmark": literal_rows(
            spark, "item_id bigint, text string", [(1, generate_text(999, 20))]
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(corpus_dir / f"{name}.parquet"))
    return str(corpus_dir)


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    rows = sum(REMOVED_DOCS_BY_STAGE.values(), RETAINED_DOCS)
    corpus_dir = write_corpus(spark, tmp_path, rows)
    docs_df = read_table(spark, corpus_dir, "documents")
    *filters, (_, pack) = corpus_pipeline.PIPELINE_STAGES
    assert [name for name, _ in filters] == list(REMOVED_DOCS_BY_STAGE)
    for name, stage in filters:
        docs_df = save_scratch_table(stage(spark, docs_df, corpus_dir))
        for row in REMOVED_DOCS_BY_STAGE[name]:
            rows.remove(row)
        assert_same_rows(docs_df, documents(spark, rows))
    first_chunks_df = (
        pack(spark, docs_df, corpus_dir).filter("piece = 0").select("doc_id")
    )
    assert_same_rows(first_chunks_df, [row[:1] for row in RETAINED_DOCS])


@pytest.mark.parametrize("rows", [CLEAN_DOCS[:2], []], ids=len)
def test_run_deduplicates_and_packs_documents(spark, tmp_path, rows):
    packed_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, rows + rows))
    assert_same_rows(packed_df.select("doc_id"), [row[:1] for row in rows])
