"""Tests for the quality classifier, including its accuracy on held-out labels."""

from statistics import fmean

import numpy as np
import pytest
from pyspark.sql.functions import col, concat_ws, lit

from recordflow.llm import queries
from recordflow.llm.logistic import fit_logistic, sigmoid
from recordflow.llm.quality import (
    CoTrainingConfig,
    drop_low_quality,
    score_quality,
    train_quality_model,
)
from recordflow.sources.literals import literal_rows
from recordflow.sources.tables import read_table
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ID_DOCS,
    EDGE_CASE_TEXT_DOCS,
    documents,
    generate_text,
    sample_rows,
    words_of,
)

LABEL_SCHEMA = "doc_id bigint, quality int"


def test_logistic_regression_recovers_true_weights():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(20_000, 3))
    model = fit_logistic(
        features, rng.random(20_000) < sigmoid(features @ [2, -1, 0] + 1), 0.1
    )
    assert [*model.weights, model.intercept] == pytest.approx([2, -1, 0, 1], abs=0.1)


def test_held_out_labels_are_predicted_with_calibrated_scores(spark, data_root):
    docs_df, labels_df = (
        read_table(spark, str(data_root / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    scored_df = score_quality(docs_df, labels_df.filter("doc_id % 10 = 0"))
    held_out = scored_df.join(labels_df.filter("doc_id % 10 != 0"), "doc_id").collect()
    assert fmean(row.keep for row in held_out if row.quality) >= 0.99
    assert fmean(not row.keep for row in held_out if not row.quality) >= 0.95
    assert fmean((row.score - row.quality) ** 2 for row in held_out) <= 0.01


def test_sample_document_predictions_match_labels(spark, data_root):
    scored = queries.quality_scores(spark, str(data_root / "sf0.01")).collect()
    predictions = {row.doc_id: row.keep for row in scored}
    assert (
        len(scored)
        == len(predictions)
        == len(sample_rows(data_root, "documents", "doc_id"))
    )
    labels = sample_rows(data_root, "labels", "doc_id", "quality")
    assert fmean(predictions[doc_id] == quality for doc_id, quality in labels) >= 0.99


def test_co_training_improves_metadata_scores_for_unlabelled_sources(spark):
    # Synthetic low-quality texts repeat one word and are as long as the high-quality texts.
    rows = [
        (n, generate_text(n, 60) if n % 2 else f"w{1000 + n} " * 58) for n in range(400)
    ]
    source = concat_ws("-", col("doc_id") % 2, col("doc_id") < 40)
    docs_df = documents(spark, rows).withColumn("source", source)
    labels_df = literal_rows(spark, LABEL_SCHEMA, [(n, n % 2) for n in range(40)])

    def metadata_error(num_rounds):
        scored_df = score_quality(
            docs_df, labels_df, CoTrainingConfig(exchanges=num_rounds)
        ).filter("doc_id >= 40")
        return fmean(
            abs(row.metadata_score - row.doc_id % 2) for row in scored_df.collect()
        )

    assert metadata_error(0) > 0.4
    assert metadata_error(2) < 0.15


def generate_mixed_quality_docs(doc_ids):
    # Synthetic low-quality texts repeat one word and are as long as the high-quality texts.
    return [
        (n, generate_text(n, 60) if n % 2 else f"w{1000 + n} " * 58) for n in doc_ids
    ]


def test_duplicate_labelled_rows_do_not_count_toward_label_limit(spark):
    rows = generate_mixed_quality_docs(range(40))
    config = CoTrainingConfig(most_labels=40, exchanges=0)
    labels_df = literal_rows(spark, LABEL_SCHEMA, [(n, n % 2) for n in range(400)])
    baseline_model, model_with_duplicates = (
        train_quality_model(documents(spark, training_rows), labels_df, config)
        for training_rows in (rows, rows + rows[:2] * 200)
    )
    assert model_with_duplicates.views["content"].weights == pytest.approx(
        baseline_model.views["content"].weights
    )
    filtered_df = drop_low_quality(documents(spark, rows), model_with_duplicates)
    assert_same_rows(filtered_df.select("doc_id", "text"), rows[1::2])


def test_pseudo_labels_exclude_duplicates_and_already_labelled_texts(spark):
    labelled = generate_mixed_quality_docs(range(40))
    unlabelled = generate_mixed_quality_docs(range(40, 46))
    duplicates = list(
        enumerate([text for _, text in (labelled[:2] + unlabelled) * 50], 100)
    )
    labels_df = literal_rows(spark, LABEL_SCHEMA, [(n, n % 2) for n in range(40)])
    config = CoTrainingConfig(exchanges=1, per_exchange=5)
    model = train_quality_model(
        documents(spark, labelled + duplicates), labels_df, config
    )
    assert model.pseudo_labels["metadata"] == len(unlabelled)


@pytest.mark.parametrize("rows", [EDGE_CASE_TEXT_DOCS + EDGE_CASE_ID_DOCS, []], ids=len)
@pytest.mark.parametrize(
    "labels", [[(4, 1), (4, 1), (31, 1), (None, 0), (5, None)], []], ids=len
)
def test_drops_only_blank_texts_without_negative_examples(spark, rows, labels):
    docs_df = documents(spark, rows).withColumns(
        {"lang": lit(None), "n_chars": lit(-1)}
    )
    labels = literal_rows(spark, LABEL_SCHEMA, labels)
    config = CoTrainingConfig(exchanges=1)
    expected = [(doc_id, bool(words_of(text))) for doc_id, text in rows]
    assert_same_rows(
        score_quality(docs_df, labels, config).select("doc_id", "keep"), expected
    )
    filtered_df = drop_low_quality(
        docs_df, train_quality_model(docs_df, labels, config)
    )
    assert_same_rows(filtered_df, docs_df.filter(col("text").rlike(r"\S")))
