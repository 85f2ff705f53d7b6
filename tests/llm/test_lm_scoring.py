"""Tests for language model scoring: network numerics, the base model, and held-out accuracy."""

import math
from collections import Counter
from dataclasses import replace
from random import Random
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from recordflow.llm import queries, ragged
from recordflow.llm.attention import Architecture, AttentionModel
from recordflow.llm.lm_scoring import TrainingConfig, score_documents
from recordflow.llm.powers import exp2_by_arithmetic, exp2_in_place
from recordflow.llm.subwords import resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_ID_DOCS,
    EDGE_CASE_TEXT_DOCS,
    documents,
    lower_ascii,
    sample_rows,
    words_of,
)

IDS = 12


@pytest.fixture
def model():
    architecture = Architecture(width=4, context=5, stride=3, classes=4, embeddings=8)
    initial_model = AttentionModel.initial(np.arange(IDS) ** 2, architecture)
    return replace(
        initial_model,
        weights=np.random.default_rng(0).normal(0, 0.7, len(initial_model.weights)),
    )


def log_probabilities(model, sequences):
    bounds = ragged.lengths_to_bounds([len(sequence) for sequence in sequences])
    return model.log_probabilities(np.array(sum(sequences, []), int), bounds)


@pytest.mark.parametrize("exp2", [exp2_in_place, exp2_by_arithmetic])
def test_exp2_matches_numpy_within_tolerance(exp2):
    exponents = np.linspace(-125, 125, 1_000_001, dtype=np.float32).reshape(101, -1)
    expected = np.exp2(exponents.astype(float))
    assert exp2(exponents) is exponents
    np.testing.assert_allclose(exponents, expected, rtol=1e-6)


@pytest.mark.parametrize("length", range(9))
def test_next_token_probabilities_sum_to_one(model, length):
    prefix = Random(length).choices(range(IDS), k=length)
    prefix_logp, *extended_logps = log_probabilities(
        model, [prefix, *([*prefix, token] for token in range(IDS))]
    )
    assert np.exp(extended_logps - prefix_logp).sum() == pytest.approx(1)


def test_prediction_depends_only_on_context_window(model):
    def last_token_logp(changed_pos):
        token_ids = [11 if pos == changed_pos else 10 for pos in range(7)]
        return np.diff(log_probabilities(model, [token_ids[:-1], token_ids]))[0]

    affects_prediction = [
        last_token_logp(pos) != pytest.approx(last_token_logp(None)) for pos in range(6)
    ]
    assert affects_prediction == [False] * 3 + [True] * 3


def test_gradient_matches_finite_differences(model):
    ids = np.array(Random(0).choices(range(IDS), k=17))
    bounds = np.array([0, 10, 17])

    def loss(delta):
        return (
            -replace(model, weights=model.weights + delta)
            .log_probabilities(ids, bounds)
            .sum()
        )

    numerical_gradient = [
        (loss(step) - loss(-step)) / 2e-6 for step in np.eye(len(model.weights)) * 1e-6
    ]
    assert model.gradient(model.windows(ids, bounds)) == pytest.approx(
        numerical_gradient, abs=1e-5
    )


def assert_base_model_matches(scored, rows, is_held_out):
    tokenized = [
        (doc_id, [*words_of(lower_ascii(text)), None]) for doc_id, text in rows
    ]
    counts = Counter(
        token
        for doc_id, tokens in tokenized
        if not is_held_out(doc_id)
        for token in tokens
    )
    total = counts.total()
    smoothed_total = total + 0.1 * (len(counts) + 1)
    expected = [
        (
            (
                doc_id,
                is_held_out(doc_id),
                len(tokens),
                sum(token in counts for token in tokens),
                total,
            ),
            math.fsum(
                math.log10((counts[token] + 0.1) / smoothed_total) for token in tokens
            ),
        )
        for doc_id, tokens in tokenized
    ]
    actual = sorted(((row[:5], row.base_score) for row in scored), key=str)
    assert actual == [
        (key, pytest.approx(score)) for key, score in sorted(expected, key=str)
    ]


def test_model_outperforms_subword_unigram_baseline_on_sample_documents(
    spark, data_root
):
    def is_held_out(doc_id):
        return crc32(str(doc_id).encode()) % 10 == 0

    rows = sample_rows(data_root, "documents", "doc_id", "text")
    scored = queries.language_model_scores(spark, str(data_root / "sf0.01")).collect()
    assert_base_model_matches(scored, rows, is_held_out)

    tokenizer = Tokenizer.from_file(resolve_tokenizer_path())
    train_counts = Counter()
    held_out_counts = Counter()
    for doc_id, text in rows:
        (held_out_counts if is_held_out(doc_id) else train_counts).update(
            [*tokenizer.encode(text).ids, None]
        )
    smoothed_total = train_counts.total() + 0.1 * (tokenizer.get_vocab_size() + 1)
    baseline = sum(
        n * math.log10((train_counts[token] + 0.1) / smoothed_total)
        for token, n in held_out_counts.items()
    )
    assert (
        sum(row.n_subwords for row in scored if row.held_out) == held_out_counts.total()
    )
    assert sum(row.score for row in scored if row.held_out) > 0.92 * baseline


@pytest.mark.usefixtures("many_blocks")
def test_averaged_replicas_learn_word_order_from_training_rows_only(spark):
    words = "one two three four five six seven eight".split() * 10
    forward_text = " ".join(words)
    reversed_text = " ".join(reversed(words))
    rows = [(n, forward_text) for n in range(300)] + [
        (-n, reversed_text) for n in range(1, 301)
    ]
    config = TrainingConfig(windows_per_step=4, least_tokens_per_task=2_000)
    docs_df = documents(spark, rows)
    scored = score_documents(
        docs_df, col("doc_id") < 0, resolve_tokenizer_path(), config
    ).collect()
    assert_base_model_matches(scored, rows, lambda doc_id: doc_id < 0)
    assert all(row.score < -80 if row.held_out else row.score > -20 for row in scored)


@pytest.mark.parametrize(
    "rows",
    [EDGE_CASE_TEXT_DOCS + EDGE_CASE_ID_DOCS, EDGE_CASE_TEXT_DOCS[3:4], []],
    ids=len,
)
def test_handles_edge_case_rows(spark, rows):
    held_out = col("doc_id") == 4
    scored = score_documents(
        documents(spark, rows), held_out, resolve_tokenizer_path()
    ).collect()
    assert_base_model_matches(scored, rows, lambda doc_id: doc_id == 4)
    assert all(-math.inf < row.score < 0 for row in scored)
