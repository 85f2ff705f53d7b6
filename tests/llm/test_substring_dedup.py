"""Tests for substring deduplication against a brute-force reference that tracks every window."""

from hashlib import sha256

import pytest

from recordflow.llm import queries, substring_dedup
from recordflow.llm.substring_dedup import remove_repeated_passages
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ID_DOCS,
    EDGE_CASE_TEXT_DOCS,
    documents,
    generate_text,
    sample_rows,
    sliding_windows,
    words_of,
)


def brute_force(rows, width):
    seen = set()
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        words, removed_positions = words_of(text), set()
        for start, window in enumerate(sliding_windows(words, width)):
            if window in seen:
                removed_positions.update(range(start, start + width))
            seen.add(window)
        deduped_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )
        yield doc_id, len(words), len(removed_positions), deduped_text


def assert_matches_brute_force(spark, rows, width, minimiser=4):
    result_df = remove_repeated_passages(documents(spark, rows), width, minimiser)
    assert_same_rows(result_df.drop("removed_spans"), brute_force(rows, width))


def test_keeps_only_first_occurrence_of_repeated_passage(spark):
    rows = [(2, "x a b c y  a b\tc d"), (1, "a b c"), (3, "b c d A b c")]
    result_df = remove_repeated_passages(documents(spark, rows), window=3).orderBy(
        "doc_id"
    )
    assert result_df.collect() == [
        (1, 3, 0, "a b c", []),
        (2, 9, 6, "x y d", [(1, 4), (5, 8)]),
        (3, 6, 3, "A b c", [(0, 3)]),
    ]


def test_sample_documents_match_brute_force(spark, data_root):
    expected = brute_force(sample_rows(data_root, "documents", "doc_id", "text"), 20)
    expected_hashed = [
        (*fields, sha256(deduped_text.encode()).hexdigest())
        for *fields, deduped_text in expected
    ]
    assert_same_rows(
        queries.repeated_passages(spark, str(data_root / "sf0.01")), expected_hashed
    )


@pytest.mark.parametrize(
    "rows",
    [EDGE_CASE_TEXT_DOCS + EDGE_CASE_ID_DOCS, EDGE_CASE_TEXT_DOCS[:4], []],
    ids=len,
)
def test_handles_edge_case_rows(spark, rows):
    assert_matches_brute_force(spark, rows, 20)


@pytest.mark.parametrize(("width", "minimiser"), [(1, 4), (6, 1), (6, 6)])
def test_handles_small_vocabulary(spark, width, minimiser):
    rows = [(n, generate_text(n, n, vocabulary=3)) for n in range(60)]
    assert_matches_brute_force(spark, rows, width, minimiser)


@pytest.mark.usefixtures("many_blocks")
def test_boilerplate_triggers_hot_key_handling(spark, monkeypatch):
    captured_results = []
    find_hot_minimisers = substring_dedup._hot_minimisers
    monkeypatch.setattr(
        substring_dedup,
        "_hot_minimisers",
        lambda *args: captured_results.append(find_hot_minimisers(*args))
        or captured_results[0],
    )
    rows = [
        (
            n,
            f"{generate_text(n, 15)} {generate_text(999, 30)} {generate_text(n % 50 + 500, 15)}",
        )
        for n in range(400)
    ]
    assert_matches_brute_force(spark, rows, 12)
    assert len(captured_results[0]) > 0
