"""Test decontamination against a brute-force n-gram search."""

import re
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest

from recordflow.llm import decontamination, queries
from recordflow.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from recordflow.sources.literals import literal_rows
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ID_DOCS,
    EDGE_CASE_TEXT_DOCS,
    documents,
    lower_ascii,
    generate_text,
    sample_rows,
    sliding_windows,
)

ITEM_SCHEMA = "item_id bigint, text string"


def normalised_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def brute_force(rows, items):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        if words := normalised_words(text):
            for ngram in sliding_windows(words, min(13, len(words))):
                item_ids_by_ngram[ngram].add("" if item_id is None else str(item_id))
    widths = set(map(len, item_ids_by_ngram))
    for doc_id, text in rows:
        words = normalised_words(text)
        matched_positions = set()
        item_ids = set()
        for width in widths:
            for start, ngram in enumerate(sliding_windows(words, width)):
                if ngram in item_ids_by_ngram:
                    matched_positions.update(range(start, start + width))
                    item_ids |= item_ids_by_ngram[ngram]
        is_contaminated = bool(matched_positions) and 20 * len(
            matched_positions
        ) >= len(words)
        yield doc_id, len(words), sorted(matched_positions), sorted(
            item_ids
        ), is_contaminated


def test_sample_documents_match_brute_force(spark, data_root):
    rows = sample_rows(data_root, "documents", "doc_id", "text")
    reference_rows = brute_force(
        rows, sample_rows(data_root, "benchmark", "item_id", "text")
    )
    expected = [
        (
            doc_id,
            num_words,
            len(matched_positions),
            len(item_ids),
            sha256(",".join(item_ids).encode()).hexdigest(),
            is_contaminated,
        )
        for doc_id, num_words, matched_positions, item_ids, is_contaminated in reference_rows
    ]
    assert any(is_contaminated for *_, is_contaminated in expected)
    assert_same_rows(
        queries.benchmark_overlap(spark, str(data_root / "sf0.01")), expected
    )


EDGE_CASE_ITEMS = [
    (1, None),
    (2, "?!"),
    (9, "ONE"),
    (10, "one"),
    (10, "again, " * 20),
    (None, "ärger İst"),
    (None, "Ärger İST"),
    *[(11, generate_text(22, 20))] * 2,
    *((100 + n, generate_text(8 + n, 30)) for n in range(5)),
]


@pytest.mark.parametrize("rows", [EDGE_CASE_TEXT_DOCS + EDGE_CASE_ID_DOCS, []], ids=len)
@pytest.mark.parametrize("items", [EDGE_CASE_ITEMS, []], ids=len)
def test_edge_cases_match_brute_force(spark, rows, items):
    actual = find_contamination(
        documents(spark, rows), literal_rows(spark, ITEM_SCHEMA, items)
    )
    assert_same_rows(actual, brute_force(rows, items))


@pytest.mark.usefixtures("as_on_a_cluster")
def test_benchmark_too_large_to_broadcast_is_processed_in_chunks(spark):
    actual = find_contamination(
        documents(spark, EDGE_CASE_TEXT_DOCS),
        literal_rows(spark, ITEM_SCHEMA, EDGE_CASE_ITEMS),
    )
    assert actual.inputFiles()
    assert_same_rows(actual, brute_force(EDGE_CASE_TEXT_DOCS, EDGE_CASE_ITEMS))


def test_hash_collision_is_not_a_match(monkeypatch):
    monkeypatch.setattr(
        decontamination, "scramble", lambda codes: np.zeros(len(codes), np.uint64)
    )
    items = pa.table({"item_id": ["1", "2"], "text": ["a b", "b c"]})
    matches = decontamination.WindowSet(items, 13).search(
        pa.array(["b a c", "a c b c"])
    )
    assert matches.field("hit_words").to_pylist() == [[], [2, 3]]
    assert matches.field("item_ids").to_pylist() == [[], ["2"]]


def test_removes_contaminated_documents_and_spans(spark):
    items = literal_rows(spark, ITEM_SCHEMA, [(1, "the answer")])
    rows = [
        (1, "So: The, answer! " + generate_text(1, 37)),
        (2, "the answer " + generate_text(2, 39)),
        (3, None),
    ]
    docs = documents(spark, rows)
    assert_same_rows(drop_contaminated(docs, items), docs.filter("doc_id > 1"))
    cleaned_rows = [
        (1, "So: ! " + generate_text(1, 37)),
        (2, " " + generate_text(2, 39)),
        (3, None),
    ]
    assert_same_rows(
        remove_contaminated_spans(docs, items), documents(spark, cleaned_rows)
    )


def test_matches_instruction_shared_by_many_items(spark):
    instruction = generate_text(0, 14)
    items = [(n, f"{instruction} {generate_text(n + 1, 13)}") for n in range(600)]
    rows = [
        (1, f"{instruction} " * 5),
        (2, items[7][1]),
        (3, generate_text(9, 13)),
        (4, generate_text(900, 40)),
    ]
    actual = find_contamination(
        documents(spark, rows), literal_rows(spark, ITEM_SCHEMA, items)
    )
    assert sorted(actual.collect()) == list(brute_force(rows, items))
