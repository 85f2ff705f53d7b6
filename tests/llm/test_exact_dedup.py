"""Test exact deduplication against an in-memory reference, and check its index structure."""

from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest

from recordflow.llm import queries
from recordflow.llm.exact_dedup import (
    KEY_BITS,
    Directory,
    Entry,
    build_index,
    drop_exact_duplicates,
    find_exact_duplicates,
    merge_duplicate_entries,
)
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ID_DOCS,
    EDGE_CASE_TEXT_DOCS,
    documents,
    generate_text,
    sample_rows,
    words_of,
)


def brute_force(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups["".join(words_of(text))].append(
            (-len(text or ""), doc_id is None, doc_id)
        )
    for text, members in groups.items():
        digest, canonical = sha256(text.encode()).digest(), min(members)
        yield from (
            (member[2], canonical[2], len(members), member == canonical, digest)
            for member in members
        )


def test_sample_documents_match_brute_force(spark, data_root):
    reference_rows = brute_force(sample_rows(data_root, "documents", "doc_id", "text"))
    expected = [(*fields, digest.hex()) for *fields, digest in reference_rows]
    assert_same_rows(queries.exact_copies(spark, str(data_root / "sf0.01")), expected)


@pytest.mark.parametrize("rows", [EDGE_CASE_TEXT_DOCS + EDGE_CASE_ID_DOCS, []], ids=len)
def test_edge_cases_match_brute_force(spark, rows):
    assert_same_rows(
        find_exact_duplicates(documents(spark, rows)).drop("text_hash"),
        brute_force(rows),
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_finds_duplicates_under_skew(spark):
    rows = [(n, generate_text(n % 3 and n, 10) + " " * (n % 5)) for n in range(600)]
    actual = find_exact_duplicates(documents(spark, rows), bucket_bytes=8_000)
    assert_same_rows(actual.drop("text_hash"), brute_force(rows))


@pytest.mark.usefixtures("as_on_a_cluster")
def test_keeps_one_row_per_text_and_preserves_columns(spark):
    rows = [
        (1, "a b"),
        (2, "a  b"),
        (3, "ab  "),
        (4, "A b"),
        (5, None),
        (6, ""),
        *EDGE_CASE_ID_DOCS,
    ]
    expected = [
        rows[1],
        rows[3],
        rows[4],
        *EDGE_CASE_ID_DOCS[1:4],
        EDGE_CASE_ID_DOCS[5],
    ]
    assert_same_rows(
        drop_exact_duplicates(documents(spark, rows)), documents(spark, expected)
    )


def test_only_overfull_buckets_are_split():
    keys = np.array([0b000, 0b001, 0b010, 0b100, 0b111]) << (KEY_BITS - 3)
    directory = Directory(np.ones(1, np.int32)).grown(
        keys, np.array([9, 9, 9, 4, 4]), 10, depth=8
    )
    assert directory.slots.tolist() == [0b1_000, 0b1_001, 0b1_01, 0b1_01, *[0b1_1] * 4]


def test_key_collision_does_not_merge_different_texts():
    entries = [
        Entry(7, b"", text, 1, 1, n, 0)
        for n, text in enumerate([b"a", b"b", b"a", b"b"])
    ]
    merged = [
        (entry.content, entry.group_size, entry.keep_id)
        for entry in merge_duplicate_entries(entries)
    ]
    assert merged == [(b"a", 2, 0), (b"b", 2, 1)]


def test_index_grows_incrementally(spark, tmp_path):
    initial_rows = [(n, generate_text(n, 20)) for n in range(50)]
    new_rows = [(100 + n, generate_text(n + 40, 20)) for n in range(200)]
    initial_index = build_index(
        documents(spark, initial_rows), str(tmp_path / "first"), bucket_bytes=6_000
    )
    updated_index = build_index(
        documents(spark, new_rows), str(tmp_path / "second"), initial_index, 6_000
    )
    assert 0 < initial_index.directory().depth < updated_index.directory().depth

    entries = updated_index.entries().toArrow()
    assert len(entries) == 240
    expected_buckets = updated_index.directory().buckets_of(entries["key"].to_numpy())
    assert entries["bucket"].to_pylist() == expected_buckets.tolist()
    assert_same_rows(
        drop_exact_duplicates(documents(spark, new_rows), initial_index),
        documents(spark, new_rows[10:]),
    )
