"""Test the Jaccard join against an all-pairs comparison, and its prefix filter for false negatives."""

from collections import Counter, defaultdict
from itertools import combinations
from random import Random

import numpy as np
import pytest

from recordflow.llm import queries
from recordflow.llm.jaccard_join import drop_near_duplicates, cluster_near_duplicates
from recordflow.llm.prefixes import PrefixScheme
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ID_DOCS,
    EDGE_CASE_TEXT_DOCS,
    documents,
    replace_random_words,
    lower_ascii,
    generate_text,
    sample_rows,
    sliding_windows,
    words_of,
)

COLUMNS = ["doc_id", "n_shingles", "component_id", "group_size"]


def brute_force(rows, shingle_size, threshold_percent):
    tokenized_docs = [words_of(lower_ascii(text)) for _, text in rows]
    shingle_sets = [
        set(sliding_windows(words, min(shingle_size, len(words)))) if words else set()
        for words in tokenized_docs
    ]
    inverted_index = defaultdict(list)
    for row_index, shingles in enumerate(shingle_sets):
        for shingle in shingles:
            inverted_index[shingle].append(row_index)
    overlaps = Counter(
        pair
        for postings in inverted_index.values()
        for pair in combinations(postings, 2)
    )

    components = [{row_index} for row_index in range(len(rows))]
    for (left, right), overlap in overlaps.items():
        if 100 * overlap >= threshold_percent * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            merged = components[left] | components[right]
            for row_index in merged:
                components[row_index] = merged
    for (doc_id, _), shingles, component in zip(
        rows, shingle_sets, components, strict=True
    ):
        doc_ids = [
            rows[row_index][0]
            for row_index in component
            if rows[row_index][0] is not None
        ]
        yield doc_id, len(shingles), min(doc_ids, default=None), len(component)


def assert_matches_brute_force(spark, rows, shingle_size, threshold_percent, **options):
    actual = cluster_near_duplicates(
        documents(spark, rows), shingle_size, threshold_percent, **options
    )
    assert_same_rows(
        actual.select(COLUMNS), brute_force(rows, shingle_size, threshold_percent)
    )


@pytest.mark.parametrize("percent", [30, 80, 85, 100])
def test_similar_sets_share_a_signature_within_its_overlap_bound(percent):
    scheme = PrefixScheme(percent, class_limits=(3, 6))
    rng = np.random.default_rng(percent)
    for _ in range(1500):
        union_size = int(rng.integers(1, 90))
        tokens, overlap = rng.integers(1 << 40, size=union_size), scheme.least_overlap(
            union_size
        )
        frequencies = rng.integers(
            *sorted(rng.choice(range(1, 11), 2, replace=False)), union_size
        )
        frequencies[:overlap] = frequencies[:overlap].clip(2)
        is_left = rng.random(union_size) < rng.random()
        masks = [
            (np.arange(union_size) < overlap) | mask for mask in (is_left, ~is_left)
        ]
        left, right = (
            scheme.signatures(tokens[mask], frequencies[mask]) for mask in masks
        )
        assert any(
            min(left[signature], right[signature]) >= overlap
            for signature in left.keys() & right.keys()
        )


def test_signature_count_is_linear_for_frequent_tokens():
    scheme = PrefixScheme(85)
    tokens = np.random.default_rng(0).integers(1 << 40, size=20_000)
    rare, frequent = (
        scheme.signatures(tokens, np.full(len(tokens), count)) for count in (2, 9999)
    )
    assert len(rare) == 3001 and rare.keys() <= set(tokens)
    assert len(frequent) < 3 * len(tokens) and frequent.keys().isdisjoint(tokens)


def test_sample_documents_match_brute_force(spark, data_root):
    expected = brute_force(sample_rows(data_root, "documents", "doc_id", "text"), 4, 85)
    actual = queries.similar_documents(spark, str(data_root / "sf0.01"))
    assert_same_rows(actual.select(COLUMNS), expected)


@pytest.mark.parametrize(
    "rows",
    [EDGE_CASE_TEXT_DOCS + EDGE_CASE_ID_DOCS, EDGE_CASE_TEXT_DOCS[:3], []],
    ids=len,
)
def test_edge_cases_match_brute_force(spark, rows):
    assert_matches_brute_force(spark, rows, 4, 85)


def test_threshold_is_inclusive_and_clustering_is_transitive(spark):
    words = [f"w{i}" for i in range(200)]
    rows = [
        (n, " ".join(words[:length])) for n, length in enumerate([100, 85, 73, 62, 118])
    ]
    actual = cluster_near_duplicates(
        documents(spark, rows), shingle=1, percent=85
    ).orderBy("doc_id")
    assert [row.component_id for row in actual.collect()] == [0, 0, 0, 3, 4]


@pytest.mark.usefixtures("many_blocks")
def test_finds_edges_between_non_hub_documents(spark):
    rng = Random(0)
    rows = [(n, " ".join(rng.sample("abcdefghijklmnopq", 9))) for n in range(150)]
    assert (
        20 < len({component for _, _, component, _ in brute_force(rows, 1, 75)}) < 145
    )
    assert_matches_brute_force(spark, rows, 1, 75, class_limits=(60, 70))


@pytest.mark.usefixtures("many_blocks")
def test_clusters_skewed_near_duplicates_with_shared_footer(spark):
    texts = [
        (
            replace_random_words(generate_text(0, 80), n % 4, n)
            if n % 3 == 0
            else generate_text(n, 30)
        )
        for n in range(300)
    ]
    rows = [(n, f"{text} {generate_text(1000, 25)}") for n, text in enumerate(texts)]
    assert_matches_brute_force(spark, rows, 4, 85, class_limits=(8, 64))


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    rows = [
        (2, generate_text(0, 200)),
        (1, replace_random_words(generate_text(0, 200), 2, 0)),
        (3, None),
        (4, ""),
        *EDGE_CASE_ID_DOCS,
    ]
    expected = [*rows[1:4], *EDGE_CASE_ID_DOCS[1:4], EDGE_CASE_ID_DOCS[5]]
    assert_same_rows(
        drop_near_duplicates(documents(spark, rows)), documents(spark, expected)
    )
