"""Tests for secret scanning. All keys and passwords are synthetic."""

import re
from hashlib import sha256
from random import Random

import pytest
from pyspark.sql.functions import col

from recordflow.llm import queries
from recordflow.llm.randomness import ENCODINGS, infer_encoding, randomness_p_value
from recordflow.llm.secret_scan import find_secrets, redact
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ID_DOCS,
    EDGE_CASE_TEXT_DOCS,
    documents,
    sample_rows,
)

BASE62 = next(encoding for encoding in ENCODINGS if encoding.name == "base62")


def random_key(seed, length, encoding=BASE62):
    return "".join(Random(seed).choices(list(encoding.values), k=length))


def brute_force(text):
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_patterns_match_expected_spans(spark):
    cases = {
        "😀 PassWord = 'hunter22'": [("assign", 14, 22)],
        'api_key":"' + "ab" * 12: [("assign", 10, 34), ("hex", 10, 34)],
        "token=token: abcdefgh": [],
        "to\u212aen=abcdefgh secret\t=abcdefgh": [],
        "xAKIA" + "A" * 16 + " AKIA" + "A" * 15: [("access", 1, 21)],
        "0" * 23 + " " + "0" * 24: [("hex", 24, 48)],
    }
    results = (
        find_secrets(documents(spark, list(enumerate(cases))))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.secrets for row in results] == list(cases.values())


def test_reported_assignment_spans_start_at_keyword(spark, tmp_path):
    # These credentials are synthetic test data.
    cases = {
        "😀 PassWord = 'hunter22'": (1, 0, 0, "assign:2:22"),
        'api_key":"' + "ab" * 12: (1, 0, 1, "assign:0:34,hex:10:34"),
        "my_secret: AKIA" + "0" * 24: (1, 1, 1, "assign:3:39,access:11:39,hex:15:39"),
        "password=abcde passwd=abcdef": (1, 0, 0, "assign:15:28"),
        "token=token: abcdefgh": (0, 0, 0, ""),
        None: (0, 0, 0, ""),
    }
    documents(spark, list(enumerate(cases))).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    expected = [
        (doc_id, *counts, sha256(spans.encode()).hexdigest(), spans, 0)
        for doc_id, (*counts, spans) in enumerate(cases.values())
    ]
    assert_same_rows(queries.secret_spans(spark, str(tmp_path)), expected)


def test_sample_documents_match_brute_force(spark, data_root):
    texts = dict(sample_rows(data_root, "documents", "doc_id", "text"))
    rows = queries.secret_spans(spark, str(data_root / "sf0.01")).collect()
    assert len(rows) == len(texts) and any(row.n_random for row in rows)
    for row in rows:
        spans = brute_force(texts[row.doc_id])
        formatted_spans = [":".join(map(str, span)) for span in spans]
        assert row.base_sha256 == sha256(",".join(formatted_spans).encode()).hexdigest()
        assert row.n_assign + row.n_access + row.n_hex == len(spans)
        assert [
            span for span in row.spans.split(",") if span[:1] in ("a", "h")
        ] == formatted_spans
        assert spans or not row.spans


@pytest.mark.parametrize("encoding", ENCODINGS, ids=lambda encoding: encoding.name)
@pytest.mark.parametrize("length", [24, 200])
def test_random_strings_rarely_fail_randomness_tests(encoding, length):
    p_values = [
        randomness_p_value(random_key(n, length, encoding), encoding)
        for n in range(500)
    ]
    assert sum(p < 0.01 for p in p_values) <= 15


@pytest.mark.parametrize(
    "string",
    [
        "internationalization",
        "0123456789abcdefghijklmnopqrstuvwxyz",
        "0f0f0f0f0f0f0f0f0f0f0f0f",
        "/usr/share/doc/some-package/examples",
        "MAXIMUM_NUMBER_OF_OPEN_FILES",
    ],
)
def test_structured_strings_fail_randomness_tests(string):
    assert randomness_p_value(string, infer_encoding(string)) < 1e-3


def test_distinguishes_keys_of_unknown_format_from_long_words(spark):
    syllables = ["an", "ter", "ing", "ble", "con", "sta", "ur", "op"]
    words = [
        "".join(Random(n).choices(syllables, k=12)).capitalize() for n in range(600)
    ]
    rows = [
        (n, f"{words[n]} {random_key(n, 28) if n < 100 else ''}.") for n in range(600)
    ]
    secrets_by_doc = {
        row.doc_id: row.secrets
        for row in find_secrets(documents(spark, rows)).collect()
    }
    starts = [len(word) + 1 for word in words[:100]]
    assert (
        sum(
            secrets_by_doc[n] == [("random", start, start + 28)]
            for n, start in enumerate(starts)
        )
        >= 95
    )
    assert not any(secrets_by_doc[n] for n in range(100, 600))


@pytest.mark.parametrize("rows", [EDGE_CASE_TEXT_DOCS + EDGE_CASE_ID_DOCS, []], ids=len)
def test_handles_edge_case_rows(spark, rows):
    assert_same_rows(
        find_secrets(documents(spark, rows)), [(doc_id, []) for doc_id, _ in rows]
    )


def test_redacts_detected_secrets(spark):
    rows = [(1, f"é token={'ab' * 12}, passwd:hunter22"), (2, "clean"), (3, None)]
    docs_df = documents(spark, rows)
    redacted_df = docs_df.join(find_secrets(docs_df), "doc_id").select(
        redact(col("text"), col("secrets"))
    )
    assert_same_rows(
        redacted_df, [("é token=[SECRET], passwd:[SECRET]",), ("clean",), (None,)]
    )
