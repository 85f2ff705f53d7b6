"""Tests for JSON encoding and decoding of records. The malformed payloads are synthetic."""

import json
import math

import pytest

from recordflow.operators.codec import decode_messages
from recordflow.plans.queries import (
    index_append_documents,
    publish_messages,
    snapshot_json_restore,
)
from recordflow.schemas import MESSAGE, RECORD_FIELDS
from tests.awkward_tables import generate_edge_case_tables
from tests.building import document, make_dataframe, message, record, write_tables
from tests.comparing import assert_same_rows

# (payload, expected fields). Unlisted fields are expected to be null.
DECODE_CASES = [
    (None, {}),
    ("", {}),
    ("{not json", {}),
    ('{"title": "Cut", "year": 1994', {}),
    ('{"year": "1994", "title": "Cut"', {}),
    ('[{"title": "Listed"}]', {}),
    ('"text"', {}),
    (b"\xff\xfe\x00", {}),
    ('{"title": "A", "year": "1994"}', {"title": "A"}),
    ('{"title": "A", "year": 1994.0, "vote_count": 1e3}', {"title": "A"}),
    ('{"year": 2147483648, "vote_count": -2147483648}', {"vote_count": -(2**31)}),
    ('{"rating": 9}', {"rating": 9.0}),
    ('{"rating": 85e-1, "year": []}', {"rating": 8.5}),
    ('{"rating": "8.5", "plot": "p"}', {"plot": "p"}),
    ('{"rating": NaN}', {"rating": math.nan}),
    ('{"rating": "NaN", "year": true}', {"rating": math.nan}),
    ('{"title": 12, "image": {"a":1}}', {"title": "12", "image": '{"a":1}'}),
    ('{"rating": "+INF", "year": 1}', {"year": 1}),
    ('{"rating": "-INF"}', {}),
    ('{"rating": "-INF", "year": "1"}', {}),
    ('{"rating": 1e99}', {"rating": math.inf}),
    (
        '{"title":1e3,"plot":2.50,"image":-0}',
        {"title": "1e3", "plot": "2.50", "image": "-0"},
    ),
    (
        '{"title":[1E2,"3.10"],"year":"x","plot":1e999}',
        {"title": '[1E2,"3.10"]', "plot": "1e999"},
    ),
    (
        '{"title": "2.50", "plot": "[say \\"1.10\\"]"}',
        {"title": "2.50", "plot": '[say "1.10"]'},
    ),
    ('{"Title": "A", "other": {"title": "B"}}', {}),
    ('{"year": 1, "year": 2}', {"year": 2}),
    ('{"year": 1, "year": "2", "vote_count": "3", "vote_count": 4}', {"vote_count": 4}),
    ('{"year": {"year": 1}, "plot": "after"}', {"plot": "after"}),
    (' {\n"ti\\u0074le" : "\\ud83c\\udfac\\n"}\t', {"title": "\U0001f3ac\n"}),
]


@pytest.fixture(scope="module")
def records() -> list[dict]:
    extremes = [
        record(rating=value) for value in (math.inf, -math.inf, 5e-324, 0.1 + 0.2)
    ]
    return [
        *generate_edge_case_tables(seed=2)["movies"],
        *extremes,
        record("\x00\x7f\ufeff\r"),
    ]


def test_decodes_one_record_per_message(spark):
    messages_df = make_dataframe(
        spark,
        MESSAGE,
        [message(n, payload) for n, (payload, _) in enumerate(DECODE_CASES)],
    )
    expected = [
        (n, *map(fields.get, RECORD_FIELDS))
        for n, (_, fields) in enumerate(DECODE_CASES)
    ]
    assert_same_rows(
        decode_messages(messages_df).select("message_id", *RECORD_FIELDS), expected
    )


def test_published_messages_preserve_nulls_and_round_trip(spark, tmp_path, records):
    published_df = publish_messages(spark, write_tables(tmp_path, movies=records))
    assert_same_rows(published_df.select(*RECORD_FIELDS), records)
    assert {row.field_names for row in published_df.collect()} == {
        ",".join(RECORD_FIELDS)
    }
    assert_same_rows(
        [_decode_with_python(row.payload) for row in published_df.collect()], records
    )


def test_documents_omit_nulls_and_round_trip(spark, tmp_path, records):
    existing_docs = [document("earlier", record(), "movies_batch")]
    tables = write_tables(tmp_path, movies=records, index_docs=existing_docs)
    appended_docs = index_append_documents(spark, tables).collect()
    assert len({row.doc_id for row in appended_docs} - {"earlier"}) == len(records)
    assert_same_rows(
        [[row[field] for field in RECORD_FIELDS] for row in appended_docs], records
    )
    assert_same_rows([_decode_with_python(row.body) for row in appended_docs], records)
    for row in appended_docs:
        body = json.loads(row.body)
        assert None not in body.values()
        assert row.field_names == ",".join(sorted(body))
        assert body.get("decade") == (
            None if row.year is None else int(row.year / 10) * 10
        )


def test_json_snapshot_preserves_doubles_exactly(spark, tmp_path, records):
    restored_df = snapshot_json_restore(spark, write_tables(tmp_path, movies=records))
    assert sorted(map(repr, restored_df.toArrow().to_pylist())) == sorted(
        map(repr, records)
    )


def _decode_with_python(payload: str) -> list:
    fields = json.loads(payload)
    if fields.get("rating") is not None:
        fields["rating"] = float(fields["rating"])
    return [fields.get(name) for name in RECORD_FIELDS]
