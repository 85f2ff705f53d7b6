"""Small tables covering edge cases: nulls, NaN, extreme values, ties, duplicates and invalid JSON.

All data is synthetic, including the malformed payloads and pages.
"""

import json
import math
from random import Random

from tests.building import (
    INT_MAX,
    INT_MIN,
    at,
    data_block,
    day,
    document,
    entry,
    html_around,
    message,
    page,
    push,
)

TYPICAL_VALUES = {
    "title": ["Night Train"] * 4
    + [
        "night  train",
        " Night Train",
        "Night Trains",
        "Night Drain",
        "Nïght Train",
        "War",
    ]
    + [
        "Unknown",
        "\U0001f3ac Night",
        "\uffee Night",
        'Say "when" \\ now',
        "Two\nlines",
    ],
    "image": [f"https://posters.example/{n}.jpg" for n in range(30)]
    + ["http://Old.example:8/x"],
    "year": [1999, 1999, 1999, 2000, 1900, 2025],
    "rating": [1.0, 7.1, 7.1, 8.25, 10.0],
    "vote_count": [0, 5, 5, 90, INT_MAX],
    "plot": [
        "A detective solves a murder in the war.",
        "War, war and more WAR: a family's secret.",
        "Ein Brief über die Liebe, a love letter.",
        "a\nb",
        "\U0001f30a" * 10,
    ],
}
EDGE_CASE_VALUES = {
    "title": [None, "", " "],
    "image": [None, "", "HTTP://posters.example/1.jpg", "httpfoo", "ftp://a?b", "://x"],
    "year": [None, 1899, 2026, -5, -15, INT_MIN, INT_MAX],
    "rating": [None, math.nan, -0.0, 0.0, 0.99, 10.01, -1.0],
    "vote_count": [None, -1, INT_MIN],
    "plot": [
        None,
        "",
        "short",
        "short\r\n",
        "\U0001f30a" * 9 + "\u2028",
        "long " * 3000,
    ],
}
# Few distinct offsets, to force ties and exact boundaries: half hours, days and ten-minute gaps.
MINUTES = [
    -1,
    0,
    10,
    20,
    29.99,
    30,
    40.001,
    60,
    90,
    1439.99,
    1440,
    1470,
    4320,
    12960,
    20160,
    20200,
]
# Entry counts for consecutive pages of a chart that keeps listing the same record.
REPEATS = "11100011211111"


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)
    return {
        "movies": [_random_record(rng) for _ in range(150)] * 2
        + [dict.fromkeys(TYPICAL_VALUES)],
        "movie_snapshots": [
            {"snapshot_date": day(day_offset), **_random_record(rng, edge_case_rate)}
            for day_offset, edge_case_rate in (
                (0, 0),
                (1, 0.1),
                (2, 0),
                (4, 0),
                (8, 0.01),
                (9, 0.1),
            )
            for _ in range(40)
        ],
        "movie_messages": [
            _random_message(rng, message_id)
            for message_id in rng.sample(range(-99, 999), 500)
        ],
        "chart_pages": [
            _random_page(rng, page_id) for page_id in rng.sample(range(999), 120)
        ]
        + [
            page(1000 + n, [entry()] * int(size), url="cached")
            for n, size in enumerate(REPEATS)
        ],
        "pages": [{"page_id": 1, "url": None, "html": "<p>Home</p>"}, {"page_id": 2}],
        "index_docs": [_random_document(rng, doc_number) for doc_number in range(300)],
        "metric_pushes": [
            row for push_id in range(300) for row in _random_push(rng, push_id)
        ],
    }


def _random_record(rng: Random, edge_case_rate: float = 0.08) -> dict:
    return {
        f: rng.choice(
            (EDGE_CASE_VALUES if rng.random() < edge_case_rate else TYPICAL_VALUES)[f]
        )
        for f in TYPICAL_VALUES
    }


def _random_payload(rng: Random, fields: dict) -> str:
    """Serialize `fields` as JSON, sometimes adding a wrongly typed, unknown or duplicate field."""
    members = [
        f"{json.dumps(key)}: {json.dumps(value)}" for key, value in fields.items()
    ]
    if rng.random() < 0.25:
        key = rng.choice([*TYPICAL_VALUES, "Title", "extra", ""])
        value = rng.choice(
            ['"1994"', '"8.5"', '"NaN"', "1994.5", "9", "99999999999", "null"]
        )
        members.append(f'"{key}":{rng.choice([value, value, "true", "[1]", "{}"])}')
    rng.shuffle(members)
    return "{" + ",".join(members) + "}"


def _random_message(rng: Random, message_id: int) -> dict:
    value = _random_payload(rng, _random_record(rng))
    if rng.random() < 0.08:
        value = rng.choice(
            [None, "", "{}", "null", "7", f"[{value}]", value[:-1], b"\xff\xfe"]
        )
    sent_minutes = rng.choice(MINUTES)
    return message(
        message_id,
        value,
        sent_minutes,
        log_partition=rng.choice([0, 0, 0, 1, -7]),
        producer=rng.choice(["main", "main", "Main", "", None]),
        received_at=at(sent_minutes + rng.choice([-1, 0, 0, 10, 10.01, 3000])),
    )


def _random_entry(rng: Random) -> dict | None:
    fields = _random_record(rng, 0) | {
        f: rng.choice(EDGE_CASE_VALUES[f])
        for f in TYPICAL_VALUES
        if rng.random() < 0.01
    }
    if fields["rating"] is math.nan:
        fields["rating"] = "NaN"
    if rng.random() < 0.05:
        edge_case_value = rng.choice(
            ["1994", "-7", "8.5", 1994.9, "TBA", "1,204", "", 2**31, True]
        )
        fields[rng.choice(list(TYPICAL_VALUES))] = edge_case_value
    chart_entry = entry(**fields)
    if rng.random() < 0.02:
        chart_entry["node"][rng.choice(list(chart_entry["node"]))] = rng.choice(
            [None, {}, "text"]
        )
    return (
        chart_entry
        if rng.random() < 0.99
        else rng.choice([None, {}, {"node": None}, 3])
    )


def _random_page(rng: Random, page_id: int) -> dict:
    entries = [_random_entry(rng) for _ in range(rng.choice([0, 1, 4, 6, 8]))]
    page_row = page(
        page_id,
        entries,
        rng.choice(MINUTES),
        url=rng.choice(
            ["chart-a", "chart-a", "chart-b", "Chart-A", "", None, f"chart-{page_id}"]
        ),
        attempt=rng.choice([1, 1, 2]),
        run_at=at(rng.choice(MINUTES)),
    )
    if rng.random() < 0.15:
        malformed_blocks = [
            "",
            "{}",
            "[]",
            data_block(entries)[:-1],
            data_block(None),
            data_block("none"),
        ]
        page_row["html"] = rng.choice(
            [None, "", page_row["html"][:-20], *map(html_around, malformed_blocks)]
        )
    return page_row


def _random_document(rng: Random, doc_number: int) -> dict:
    fields = _random_record(Random(rng.randrange(120)))
    fields["decade"] = rng.choice([1990, 1990, 2000, None])
    body = _random_payload(
        rng, {key: value for key, value in fields.items() if value is not None}
    )
    index_name = rng.choice(
        ["movies_batch", "movies_stream"] * 6 + ["Movies/Old 1", ""]
    )
    doc_id = rng.choice("aZ_é") + str(doc_number)
    return document(
        doc_id, body if doc_number % 50 else body[:9], index_name, rng.choice(MINUTES)
    )


def _random_push(rng: Random, push_id: int) -> list[dict]:
    job, metrics = rng.choice(
        [
            ("scraper", ["scraped_records_total"]),
            ("spark_stream_job", ["valid_rows_processed", "invalid_rows_processed"]),
            (
                "batch_and_stream_metrics_collector",
                ["spark_batch_success", "stream_valid_rows_total"],
            ),
        ]
    )
    grouping_key = {
        "job": job,
        "instance": rng.choice(["main", "main", "Main", 'a"b\\c\nd', ""]),
    }
    minutes = rng.choice(MINUTES)
    rows = [
        push(
            push_id,
            metric,
            rng.choice(
                [0, 1, 1, 4, 16, 16, 250, 0.5, -1, math.nan, math.inf, -math.inf]
            ),
            minutes,
            type=rng.choice(["counter", "gauge", None]),
            help=rng.choice(["Rows", "Two\nlines \\ %s", None]),
            **grouping_key,
        )
        for metric in metrics
        if rng.random() < 0.9
    ]
    return rows * rng.choice([1, 1, 2])


EDGE_CASE_TABLES = generate_edge_case_tables(seed=1)
