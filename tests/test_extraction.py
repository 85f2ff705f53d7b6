"""Tests for extracting records from HTML. The malformed pages are synthetic."""

import pytest

from recordflow.charts.current import get_current_charts
from recordflow.charts.failures import count_errors_by_day, extract_entries_lenient
from recordflow.operators.extraction import parse_pages
from recordflow.schemas import PAGE
from tests.building import INT_MAX, data_block, entry, make_dataframe, html_around, page
from tests.comparing import assert_same_rows

DATA_BLOCK = data_block([entry()])
SCRIPT = f'<script id="__NEXT_DATA__">{DATA_BLOCK}</script>'
BROKEN_SCRIPT = '<script id="__NEXT_DATA__">{</script>'

# (page HTML, expected failure reason). The reason is None for valid pages.
PAGE_VALIDATION_CASES = [
    (SCRIPT, None),
    (f"<SCRIPT type='a>b'\nID = '__NEXT_DATA__' defer>{DATA_BLOCK}</Script >", None),
    (f"<!-- {BROKEN_SCRIPT} -->{SCRIPT}", None),
    (f"<script>show('<script id=\"__NEXT_DATA__\">')</script>{SCRIPT}", None),
    (
        f'<script data-id="__NEXT_DATA__">1</script><div id="__NEXT_DATA__"></div>{SCRIPT}',
        None,
    ),
    (SCRIPT + BROKEN_SCRIPT, None),
    (
        "<p>filler</p>" * 100_000
        + html_around(data_block([entry(plot="<b>" * 100_000)])),
        None,
    ),
    (html_around(data_block([])), None),
    (None, "no_html"),
    ("", "no_html"),
    (SCRIPT.removesuffix("</script>"), "no_block"),
    (SCRIPT.replace("__NEXT_DATA__", "__next_data__"), "no_block"),
    (BROKEN_SCRIPT + SCRIPT, "bad_json"),
    (html_around(""), "bad_json"),
    (html_around(DATA_BLOCK[:-1]), "bad_json"),
    (html_around(DATA_BLOCK + "}"), "bad_json"),
    (html_around(DATA_BLOCK + DATA_BLOCK), "bad_json"),
    (html_around(DATA_BLOCK + ', "page": 1'), "bad_json"),
    (html_around("null"), "no_list"),
    (html_around(f"[{DATA_BLOCK}]"), "no_list"),
    (html_around('{"props": []}'), "no_list"),
    (html_around(data_block({"node": {}})), "no_list"),
    (html_around(data_block([entry(), None])), "faulty_entries"),
    (html_around(data_block([[entry()], entry()])), "faulty_entries"),
]

# (field, raw value, expected value, whether the entry is flagged as faulty)
CONVERSION_CASES = [
    ("year", 1994.9, 1994, False),
    ("year", -0.9, 0, False),
    ("year", "1994", 1994, False),
    ("year", "1994.5", None, True),
    ("year", "TBA", None, True),
    ("year", True, None, True),
    ("vote_count", INT_MAX + 0.5, INT_MAX, False),
    ("vote_count", INT_MAX + 1, None, True),
    ("vote_count", 10**40, None, True),
    ("vote_count", "-12", -12, False),
    ("vote_count", "1,204", None, True),
    ("rating", 8, 8.0, False),
    ("rating", "8.5", 8.5, False),
    ("rating", "7,9", None, True),
    ("rating", "NaN", None, True),
    ("rating", "", None, True),
    ("rating", None, None, True),
    ("title", None, None, False),
    ("title", 1917, "1917", False),
    ("plot", "Tom &amp; Jerry", "Tom &amp; Jerry", False),
]


def test_reports_first_matching_failure_reason_per_page(spark):
    pages_df = make_dataframe(
        spark,
        PAGE,
        [page(n, html=html) for n, (html, _) in enumerate(PAGE_VALIDATION_CASES)],
    )
    reasons = dict(parse_pages(pages_df).select("page_id", "reason").collect())
    assert reasons == {n: reason for n, (_, reason) in enumerate(PAGE_VALIDATION_CASES)}


def test_type_conversion_is_consistent_across_valid_and_malformed_pages(spark):
    entries = [entry(**{field: value}) for field, value, *_ in CONVERSION_CASES]
    single_entry_pages = [
        page(n, [chart_entry]) for n, chart_entry in enumerate(entries)
    ]
    for pages in (single_entry_pages, [page(0, entries)]):
        extracted = extract_entries_lenient(
            parse_pages(make_dataframe(spark, PAGE, pages))
        ).collect()
        for row, (field, raw, expected, faulty) in zip(
            extracted, CONVERSION_CASES, strict=True
        ):
            assert (row[field], row.faulty) == (expected, faulty), raw


@pytest.mark.usefixtures("as_on_a_cluster")
def test_current_chart_uses_latest_successful_fetch(spark):
    pages = [
        *(page(n, [entry()], url="healthy") for n in range(10)),
        *(page(n, [entry()], url=None) for n in range(10, 13)),
        *(page(n, html=None, url=None) for n in range(13, 30)),
        page(30, html="", url="never good"),
    ]
    current_df = get_current_charts(make_dataframe(spark, PAGE, pages))
    assert_same_rows(current_df.select("url", "page_id"), [("healthy", 9), (None, 12)])


def test_errors_are_counted_by_field_and_type(spark):
    no_summary, no_plot = entry(), entry()
    no_summary["node"]["ratingsSummary"] = None
    no_plot["node"]["plot"] = {}
    pages = [
        page(1, [no_summary, no_plot, entry(year=None)]),
        page(2, [no_plot, entry(year="?")]),
    ]
    errors_df = count_errors_by_day(parse_pages(make_dataframe(spark, PAGE, pages)))
    assert_same_rows(
        errors_df.drop("day"),
        [
            ("rating", "missing_object", 1, 1, 1),
            ("vote_count", "missing_object", 1, 1, 1),
            ("plot", "missing_object", 2, 2, 1),
            ("year", "missing_value", 1, 1, 1),
            ("year", "bad_value", 1, 1, 2),
        ],
    )
