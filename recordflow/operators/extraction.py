"""Extract typed records from chart page HTML. Each page is parsed in one row, without a shuffle.

A page embeds its chart as JSON in a script element. The page is valid if that JSON contains the
entry list and every entry passes validation. One invalid entry rejects the whole page, since a
partial chart would look as though films had dropped off it.
"""

import math
import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    arrays_zip,
    coalesce,
    col,
    exists,
    from_json,
    is_variant_null,
    lit,
    nanvl,
    posexplode,
    struct,
    transform,
    when,
    zip_with,
)

from recordflow.functions.html import extract_script_text
from recordflow.functions.json_values import (
    convert_to_fraction,
    convert_to_int,
    is_json,
    parse_strict,
)
from recordflow.operators.groups import max_row_per_group
from recordflow.operators.projection import with_columns_once
from recordflow.schemas import FILM_KEY, RECORD
from recordflow.session import built_once

# The page layout: the script's id, the path to the list, and each field's path in an entry.
DATA_BLOCK_ID = "__NEXT_DATA__"
LIST_PATH = "props.pageProps.pageData.chartTitles.edges"
FIELD_PATHS = {
    "title": "node.titleText.text",
    "image": "node.primaryImage.url",
    "year": "node.releaseYear.year",
    "rating": "node.ratingsSummary.aggregateRating",
    "vote_count": "node.ratingsSummary.voteCount",
    "plot": "node.plot.plotText.plainText",
}
_CONVERSIONS = {
    "year": convert_to_int,
    "rating": convert_to_fraction,
    "vote_count": convert_to_int,
}

ENTRIES = f"entries array<struct<{RECORD}>>"
# Sort key for fetches of the same chart.
FETCH_ORDER = ("fetched_at", "page_id")


def parse_pages(pages: DataFrame) -> DataFrame:
    """Parse and validate the `html` column, adding:

    - `entries`: the records in list order, with nulls where unparseable; null if there is no list
    - `faults`: each entry's validation errors by field; may be empty for valid pages
    - `faulty_entries`: the number of entries with a validation error
    - `reason`: the rejection reason; null for a valid page
    """
    steps = _extraction_steps() | _validation_steps()
    for name, column in steps.items():
        pages = pages.withColumn(name, column)
    output_columns = ("entries", "faults", "faulty_entries", "reason")
    return with_columns_once(
        pages, **{name: col(f"_{name}") for name in output_columns}
    ).drop(*steps)


def is_good() -> Column:
    return col("reason").isNull()


def is_faulty(faults: Column) -> Column:
    """Check whether an element of `faults` has a validation error in any field."""
    return coalesce(*(faults[name] for name in FIELD_PATHS)).isNotNull()


def good_pages(parsed_pages: DataFrame) -> DataFrame:
    return parsed_pages.filter(is_good()).select("url", *FETCH_ORDER, "entries")


def latest_valid_pages(parsed_pages: DataFrame) -> DataFrame:
    """Return the most recently fetched valid page for each chart URL."""
    return max_row_per_group(good_pages(parsed_pages), ["url"], FETCH_ORDER)


def select_film_keys(pages: DataFrame) -> DataFrame:
    """Keep only the title and year of each entry."""
    film_keys = arrays_zip(*(col("entries")[name].alias(name) for name in FILM_KEY))
    return pages.withColumn("entries", film_keys)


def page_records(pages: DataFrame, *page_columns: str) -> DataFrame:
    """Explode entries into rows with `page_columns`, a 1-based `position` and the record fields."""
    entries = pages.select(*page_columns, posexplode("entries").alias("index", "entry"))
    return entries.select(
        *page_columns, (col("index") + 1).alias("position"), "entry.*"
    )


@built_once
def _extraction_steps() -> dict[str, Column]:
    """Build the expressions that extract `_edges` from `html`, in dependency order.

    A single typed parse handles nearly all pages. On a type mismatch, such as a quoted number
    or a non-object list element, the page is reparsed entry by entry.
    """
    block, typed = col("_block"), col("_typed")
    raw_entries = from_json(block, _nested_type({LIST_PATH: "array<string>"}))
    untyped_edges = transform(
        f"_reread.{LIST_PATH}",
        lambda edge_json: from_json(edge_json, _edge_type("variant")),
    )
    return {
        "_block": extract_script_text(col("html"), DATA_BLOCK_ID),
        "_typed": parse_strict(
            block, _nested_type({LIST_PATH: f"array<{_edge_type('double')}>"})
        ),
        "_is_json": typed.isNotNull() | is_json(block),
        "_reread": when(typed.isNull() & col("_is_json"), raw_entries),
        "_edges": coalesce(
            f"_typed.{LIST_PATH}", transform(untyped_edges, _convert_numbers)
        ),
    }


@built_once
def _validation_steps() -> dict[str, Column]:
    """Build the expressions that derive a page's records and validation result from `_edges`."""
    values = {field: col(f"_edges.{path}") for field, path in FIELD_PATHS.items()}
    values["year"] = values["year"].try_cast("array<int>")
    values["vote_count"] = values["vote_count"].try_cast("array<int>")
    values["rating"] = transform(
        values["rating"], lambda rating: nanvl(rating, lit(None))
    )
    # Every validation error produces a null field, so most pages can skip the per-field checks.
    faults = when(
        exists("_entries", _has_null), zip_with("_edges", "_entries", _faults)
    )
    return {
        "_entries": arrays_zip(
            *(value.alias(field) for field, value in values.items())
        ),
        "_faults": faults.otherwise(array()),
        "_faulty_entries": array_size(F.filter("_faults", is_faulty)),
        "_reason": (
            when(col("html").isNull() | (col("html") == ""), "no_html")
            .when(col("_block").isNull(), "no_block")
            .when(~col("_is_json"), "bad_json")
            .when(col("_entries").isNull(), "no_list")
            .when(col("_faulty_entries") > 0, "faulty_entries")
        ),
    }


def _edge_type(number_type: str) -> str:
    """Return the nested DDL type of an entry in the page's JSON."""
    types = {
        name: number_type if name in _CONVERSIONS else "string" for name in FIELD_PATHS
    }
    return _nested_type({path: types[name] for name, path in FIELD_PATHS.items()})


def _nested_type(leaf_types: Mapping[str, str]) -> str:
    """Build a nested DDL struct type from a mapping of dotted paths to types."""
    children: dict[str, dict[str, str]] = {}
    for path, leaf_type in leaf_types.items():
        name, _, subpath = path.partition(".")
        children.setdefault(name, {})[subpath] = leaf_type
    fields = (
        f"{name}: {subtree.get('') or _nested_type(subtree)}"
        for name, subtree in children.items()
    )
    return f"struct<{', '.join(fields)}>"


def _parent(edge: Column, field: str) -> Column:
    """Return a field's parent object, or null if it or any ancestor is missing."""
    return reduce(operator.getitem, FIELD_PATHS[field].split(".")[:-1], edge)


def _leaf(edge: Column, field: str) -> Column:
    return _parent(edge, field)[FIELD_PATHS[field].rpartition(".")[2]]


def _convert_numbers(untyped: Column) -> Column:
    """Convert an entry's numeric fields to the typed schema. Unconvertible values become NaN."""
    edge = untyped
    for field, convert in _CONVERSIONS.items():
        value = _leaf(untyped, field)
        is_present = value.isNotNull() & ~is_variant_null(value)
        number = coalesce(convert(value).cast("double"), lit(math.nan))
        edge = edge.withField(FIELD_PATHS[field], when(is_present, number))
    return edge


def _has_null(record: Column) -> Column:
    return reduce(operator.or_, (record[field].isNull() for field in FIELD_PATHS))


def _faults(edge: Column, record: Column) -> Column:
    """Return a struct with each field's validation error, or null for valid fields.

    Every field requires its parent objects. Only numeric fields also require a valid value.
    """
    faults = []
    for field in FIELD_PATHS:
        fault = when(_parent(edge, field).isNull(), "missing_object")
        if field in _CONVERSIONS:
            fault = fault.when(_leaf(edge, field).isNull(), "missing_value")
            fault = fault.when(record[field].isNull(), "bad_value")
        faults.append(fault.alias(field))
    return struct(*faults)
