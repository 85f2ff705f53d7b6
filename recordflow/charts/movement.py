"""Detect chart changes between consecutive valid fetches. All inputs come from `good_pages`."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_size,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    min_by,
    posexplode,
    sha2,
    struct,
    to_json,
    transform,
    unhex,
    when,
)

from recordflow.functions.json_values import to_json_with_nulls
from recordflow.functions.records import has_film_key
from recordflow.functions.times import HOUR, to_micros, micros_between
from recordflow.operators.extraction import FETCH_ORDER, select_film_keys, page_records
from recordflow.operators.ordered import OrderedGroups, ordered_groups
from recordflow.schemas import FILM_KEY, RECORD_FIELDS
from recordflow.sources.scratch import materialize

# Schema of a change message's JSON key, which identifies the source page.
CHANGE_KEY = "page_id bigint, url string"

_ENTRIES_PER_PAGE = 25


def build_change_messages(pages: DataFrame) -> DataFrame:
    """Build a message for each distinct record absent from the chart's previous valid page.

    Equal records serialize to identical JSON, so pages are compared as sets of encoded messages.
    """

    def encode(entry: Column) -> Column:
        # Add zero to normalize -0.0 to 0.0, the only equal values that serialize differently.
        entry = entry.withField("rating", entry["rating"] + 0.0)
        return to_json_with_nulls([entry[name].alias(name) for name in RECORD_FIELDS])

    encoded = pages.withColumn("entries", transform("entries", encode))
    pairs = _group_in_fetch_order(encoded).previous(before="entries").rows()
    new_entry = explode(array_except("entries", coalesce("before", array())))
    messages = pairs.select(
        to_json_with_nulls(["page_id", "url"]).alias("key"), new_entry.alias("value")
    )
    return messages.select(col("key").cast("binary"), col("value").cast("binary"))


def compute_rank_changes(pages: DataFrame) -> DataFrame:
    """Return films that entered, left, rose or fell. Duplicate listings use the best position."""
    pairs = (
        _group_in_fetch_order(select_film_keys(pages)).previous(before="entries").rows()
    )
    # Skip unchanged pages, then explode the previous entries followed by the current ones.
    listings = pairs.filter(col("before") != col("entries")).select(
        "url",
        "page_id",
        array_size("before").alias("old_length"),
        posexplode(concat("before", "entries")).alias("index", "film"),
    )
    position = col("index") + 1
    old_length = col("old_length")
    positions = (
        listings.select("*", "film.*")
        .filter(has_film_key())
        .groupBy("page_id", *FILM_KEY, "url")
        .agg(
            F.min(when(position <= old_length, position)).alias("old_position"),
            F.min(when(position > old_length, position - old_length)).alias(
                "new_position"
            ),
        )
    )
    old_position = col("old_position")
    new_position = col("new_position")
    change_type = (
        when(old_position.isNull(), "entered")
        .when(new_position.isNull(), "left")
        .when(new_position < old_position, "up")
        .otherwise("down")
    )
    return positions.filter(~old_position.eqNullSafe(new_position)).withColumn(
        "move", change_type
    )


def find_chart_streaks(pages: DataFrame) -> DataFrame:
    """Return each streak of consecutive valid pages on which a chart lists a film."""
    with_previous = (
        _group_in_fetch_order(select_film_keys(pages))
        .previous(page_before="page_id")
        .rows()
    )
    listings = page_records(
        materialize(with_previous), "url", *FETCH_ORDER, "page_before"
    )
    group_keys = ("url", *FILM_KEY)

    last_listed_page = col("listed_before")
    is_new_page = ~last_listed_page.eqNullSafe(col("page_id"))
    is_streak_start = last_listed_page.isNull() | (
        is_new_page & (last_listed_page != col("page_before"))
    )
    numbered = (
        ordered_groups(
            listings.filter(has_film_key()), group_keys, [*FETCH_ORDER, "position"]
        )
        .previous(listed_before="page_id")
        .running_sum(stay_no=is_streak_start.cast("int"))
        .rows()
    )
    return numbered.groupBy(
        *group_keys, col("stay_no").cast("int").alias("stay_no")
    ).agg(
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
        count_if(is_new_page).alias("pages"),
        F.min("position").alias("best_position"),
    )


def find_stale_periods(pages: DataFrame, min_duration: timedelta = HOUR) -> DataFrame:
    """Find periods in which a chart's valid pages had identical records, including vote counts.

    Vote counts change constantly, so this suggests a stale cache, which no validation rule would
    catch. Empty pages end a period and never start one. Only a digest of each page is shuffled.
    """
    digest = when(array_size("entries") > 0, unhex(sha2(to_json("entries"), 256)))
    digests = materialize(pages.select("url", *FETCH_ORDER, digest.alias("digest")))
    periods = (
        ordered_groups(digests, ["url"], FETCH_ORDER)
        .previous(before="digest")
        .running_sum(changes=(~col("digest").eqNullSafe(col("before"))).cast("int"))
        .rows()
        .filter(col("digest").isNotNull())
        .groupBy("url", "changes")
        .agg(
            min_by("page_id", struct(*FETCH_ORDER)).alias("first_page_id"),
            F.min("fetched_at").alias("frozen_from"),
            F.max("fetched_at").alias("frozen_to"),
            count("*").alias("pages"),
        )
    )
    meets_min_duration = micros_between("frozen_from", "frozen_to") >= to_micros(
        min_duration
    )
    return periods.filter(meets_min_duration).drop("changes")


def _group_in_fetch_order(pages: DataFrame) -> OrderedGroups:
    return ordered_groups(materialize(pages), ["url"], FETCH_ORDER, _ENTRIES_PER_PAGE)
