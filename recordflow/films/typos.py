"""Find same-year titles within one edit using symmetric deletion instead of comparing all pairs.

Deleting the character at the same position makes two titles equal if and only if they differ at
most at that position. For an insertion, a deletion variant of one title equals the other title.
Joining on the variant hashes therefore yields only the matching pairs, and a final comparison of
the variants themselves rules out hash collisions. The work is linear in title length.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_prepend,
    bit_xor,
    col,
    concat_ws,
    count,
    explode,
    first,
    greatest,
    lag,
    least,
    length,
    lit,
    overlay,
    posexplode,
    split,
    struct,
    when,
    xxhash64,
)

from recordflow.functions.records import has_film_key
from recordflow.functions.text import normalize_title
from recordflow.operators.skew import tiled_join
from recordflow.schemas import FILM_KEY
from recordflow.sources.scratch import materialize

# Positions are 1-based. This sentinel denotes the full title, with no deletion.
_NO_POSITION = 0
# The join key is (variant hash, position). Insertions use this sentinel as the position.
_ANY_POSITION = -1


def find_similar_titles(records: DataFrame, min_length: int = 5) -> DataFrame:
    """Return pairs of same-year films whose normalized titles have an edit distance of 0 or 1."""
    films = materialize(
        records.filter(has_film_key())
        .select(*FILM_KEY)
        .distinct()
        .withColumn("plain", normalize_title(col("title")))
        .filter(length("plain") >= min_length)
        .withColumn("form", xxhash64("year", "plain"))
    )
    film = struct("title", "year", "plain", "place").alias("film")
    candidates = materialize(
        _find_candidate_matches(films)
        .join(films, "form")
        .select("shortened", "at", film)
    )

    is_insertion = col("at") == _ANY_POSITION
    is_full_title = col("film.place") == _NO_POSITION
    longer = candidates.filter(~(is_insertion & is_full_title)).withColumnRenamed(
        "film", "one"
    )
    shorter = candidates.filter(~is_insertion | is_full_title).withColumnRenamed(
        "film", "other"
    )
    titles_differ = col("one.plain") != col("other.plain")
    return (
        tiled_join(longer, shorter, ["shortened", "at"])
        .filter(is_insertion | (col("one.title") < col("other.title")))
        .filter(titles_differ | (col("at") == _NO_POSITION))
        .filter(_deletion_variant("one") == _deletion_variant("other"))
        .select(
            "one.year",
            least("one.title", "other.title").alias("title_a"),
            greatest("one.title", "other.title").alias("title_b"),
            titles_differ.cast("int").alias("distance"),
        )
    )


def _deletion_variant(film_col: str) -> Column:
    title = col(f"{film_col}.plain")
    position = col(f"{film_col}.place")
    variant = when(position == _NO_POSITION, title).otherwise(
        overlay(title, lit(""), position, 1)
    )
    return concat_ws(" ", f"{film_col}.year", variant)


def _find_candidate_matches(films: DataFrame) -> DataFrame:
    """Return join keys for normalized titles that share a variant or have multiple spellings."""
    position = col("place")
    title_hash = col("form")
    variant_window = Window.partitionBy("shortened")
    position_window = variant_window.orderBy("place").rangeBetween(0, 0)
    is_substitution = count("*").over(position_window) > 1
    has_multiple_spellings = (position == _NO_POSITION) & (col("spellings") > 1)
    is_shared = F.min(title_hash).over(variant_window) != F.max(title_hash).over(
        variant_window
    )
    # Deleting any character in a run of repeats gives the same variant, so keep only the first.
    is_insertion = (
        is_shared
        & (F.min(position).over(variant_window) == _NO_POSITION)
        & col("starts_run")
    )
    join_positions = array(
        when(is_substitution | has_multiple_spellings, position),
        when(is_insertion, _ANY_POSITION),
    )
    return (
        _hash_deletion_variants(films)
        .withColumn("places", array_compact(join_positions))
        .select("form", "place", "shortened", explode("places").alias("at"))
    )


def _hash_deletion_variants(films: DataFrame) -> DataFrame:
    """Hash each normalized title and all of its single-character deletion variants.

    A string's hash is the XOR of its (character, position) hashes. A variant's hash therefore
    combines a prefix XOR of the characters before the deletion with a suffix XOR of those after
    it, shifted left by one position.
    """
    normalized_titles = films.groupBy("form").agg(
        first("year").alias("year"),
        first("plain").alias("plain"),
        count("*").alias("spellings"),
    )
    exploded_chars = posexplode(array_prepend(split("plain", ""), "")).alias(
        "place", "letter"
    )
    chars = normalized_titles.select("form", "year", "spellings", exploded_chars)

    position = col("place")
    title_window = Window.partitionBy("form").orderBy("place")
    prefix_window = title_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = title_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    char_hash = xxhash64("year", "letter", position)
    shifted_hash = xxhash64("year", "letter", position - 1)
    prefix_hash = bit_xor(char_hash).over(prefix_window).bitwiseXOR(char_hash)
    suffix_hash = (
        bit_xor(shifted_hash)
        .over(full_window)
        .bitwiseXOR(bit_xor(shifted_hash).over(prefix_window))
    )
    full_title_hash = when(
        position == _NO_POSITION, bit_xor(char_hash).over(full_window)
    )
    return chars.select(
        "form",
        "place",
        "spellings",
        full_title_hash.otherwise(prefix_hash.bitwiseXOR(suffix_hash)).alias(
            "shortened"
        ),
        (~lag("letter").over(title_window).eqNullSafe(col("letter"))).alias(
            "starts_run"
        ),
    )
