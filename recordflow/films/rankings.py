"""Dashboard summaries and top-N rankings over deduplicated films."""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    col,
    count,
    desc,
    floor,
    lit,
    struct,
    try_divide,
)

from recordflow.operators.cleaning import with_decade
from recordflow.operators.groups import deduplicate_films, top_per_group
from recordflow.operators.rules import BATCH_RULES, passes_all_rules
from recordflow.schemas import FILM_KEY

_RATING_COLUMNS = (*FILM_KEY, "rating", "vote_count")


def best_first() -> list[Column]:
    """Return the chart sort order: rating and votes descending, then title and year ascending."""
    return [desc("rating"), desc("vote_count"), asc("title"), asc("year")]


def ranks_at_least(film: Row) -> Column:
    """Return a predicate for rows that sort at or before `film` in `best_first` order."""
    sort_key = struct(-col("rating").cast("double"), -col("vote_count"), *FILM_KEY)
    return sort_key <= struct(
        *map(lit, (-film.rating, -film.vote_count, film.title, film.year))
    )


def get_rated_films(records: DataFrame) -> DataFrame:
    """Keep rows whose title and numeric fields pass the batch rules, then deduplicate by film."""
    is_valid = passes_all_rules(
        [rule for rule in BATCH_RULES if rule.column in _RATING_COLUMNS]
    )
    return with_decade(
        deduplicate_films(records.select(*_RATING_COLUMNS).filter(is_valid))
    )


def summarize_by_decade(films: DataFrame) -> DataFrame:
    """Aggregate films, votes and mean ratings by decade and integer rating band, with subtotals."""
    total_votes = F.sum("vote_count")
    weighted_rating = try_divide(F.sum(col("rating") * col("vote_count")), total_votes)
    return (
        films.withColumn("band", floor("rating").cast("int"))
        .cube("decade", "band")
        .agg(
            count("*").alias("films"),
            total_votes.alias("votes"),
            avg("rating").alias("mean_rating"),
            weighted_rating.alias("weighted_rating"),
        )
    )


def get_top_films_per_decade(films: DataFrame, top_n: int = 10) -> DataFrame:
    return top_per_group(films, ["decade"], best_first(), top_n).select(
        "decade", "rank", *_RATING_COLUMNS
    )
