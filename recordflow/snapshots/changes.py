"""Changes per film between daily snapshots.

Rows are first deduplicated by film and date, so each film's window partition has at most one row
per day, regardless of how many duplicates the input contains.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    datediff,
    first,
    inline,
    lag,
    lead,
    lit,
    struct,
    unix_date,
    when,
)

from recordflow.functions.records import has_film_key, concat_matching_names
from recordflow.operators.groups import deduplicate_films
from recordflow.operators.snapshot_days import snapshot_dates, with_next_date
from recordflow.schemas import FILM_KEY

_VALUE_FIELDS = ("image", "rating", "vote_count", "plot")


def deduplicate_daily_films(snapshots: DataFrame) -> DataFrame:
    """Deduplicate by film and date, and add the table's next snapshot date as `next_date`."""
    return with_next_date(
        deduplicate_films(snapshots, "snapshot_date"), snapshot_dates(snapshots)
    )


def change_feed(snapshots: DataFrame) -> DataFrame:
    """Return the film inserts, updates and deletes between consecutive snapshots."""
    film_window = Window.partitionBy(*FILM_KEY).orderBy("snapshot_date")
    change_flags = {
        name: ~col(name).eqNullSafe(lag(name).over(film_window))
        for name in _VALUE_FIELDS
    }
    films = deduplicate_daily_films(snapshots).withColumns(
        {
            "was_there": lag("next_date")
            .over(film_window)
            .eqNullSafe(col("snapshot_date")),
            "leaves": ~lead("snapshot_date")
            .over(film_window)
            .eqNullSafe(col("next_date")),
            "differing": concat_matching_names(change_flags),
        }
    )
    changed_fields = col("differing")
    no_fields = lit("")
    upsert_event = when(
        ~col("was_there"), _change_event("snapshot_date", "insert", no_fields)
    )
    upsert_event = upsert_event.when(
        changed_fields != "", _change_event("snapshot_date", "update", changed_fields)
    )
    delete_event = when(col("leaves"), _change_event("next_date", "delete", no_fields))
    return (
        films.select(
            *FILM_KEY, *_VALUE_FIELDS, inline(array(upsert_event, delete_event))
        )
        .filter(col("change").isNotNull())
        .select("snapshot_date", *FILM_KEY, "change", *_VALUE_FIELDS, "changed_fields")
    )


def _change_event(date_column: str, change_type: str, changed_fields: Column) -> Column:
    return struct(
        col(date_column).alias("snapshot_date"),
        lit(change_type).alias("change"),
        changed_fields.alias("changed_fields"),
    )


def vote_gains(snapshots: DataFrame, lookback_days: int = 7) -> DataFrame:
    """Return each film's daily votes and the gain since its first date in the lookback window."""
    valid_df = snapshots.filter(has_film_key() & (col("vote_count") >= 0))
    daily_votes = valid_df.groupBy("snapshot_date", *FILM_KEY).agg(
        F.max("vote_count").alias("votes")
    )
    film_window = Window.partitionBy(*FILM_KEY).orderBy(unix_date("snapshot_date"))
    baseline = first(struct("snapshot_date", "votes")).over(
        film_window.rangeBetween(-lookback_days, -1)
    )
    base_date = col("base.snapshot_date")
    vote_gain = col("votes").cast("bigint") - col("base.votes")
    return daily_votes.withColumn("base", baseline).select(
        *daily_votes.columns,
        base_date.alias("base_date"),
        vote_gain.alias("vote_gain"),
        (vote_gain / datediff("snapshot_date", base_date)).alias("votes_per_day"),
    )
