"""As-of join between messages and daily film snapshots."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, isnull, struct

from recordflow.functions.records import has_film_key
from recordflow.functions.times import utc_day
from recordflow.operators.skew import lookup
from recordflow.schemas import FILM_KEY
from recordflow.sources.scratch import materialize

_FILM_DAY_KEY = (*FILM_KEY, "day")


def join_latest_snapshot(valid_df: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Join each valid message to its film's latest snapshot on or before the day it was sent.

    The snapshot is resolved once per film and day, so the messages only need an equi-join.
    """
    day = utc_day("sent_at").alias("day")
    messages = materialize(valid_df.select("message_id", *FILM_KEY, "vote_count", day))
    joined_df = lookup(
        messages,
        _get_snapshots_as_of(messages, snapshots),
        _FILM_DAY_KEY,
        spread_by=["message_id"],
    )
    vote_gain = col("vote_count").cast("bigint") - col("snapshot_votes")
    return joined_df.withColumn("vote_gain", vote_gain).drop("day")


def _get_snapshots_as_of(messages: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return each film's latest snapshot metrics for every day on which it has messages.

    Ties on snapshot date are broken by highest vote count, then highest rating.
    """
    metrics = struct("snapshot_date", "vote_count", "rating").alias("figures")
    keyed_snapshots = snapshots.filter(has_film_key()).withColumn(
        "day", col("snapshot_date")
    )
    film_days = (
        keyed_snapshots.select(*_FILM_DAY_KEY, metrics)
        .unionByName(messages.select(*_FILM_DAY_KEY), allowMissingColumns=True)
        .groupBy(*_FILM_DAY_KEY)
        .agg(
            F.max("figures").alias("lead"),
            bool_or(isnull("figures")).alias("has_messages"),
        )
    )
    # Each window partition has at most one row per day.
    latest_snapshot = F.max("lead").over(Window.partitionBy(*FILM_KEY).orderBy("day"))
    return (
        film_days.withColumn("known", latest_snapshot)
        .filter(col("has_messages") & col("known").isNotNull())
        .select(
            *_FILM_DAY_KEY,
            "known.snapshot_date",
            col("known.rating").alias("snapshot_rating"),
            col("known.vote_count").alias("snapshot_votes"),
        )
    )
