"""Daily snapshot report entry points. Each reads its tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from recordflow.operators.multisets import multiset_difference
from recordflow.operators.snapshot_days import (
    latest_snapshot,
    snapshot_dates,
    snapshot_on,
)
from recordflow.snapshots.changes import change_feed, vote_gains
from recordflow.snapshots.history import FilmHistory
from recordflow.sources.folder_table import overwrite_and_read
from recordflow.sources.scratch import new_workspace
from recordflow.sources.tables import read_table


def table_snapshot_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows added to or removed from the record table since the latest snapshot.

    Duplicates are counted: a record that appeared twice and now appears five times is 'added'
    three times.
    """
    latest_snapshot_df = latest_snapshot(read_table(spark, data_dir, "movie_snapshots"))
    return multiset_difference(
        read_table(spark, data_dir, "movies"), latest_snapshot_df
    )


def snapshot_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily snapshots as a feed of inserts, updates and deletes, partitioned by date.

    Each snapshot is deduplicated by film. Deletes carry the old values, and updates list their
    `changed_fields`. Replaying the feed in date order reconstructs each day's films.
    """
    feed = change_feed(read_table(spark, data_dir, "movie_snapshots"))
    return overwrite_and_read(
        feed, new_workspace(spark), partition_by=["snapshot_date"]
    )


def film_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 film history by backfilling earlier snapshots and merging the latest.

    `valid_from` is inclusive and `valid_to` is exclusive. A version ends when the poster, rating
    or plot changes, or when the film is missing from a snapshot. Votes aren't tracked.
    """
    snapshots = read_table(spark, data_dir, "movie_snapshots")
    history = FilmHistory(spark, new_workspace(spark))
    if dates := snapshot_dates(snapshots):
        history.backfill(snapshots.filter(col("snapshot_date") < dates[-1]))
        history.merge(snapshot_on(snapshots, dates[-1]), dates[-1])
    return history.read()


def vote_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each film's vote growth over a trailing seven-day window.

    Returns one row per film and date. The gain is measured from `base_date`, the film's earliest
    date in the preceding seven days, and is null if there is none.
    """
    return vote_gains(read_table(spark, data_dir, "movie_snapshots"))
