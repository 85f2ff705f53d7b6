"""Date helpers for daily snapshot tables, which have at most one snapshot per day at any scale."""

from datetime import date
from itertools import zip_longest

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode, lit

from recordflow.schemas import RECORD_FIELDS
from recordflow.sources.literals import literal_rows

# Array column that replaces `snapshot_date` when a row is identical across several dates.
DATE_LIST = "snapshot_dates"


def snapshot_dates(rows: DataFrame) -> list[date]:
    """Return the distinct snapshot dates in ascending order."""
    return sorted(
        day for (day,) in rows.select("snapshot_date").dropna().distinct().collect()
    )


def row_per_date(rows: DataFrame) -> DataFrame:
    """Explode the `DATE_LIST` column, if present, into one row per `snapshot_date`."""
    exploded_date = explode(DATE_LIST).alias("snapshot_date")
    return rows.select(
        *(exploded_date if name == DATE_LIST else name for name in rows.columns)
    )


def snapshot_on(snapshots: DataFrame, snapshot_date: date | None) -> DataFrame:
    """Return the records for `snapshot_date`, or an empty DataFrame if it is None."""
    return snapshots.filter(col("snapshot_date") == lit(snapshot_date)).select(
        *RECORD_FIELDS
    )


def earliest_snapshot(snapshots: DataFrame) -> DataFrame:
    return snapshot_on(snapshots, snapshots.agg(F.min("snapshot_date")).first()[0])


def latest_snapshot(snapshots: DataFrame) -> DataFrame:
    return snapshot_on(snapshots, snapshots.agg(F.max("snapshot_date")).first()[0])


def with_next_date(rows: DataFrame, dates: list[date]) -> DataFrame:
    """Add `next_date`: the following date in the sorted `dates`, or null for the last date."""
    calendar_df = literal_rows(
        rows.sparkSession,
        "snapshot_date date, next_date date",
        zip_longest(dates, dates[1:]),
    )
    return rows.join(broadcast(calendar_df), "snapshot_date")
