"""SCD Type 2 history of each film's poster, rating and plot, which full refreshes overwrite."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    lag,
    lit,
    max_by,
    stack,
    struct,
    when,
)

from recordflow.operators.groups import max_row_per_group, deduplicate_films
from recordflow.schemas import FILM_KEY
from recordflow.snapshots.changes import deduplicate_daily_films
from recordflow.sources.keyed_table import KeyedTable

_TRACKED_FIELDS = ("image", "rating", "plot")
_VERSION_SCHEMA = (
    "title string, year int, version_no int, "
    "tracked struct<image: string, rating: double, plot: string>, valid_from date, valid_to date"
)


class FilmHistory:
    """SCD Type 2 table. A version ends when a tracked value changes or a snapshot omits the film."""

    def __init__(self, spark: SparkSession, path: str):
        self._versions = KeyedTable(
            spark, path, _VERSION_SCHEMA, [*FILM_KEY, "version_no"]
        )

    def read(self) -> DataFrame:
        return self._versions.read().select(
            *FILM_KEY,
            "version_no",
            "tracked.*",
            "valid_from",
            "valid_to",
            col("valid_to").isNull().alias("is_current"),
        )

    def backfill(self, snapshots: DataFrame) -> None:
        """Backfill an empty history from any number of snapshots in one batch."""
        film_window = Window.partitionBy(*FILM_KEY).orderBy("snapshot_date")
        in_previous_snapshot = (
            lag("next_date").over(film_window).eqNullSafe(col("snapshot_date"))
        )
        is_unchanged = in_previous_snapshot & (
            lag("tracked").over(film_window) == col("tracked")
        )
        self._versions.upsert(
            deduplicate_daily_films(snapshots)
            .withColumn("tracked", struct(*_TRACKED_FIELDS))
            .withColumn("starts", ~is_unchanged)
            .withColumn("version_no", count_if("starts").over(film_window).cast("int"))
            .groupBy(*FILM_KEY, "version_no", "tracked")
            .agg(
                F.min("snapshot_date").alias("valid_from"),
                max_by("next_date", "snapshot_date").alias("valid_to"),
            )
        )

    def merge(self, records: DataFrame, snapshot_date: date) -> None:
        """Merge one daily snapshot, upserting only the versions that it closes or opens."""
        existing_df = self._versions.read()
        last_change_date = existing_df.agg(
            F.max(greatest("valid_from", "valid_to"))
        ).first()[0]
        if last_change_date and snapshot_date < last_change_date:
            raise ValueError(
                f"Can't merge {snapshot_date} into a history that reaches {last_change_date}"
            )

        latest_versions = max_row_per_group(existing_df, FILM_KEY, ["version_no"])
        incoming_df = deduplicate_films(records).select(
            *FILM_KEY, struct(*_TRACKED_FIELDS).alias("incoming")
        )
        current_values = when(col("valid_to").isNull(), col("tracked"))
        joined_df = latest_versions.join(incoming_df, list(FILM_KEY), "full")
        changed_df = joined_df.filter(~current_values.eqNullSafe(col("incoming")))

        next_version_no = coalesce(col("version_no") + 1, lit(1))
        null_date = lit(None).cast("date")
        closed_version = (
            "version_no",
            current_values,
            "valid_from",
            lit(snapshot_date),
        )
        new_version = (next_version_no, "incoming", lit(snapshot_date), null_date)
        versions = stack(lit(2), *closed_version, *new_version)
        updates = changed_df.select(
            *FILM_KEY, versions.alias("version_no", "tracked", "valid_from", "valid_to")
        )
        self._versions.upsert(updates.filter(col("tracked").isNotNull()))
