"""Drift detection for the rating distribution, which row-level rules cannot check."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lag, lead, lit, stack

from recordflow.operators.ordered import ordered_groups
from recordflow.sources.scratch import materialize


def daily_rating_drift(snapshots: DataFrame) -> DataFrame:
    """Return each date's mean rating and exact Kolmogorov-Smirnov distance from the prior date."""
    valid_ratings = snapshots.filter(col("rating").between(0, 10))
    rating_counts = materialize(
        valid_ratings.groupBy("snapshot_date", "rating").count()
    )
    # One row per date, so this is small enough to broadcast.
    daily_stats = broadcast(materialize(_daily_stats(rating_counts)))

    # Emit each count twice: as the current value for its date and as the baseline for the next.
    count = col("count")
    zero = lit(0).cast("bigint")
    stacked = stack(lit(2), "snapshot_date", count, zero, "next_date", zero, count)
    paired_counts = (
        rating_counts.join(daily_stats, "snapshot_date")
        .select("rating", stacked.alias("snapshot_date", "now", "before"))
        .filter(col("snapshot_date").isNotNull())
        .groupBy("snapshot_date", "rating")
        .agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
    )
    cumulative_counts = (
        ordered_groups(materialize(paired_counts), ["snapshot_date"], ["rating"])
        .running_sum(up_to_now=col("now"), up_to_before=col("before"))
        .rows()
    )
    cdf_diff = col("up_to_now") / col("rated_rows") - col("up_to_before") / col(
        "previous_rows"
    )
    return (
        cumulative_counts.join(daily_stats, "snapshot_date")
        .groupBy("snapshot_date", "rated_rows", "mean_rating", "previous_date")
        .agg(F.max(F.abs(cdf_diff)).alias("distance"))
    )


def _daily_stats(rating_counts: DataFrame) -> DataFrame:
    row_count = F.sum("count")
    date_window = Window.orderBy("snapshot_date")
    return rating_counts.groupBy("snapshot_date").agg(
        row_count.alias("rated_rows"),
        (F.sum(col("rating") * col("count")) / row_count).alias("mean_rating"),
        lag(row_count).over(date_window).alias("previous_rows"),
        lag("snapshot_date").over(date_window).alias("previous_date"),
        lead("snapshot_date").over(date_window).alias("next_date"),
    )
