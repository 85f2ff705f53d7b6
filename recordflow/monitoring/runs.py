"""Detect silent job failures: missed runs and unusually low record counts."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    datediff,
    explode,
    sequence,
    sort_array,
    when,
)

from recordflow.functions.times import HOUR, to_micros, micros_between, utc_day
from recordflow.monitoring.samples import count_series
from recordflow.sources.metrics import (
    BATCH_JOB,
    BATCH_SUCCESS,
    INGEST_JOB,
    SCRAPED_RECORDS,
)


def batch_calendar(pushes: DataFrame) -> DataFrame:
    """Return the batch status and the date of the last success for each deployment and day."""
    pushes = pushes.withColumn("day", utc_day("pushed_at"))
    all_days = pushes.agg(sequence(F.min("day"), F.max("day"))).scalar()
    instances = pushes.select("instance").distinct().withColumn("days", all_days)
    calendar = instances.select("instance", explode("days").alias("day"))
    is_success_metric = (col("job") == BATCH_JOB) & (
        col("metric") == BATCH_SUCCESS.name
    )
    daily_successes = (
        pushes.filter(is_success_metric & (col("value") == 1))
        .unionByName(calendar, allowMissingColumns=True)
        .groupBy("instance", "day")
        .agg(count_distinct("push_id").alias("successes"))
    )
    succeeded = col("successes") > 0
    # Each window partition has only one row per day.
    cumulative_window = Window.partitionBy("instance").orderBy("day")
    last_success = F.max(when(succeeded, col("day"))).over(cumulative_window)
    return daily_successes.select(
        "*",
        when(succeeded, "ok").otherwise("missing").alias("status"),
        last_success.alias("last_success_day"),
        datediff("day", last_success).alias("days_since_success"),
    )


def record_count_drops(
    pushes: DataFrame, lookback: int = 5, min_ratio: float = 0.5
) -> DataFrame:
    """Find ingest runs with counts below `min_ratio` times the prior `lookback` runs' median."""
    series = count_series(pushes, INGEST_JOB, SCRAPED_RECORDS)
    samples = series.recent("before", "value", lookback).rows()
    sorted_counts = sort_array("before")
    median = sorted_counts[(lookback - 1) // 2] / 2 + sorted_counts[lookback // 2] / 2
    return (
        samples.filter(col("before")[lookback - 1].isNotNull())
        .select("push_id", "instance", "pushed_at", "value", median.alias("baseline"))
        .filter(col("value") < min_ratio * col("baseline"))
    )


def find_reporting_gaps(
    pushes: DataFrame, gap_threshold: timedelta = timedelta(minutes=45)
) -> DataFrame:
    """Find intervals in which a deployment's half-hourly ingest job reported no record count.

    The gateway keeps exposing the last count, so dashboards look healthy during a gap. An ongoing
    gap has a null `resumed_at` and is measured up to the latest push from any job.
    """
    series = count_series(pushes, INGEST_JOB, SCRAPED_RECORDS)
    resumed_at = col("pushed_at").alias("resumed_at")
    closed_intervals = series.previous(last_push_at="pushed_at").rows()
    open_intervals = (
        series.rows().groupBy("instance").agg(F.max("pushed_at").alias("last_push_at"))
    )
    intervals = closed_intervals.select(
        "instance", "last_push_at", resumed_at
    ).unionByName(open_intervals, allowMissingColumns=True)
    interval_end = coalesce("resumed_at", pushes.agg(F.max("pushed_at")).scalar())
    gap_hours = micros_between("last_push_at", interval_end) / to_micros(HOUR)
    gaps = intervals.withColumn("silent_hours", gap_hours)
    return gaps.filter(col("silent_hours") > gap_threshold / HOUR)
