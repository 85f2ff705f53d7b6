"""Throughput, totals and alerts from streaming counters that reset to zero on restart."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide, when

from recordflow.functions.times import HOUR, period_index, period_start
from recordflow.monitoring.samples import SERIES_KEY, count_series
from recordflow.operators.ordered import OrderedGroups
from recordflow.sources.metrics import INVALID_ROWS, STREAM_JOB, VALID_ROWS, Metric


def counter_increase_expr() -> Column:
    """Return `value - before`, or the full `value` for a first sample or after a counter reset."""
    value = col("value")
    previous_value = col("before")
    return when(value >= previous_value, value - previous_value).otherwise(value)


def hourly_throughput(pushes: DataFrame) -> DataFrame:
    """Compute hourly throughput per deployment, attributing each increase to its push hour."""

    def sum_increases(metric: Metric) -> Column:
        return F.sum(
            when(col("metric") == metric.name, counter_increase_expr()).otherwise(0.0)
        )

    valid_count = sum_increases(VALID_ROWS)
    invalid_count = sum_increases(INVALID_ROWS)
    hour_start = period_start(period_index("pushed_at", HOUR), HOUR)
    hourly_groups = (
        _counter_series(pushes)
        .rows()
        .groupBy("instance", hour_start.alias("hour_start"))
    )
    return hourly_groups.agg(
        valid_count.alias("valid_rows"),
        invalid_count.alias("invalid_rows"),
        ((valid_count + invalid_count) / HOUR.total_seconds()).alias("rows_per_second"),
        try_divide(invalid_count, valid_count + invalid_count).alias("invalid_share"),
    )


def lifetime_totals(pushes: DataFrame) -> DataFrame:
    """Return one row per counter segment between resets, with a running total across segments."""
    is_reset = col("value") < col("before")
    samples = _counter_series(pushes).running_sum(
        restarts=is_reset.cast("int"), earlier_lives=when(is_reset, col("before"))
    )
    segment_number = (col("restarts") + 1).cast("int")
    # A counter never decreases between resets, so its maximum is also its final value.
    final_value = F.max("value")
    segments = samples.rows().groupBy(*SERIES_KEY, segment_number.alias("life_no"))
    return segments.agg(
        F.min("pushed_at").alias("started_at"),
        F.max("pushed_at").alias("ended_at"),
        count("*").alias("samples"),
        final_value.alias("final_value"),
        (F.max("earlier_lives") + final_value).alias("lifetime_total"),
    )


def rejection_alerts(
    hourly_stats: DataFrame, min_valid_per_invalid: float = 4
) -> DataFrame:
    """Group each deployment's consecutive hours with a low valid-to-invalid ratio into alerts."""
    breaching_hours = hourly_stats.filter(
        min_valid_per_invalid * col("invalid_rows") > col("valid_rows")
    )
    # Gaps and islands: with one row per hour, hour minus row number is constant within a run.
    row_number = F.row_number().over(
        Window.partitionBy("instance").orderBy("hour_start")
    )
    return (
        breaching_hours.withColumn("hour", period_index("hour_start", HOUR))
        .withColumn("run", col("hour") - row_number)
        .groupBy("instance", "run")
        .agg(
            F.min("hour_start").alias("alert_start"),
            period_start(F.max("hour") + 1, HOUR).alias("alert_end"),
            count("*").cast("int").alias("hours"),
            F.sum("valid_rows").alias("valid_rows"),
            F.sum("invalid_rows").alias("invalid_rows"),
            F.max("invalid_share").alias("peak_share"),
        )
        .drop("run")
    )


def _counter_series(pushes: DataFrame) -> OrderedGroups:
    return count_series(pushes, STREAM_JOB, VALID_ROWS, INVALID_ROWS).previous(
        before="value"
    )
