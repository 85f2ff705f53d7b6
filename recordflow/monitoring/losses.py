"""Estimate write losses: rows that a stream counted as valid but are missing from its index."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, when, zeroifnull

from recordflow.monitoring.counters import counter_increase_expr
from recordflow.monitoring.samples import count_series
from recordflow.operators.ordered import ordered_groups
from recordflow.sources.metrics import (
    BATCH_JOB,
    STREAM_INDEX_SIZE,
    STREAM_JOB,
    VALID_ROWS,
)
from recordflow.sources.scratch import materialize


def estimate_write_losses(pushes: DataFrame) -> DataFrame:
    """Compare each deployment's index growth and valid row count between consecutive size readings.

    Zero readings are ignored because they may mean the index was unreadable. Each counter
    increase is attributed to the first reading at or after it.
    """
    events = _index_size_readings(pushes).unionByName(
        _counter_increases(pushes), allowMissingColumns=True
    )
    order_by = ["pushed_at", "is_reading", "push_id"]
    ordered_events = ordered_groups(materialize(events), ["instance"], order_by)
    numbered_events = ordered_events.running_sum(readings=col("is_reading")).rows()
    periods = numbered_events.groupBy(
        "instance", col("readings") - col("is_reading")
    ).agg(
        F.max(when(col("is_reading") == 1, col("push_id"))).alias("push_id"),
        F.max("period_start").alias("period_start"),
        F.max("pushed_at").alias("period_end"),
        F.max("index_growth").alias("index_growth"),
        zeroifnull(F.sum("increase")).alias("counted_rows"),
    )
    shortfall = greatest(col("counted_rows") - col("index_growth"), lit(0.0))
    report_columns = ("period_start", "period_end", "index_growth", "counted_rows")
    closed_periods = periods.filter(col("period_start").isNotNull())
    return closed_periods.select(
        "push_id", "instance", *report_columns, shortfall.alias("shortfall")
    )


def _index_size_readings(pushes: DataFrame) -> DataFrame:
    sizes = count_series(pushes.filter(col("value") != 0), BATCH_JOB, STREAM_INDEX_SIZE)
    sizes = sizes.previous(before="value", period_start="pushed_at").rows()
    new_columns = {"is_reading": lit(1), "index_growth": col("value") - col("before")}
    return sizes.withColumns(new_columns).drop("metric", "value", "before")


def _counter_increases(pushes: DataFrame) -> DataFrame:
    counts = (
        count_series(pushes, STREAM_JOB, VALID_ROWS).previous(before="value").rows()
    )
    new_columns = {"is_reading": lit(0), "increase": counter_increase_expr()}
    return counts.withColumns(new_columns).drop("metric", "value", "before")
