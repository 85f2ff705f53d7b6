"""Live views of topic traffic: validity over time and per-producer sessions.

There is no watermark, so late messages are always counted.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lag

from recordflow.functions.times import HALF_HOUR, to_micros, micros_between
from recordflow.operators.validation import validate_messages
from recordflow.streaming.live_table import LiveTable


class ValidityTrend(LiveTable):
    """Valid, invalid and late message counts per `sent_at` window, with running totals."""

    def __init__(self, messages: DataFrame, root: str, period: timedelta = HALF_HOUR):
        grouped = _validate_with_period(messages, period).groupBy("period")
        counts = grouped.agg(
            col("period.start").alias("window_start"),
            count_if("is_valid").alias("valid"),
            count_if(~col("is_valid")).alias("invalid"),
            count_if(col("received_at") >= col("period.end")).alias("late"),
        )
        super().__init__(counts.drop("period"), ["window_start"], root)

    def read(self) -> DataFrame:
        """Compute running totals at read time, so a late message updates only one stored row."""
        running_window = Window.orderBy("window_start")
        totals = {
            f"{c}_total": F.sum(c).over(running_window) for c in ("valid", "invalid")
        }
        return self.table.read().withColumns(totals)


class PublishSessions(LiveTable):
    """Per-producer message sessions, split wherever inactivity exceeds `gap`.

    `session_window` would shuffle all of a producer's messages to one task. Instead, the stream
    keeps one row per producer and tumbling window of length `gap`. A session cannot split within
    such a window, so sessions are sequences of these rows, and a late message can merge two by
    bridging the gap. A producer's row count is bounded by the time range, not by message volume.
    """

    def __init__(
        self, messages: DataFrame, root: str, gap: timedelta = timedelta(minutes=10)
    ):
        self._gap = gap
        grouped = _validate_with_period(messages, gap).groupBy("producer", "period")
        activity = grouped.agg(
            col("period.start").alias("period_start"),
            F.min("sent_at").alias("first_sent_at"),
            F.max("sent_at").alias("last_sent_at"),
            count("*").alias("messages"),
            count_if(~col("is_valid")).alias("invalid"),
            F.max("received_at").alias("last_received_at"),
        )
        super().__init__(activity.drop("period"), ["producer", "period_start"], root)

    def read(self) -> DataFrame:
        window = Window.partitionBy("producer").orderBy("period_start")
        idle_micros = micros_between(lag("last_sent_at").over(window), "first_sent_at")
        periods = self.table.read().withColumn(
            "starts", idle_micros > to_micros(self._gap)
        )
        sessions = periods.withColumn("session", count_if("starts").over(window))
        return (
            sessions.groupBy("producer", "session")
            .agg(
                F.min("first_sent_at").alias("first_sent_at"),
                F.max("last_sent_at").alias("last_sent_at"),
                F.sum("messages").alias("messages"),
                F.sum("invalid").alias("invalid"),
                F.max("last_received_at").alias("last_received_at"),
            )
            .drop("session")
        )


def _validate_with_period(messages: DataFrame, duration: timedelta) -> DataFrame:
    period = F.window("sent_at", f"{to_micros(duration)} microseconds")
    return validate_messages(messages).withColumn("period", period)
