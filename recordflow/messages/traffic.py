"""Topic throughput and latency metrics, like those on a broker dashboard."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit, octet_length

from recordflow.functions.times import HOUR, micros_between, period_index, period_start


def hourly_traffic(messages: DataFrame) -> DataFrame:
    """Aggregate message count, bytes and delivery latency by arrival hour and log partition.

    `hour_share` is the partition's fraction of that hour's messages, which reveals key skew.
    """
    hour_start = period_start(period_index("received_at", HOUR), HOUR)
    delay_seconds = micros_between("sent_at", "received_at") / 1e6
    partition_stats = messages.groupBy(
        hour_start.alias("hour_start"), "log_partition"
    ).agg(
        count("*").alias("messages"),
        F.sum(coalesce(octet_length("value"), lit(0))).alias("bytes"),
        avg(delay_seconds).alias("mean_delay_seconds"),
        F.max(delay_seconds).alias("max_delay_seconds"),
    )
    # Each hour's window has at most one row per log partition.
    hourly_total = F.sum("messages").over(Window.partitionBy("hour_start"))
    return partition_stats.withColumn("hour_share", col("messages") / hourly_total)
