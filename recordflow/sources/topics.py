"""Message topics backed by Kafka, or by a folder of files when no broker is available.

Both accept rows with a binary `value` and optional `key` and `sent_at` columns. Both return the
columns of `schemas.MESSAGE` plus `key`, so every message job and report runs on either backend.
"""

from collections.abc import Mapping
from typing import Protocol
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    current_timestamp,
    get,
    lit,
    shiftright,
    struct,
    timestamp_micros,
    unix_micros,
    xxhash64,
)

from recordflow.sources.folders import Folder
from recordflow.sources.tables import stream_files

DEFAULT_TOPIC = "movies_stream"

# Maximum messages per core in each micro-batch when processing a backlog.
_BATCH_PER_CORE = 1_000_000
# Kafka header holding the send time as a decimal string of epoch microseconds.
_SENT_AT_HEADER = "sent_at"


class Topic(Protocol):
    def publish(self, messages: DataFrame, label: str = "") -> None:
        """Publish the messages. All are durably stored when this returns."""

    def read(self) -> DataFrame:
        """Return all messages currently in the topic."""

    def stream(self) -> DataFrame:
        """Return the topic as a stream, starting from the earliest message."""


class FolderTopic:
    """File-backed topic. Each `publish` adds a folder of Parquet files, each its own log partition.

    Already published labels are skipped, so replaying a micro-batch creates no duplicates.
    """

    _STORED = "key binary, value binary, sent_at timestamp, timestamp timestamp"

    def __init__(self, spark: SparkSession, root: str, name: str = DEFAULT_TOPIC):
        self._spark = spark
        self._unfinished = Folder(spark, f"{root}/{name}/unfinished")
        self._segments = Folder(spark, f"{root}/{name}/segments")

    def publish(self, messages: DataFrame, label: str = "") -> None:
        staging = self._unfinished.new_child()
        segment = self._segments / f"segment-{quote(label or staging.name, safe='')}"
        if segment.exists():
            return
        try:
            messages.withColumn("timestamp", current_timestamp()).write.parquet(
                staging.path
            )
            staging.move_to(segment)
        finally:
            staging.discard()

    def read(self) -> DataFrame:
        self._segments.create()
        reader = self._spark.read.schema(self._STORED).option(
            "recursiveFileLookup", "true"
        )
        return self._from_files(reader.parquet(self._segments.path))

    def stream(self) -> DataFrame:
        self._segments.create()
        return self._from_files(
            stream_files(self._spark, self._segments.path, self._STORED)
        )

    @staticmethod
    def _from_files(df: DataFrame) -> DataFrame:
        partition = xxhash64("_metadata.file_name").alias("partition")
        offset = col("_metadata.row_index").alias("offset")
        return _log_to_messages(df.select("*", partition, offset))


class KafkaTopic:
    """Kafka topic accessed through `spark-sql-kafka`, with at-least-once publishing."""

    def __init__(
        self,
        spark: SparkSession,
        servers: str,
        name: str = DEFAULT_TOPIC,
        options: Mapping[str, str] | None = None,
    ):
        self._spark = spark
        self._name = name
        self._options = {"kafka.bootstrap.servers": servers, **(options or {})}
        # With more tasks than Kafka partitions, Spark splits a large partition's offset range.
        self._cores = spark.sparkContext.defaultParallelism
        defaults = {
            "subscribe": name,
            "startingOffsets": "earliest",
            "minPartitions": self._cores,
        }
        self._subscription = defaults | {"includeHeaders": "true"} | self._options

    def publish(self, messages: DataFrame, label: str = "") -> None:
        if "sent_at" in messages.columns:
            sent_at = unix_micros("sent_at").cast("string").cast("binary")
            header = struct(lit(_SENT_AT_HEADER).alias("key"), sent_at.alias("value"))
            messages = messages.withColumn("headers", array(header)).drop("sent_at")
        options = {"topic": self._name, "kafka.acks": "all", **self._options}
        messages.write.format("kafka").options(**options).mode("append").save()

    def read(self) -> DataFrame:
        return self._from_log(
            self._spark.read.load(format="kafka", **self._subscription)
        )

    def stream(self) -> DataFrame:
        batch_size = self._cores * _BATCH_PER_CORE
        reader = self._spark.readStream.option("maxOffsetsPerTrigger", batch_size)
        return self._from_log(reader.load(format="kafka", **self._subscription))

    @staticmethod
    def _from_log(log: DataFrame) -> DataFrame:
        header = get(
            F.filter("headers", lambda header: header["key"] == _SENT_AT_HEADER), 0
        )
        sent_at = timestamp_micros(header["value"].cast("string").try_cast("bigint"))
        return _log_to_messages(log.withColumn("sent_at", sent_at))


def _log_to_messages(log: DataFrame) -> DataFrame:
    """Map log records to the message schema.

    `message_id` is the offset plus a base hashed from the partition. `producer` is null because
    the log does not record it.
    """
    return log.select(
        (shiftright(xxhash64("partition"), 1) + col("offset")).alias("message_id"),
        col("partition").cast("bigint").alias("log_partition"),
        col("offset").alias("log_offset"),
        lit(None).cast("string").alias("producer"),
        coalesce("sent_at", "timestamp").alias("sent_at"),
        col("timestamp").alias("received_at"),
        "value",
        "key",
    )
