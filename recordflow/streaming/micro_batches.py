"""Start streaming queries that write to batch sinks through `foreachBatch`."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from recordflow.session import set_defaults

# Takes a micro-batch and its label, an idempotency key that is stable across replays.
Handler = Callable[[DataFrame, str], None]

# Applied unless already set in the session.
_STREAM_DEFAULTS = {
    # Streaming state grows with the number of films, so store it off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Cached micro-batches are short-lived and mostly text, so compression isn't worth the cost.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    # A stream runs in a cloned session, which would otherwise recompile all generated code.
    "spark.sql.artifact.isolation.enabled": "false",
}


def start_micro_batches(
    stream: DataFrame,
    handler: Handler,
    checkpoint: str,
    interval: str | None = None,
    output_mode: str = "append",
    skip_empty: bool = True,
) -> StreamingQuery:
    """Pass each micro-batch to `handler`. If it raises, the batch is replayed on restart.

    With an `interval` such as '30 seconds' the query keeps running; otherwise it processes the
    available data and stops. Each batch is cached so it is computed once for all outputs. Its label
    includes the checkpointed query ID, because batch IDs restart at 0 with a new checkpoint.
    A handler that already counts rows can disable `skip_empty` and skip empty batches itself.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        query_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        batch.persist()
        try:
            # count() evaluates every partition, which a stateful stream needs to commit its state.
            if not skip_empty or batch.count():
                handler(batch, f"{query_id}-{batch_id}")
        finally:
            batch.unpersist()

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode(output_mode)
        .trigger(**trigger)
        .foreachBatch(process_batch)
    )
    # AQE can't repartition streaming state, so match the partition count to the cluster size.
    spark = stream.sparkSession
    state_partitions = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }
    with _temporary_defaults(spark, _STREAM_DEFAULTS | state_partitions):
        return writer.option("checkpointLocation", checkpoint).start()


@contextmanager
def _temporary_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset keys. A stream copies the session config at startup."""
    applied_keys = set_defaults(spark, defaults)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)
