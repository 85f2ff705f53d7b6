"""Materialize a streaming aggregation as an incrementally updated table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from recordflow.sources.keyed_table import KeyedTable
from recordflow.streaming.micro_batches import start_micro_batches


class LiveTable:
    """Upserts each micro-batch's updated groups. Table and checkpoint are stored under `root`.

    Spark partially aggregates within each task before the shuffle, so a hot key with a third of
    the messages costs no more than any other.
    """

    def __init__(self, aggregated: DataFrame, keys: Sequence[str], root: str):
        self._aggregated = aggregated
        self._checkpoint = f"{root}/checkpoint"
        schema = aggregated.schema.toNullable().toDDL()
        self.table = KeyedTable(aggregated.sparkSession, f"{root}/table", schema, keys)

    def start(self, interval: str | None = None) -> StreamingQuery:
        return start_micro_batches(
            self._aggregated, self._update, self._checkpoint, interval, "update"
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def _update(self, updates: DataFrame, label: str) -> None:
        self.table.upsert(updates)
