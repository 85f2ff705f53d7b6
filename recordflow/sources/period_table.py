"""Streaming output partitioned by time, so reading a few periods avoids a full table scan."""

from collections.abc import Collection
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor
from pyspark.sql.types import StructType

from recordflow.sources.folders import Folder
from recordflow.sources.literals import literal_rows

_PERIODS_PER_FOLDER = 48


class PeriodTable:
    """A Parquet table partitioned by `span`, a fixed-size range of the integer `period` column."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._spark = spark
        self._schema = StructType.fromDDL(schema)
        self._spans = Folder(spark, f"{path}/spans")
        self._unfinished = Folder(spark, f"{path}/unfinished")

    def append(self, df: DataFrame, label: str) -> None:
        """Append a micro-batch. A replay skips partitions that already contain the batch."""
        span = floor(col("period") / _PERIODS_PER_FOLDER).alias("span")
        rebalanced_df = df.select(*self._schema.names, span).hint("rebalance", "span")
        staging_folder = self._unfinished.new_child()
        try:
            sorted_df = rebalanced_df.sortWithinPartitions("span", "period")
            sorted_df.write.partitionBy("span").parquet(staging_folder.path)
            for partition in staging_folder.names("span=*"):
                target = self._spans / partition / f"batch-{quote(label, safe='')}"
                if not target.exists():
                    (staging_folder / partition).move_to(target)
        finally:
            staging_folder.discard()

    def exists(self) -> bool:
        return self._spans.exists()

    def read(self, periods: Collection[int] | None = None) -> DataFrame:
        """Read all rows, or only those in the given periods."""
        if periods is None:
            return self._load([self._spans])
        spans = {period // _PERIODS_PER_FOLDER for period in periods}
        df = self._load([self._spans / f"span={span}" for span in spans])
        return df.filter(col("period").isin(list(periods)))

    def _load(self, folders: list[Folder]) -> DataFrame:
        paths = [folder.path for folder in folders if folder.exists()]
        if not paths:
            return literal_rows(self._spark, self._schema)
        return self._spark.read.schema(self._schema).parquet(
            *paths, recursiveFileLookup=True
        )
