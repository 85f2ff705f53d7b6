"""A folder-backed table with one row per key, for results updated by small upserts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from recordflow.operators.groups import max_row_per_group
from recordflow.sources.folder_table import FolderTable

_VERSION = "_version"


class KeyedTable:
    """A merge-on-read table: upserts write only changed rows; reads return the latest row per key.

    The table is compacted every `compact_after` upserts to keep reads cheap. Pass None to disable
    compaction. Key comparisons are null-safe.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        compact_after: int | None = 20,
    ):
        self.keys = keys
        self._table = FolderTable(spark, path, f"{schema}, {_VERSION} bigint")
        self._compact_after = compact_after

    def read(self) -> DataFrame:
        commits = self._table.commits()
        df = self._table.read(commits[:1])
        if commits[1:]:
            updates_df = self._table.read(commits[1:])
            join_cond = [df[key].eqNullSafe(updates_df[key]) for key in self.keys]
            df = df.join(updates_df, join_cond, "left_anti").unionByName(
                self._newest(updates_df)
            )
        return df.drop(_VERSION)

    def last_written(self) -> DataFrame:
        """Return the rows written by the latest upsert or compaction."""
        latest = self._table.latest_commit()
        return self._table.read([latest] if latest else []).drop(_VERSION)

    def has_label(self, label: str) -> bool:
        return self._table.has_label(label)

    def upsert(self, df: DataFrame, label: str = "") -> None:
        """Upsert rows in one commit, skipping the write if `label` is already committed.

        `df` must contain at most one row per key.
        """
        version = lit(self._table.version() + 1).cast("bigint")
        self._table.append(df.withColumn(_VERSION, version), label)
        if (
            self._compact_after
            and len(commits := self._table.commits()) > self._compact_after
        ):
            self._table.replace(
                self._newest(self._table.read(commits)), based_on=commits
            )

    def _newest(self, df: DataFrame) -> DataFrame:
        return max_row_per_group(df, self.keys, [_VERSION])
