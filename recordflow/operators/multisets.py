"""Multiset operations on DataFrames: duplicate-aware differences and numbering of duplicates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, least, lit, sequence, when

_COPIES_PER_BLOCK = 10_000


def multiset_difference(new: DataFrame, old: DataFrame) -> DataFrame:
    """Return `new.exceptAll(old)` with side 'added' and `old.exceptAll(new)` with side 'removed'.

    Both directions are computed in one aggregation. Unlike `exceptAll`, a heavily duplicated
    row is expanded in blocks that are distributed across tasks.
    """
    columns = new.columns
    signed_rows = new.withColumn("_sign", lit(1)).unionByName(
        old.withColumn("_sign", lit(-1))
    )
    count_delta = col("_surplus")
    changed_rows = (
        signed_rows.groupBy(*columns)
        .agg(F.sum("_sign").alias("_surplus"))
        .filter(count_delta != 0)
    )
    side = when(count_delta > 0, "added").otherwise("removed")
    return _repeat_rows(changed_rows, F.abs(count_delta), "_copy").select(
        side.alias("side"), *columns
    )


def number_copies(df: DataFrame, index_column: str) -> DataFrame:
    """Number each row's duplicates from 0, independently of row order and partitioning."""
    row_counts = df.groupBy(*df.columns).agg(count("*").alias("_copies"))
    return _repeat_rows(row_counts, col("_copies"), index_column).drop("_copies")


def _repeat_rows(df: DataFrame, num_copies: Column, index_column: str) -> DataFrame:
    block_starts = sequence(lit(0), num_copies - 1, lit(_COPIES_PER_BLOCK))
    num_partitions = df.sparkSession.sparkContext.defaultParallelism
    blocks = df.withColumn("_start", explode(block_starts))
    blocks = blocks.repartition(num_partitions, *blocks.columns)
    copy_indices = sequence(
        "_start", least(num_copies, col("_start") + _COPIES_PER_BLOCK) - 1
    )
    return blocks.withColumn(index_column, explode(copy_indices)).drop("_start")
