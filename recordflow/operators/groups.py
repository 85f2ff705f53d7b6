"""Deduplication and top-N selection. Map-side reduction keeps very large groups manageable."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from recordflow.functions.records import has_film_key
from recordflow.schemas import FILM_KEY

# Deduplication keeps each film's highest-ranking row by these columns, compared in this order.
DEDUP_ORDER = ("vote_count", "rating", "image", "plot")


def max_row_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return each group's maximum row by `order_by`. Null sorts lowest and NaN highest."""
    other_columns = [name for name in df.columns if name not in (*keys, *order_by)]
    max_rows = df.groupBy(*keys).agg(
        F.max(struct(*order_by, *other_columns)).alias("_greatest")
    )
    return max_rows.select(*keys, "_greatest.*").select(*df.columns)


def deduplicate_films(records: DataFrame, *group_by: str) -> DataFrame:
    """Keep the row with the most votes per film and `group_by` group; see `DEDUP_ORDER`."""
    order_by = [name for name in DEDUP_ORDER if name in records.columns]
    return max_row_per_group(
        records.filter(has_film_key()), [*group_by, *FILM_KEY], order_by
    )


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_column: str = "rank",
) -> DataFrame:
    """Return the top `limit` rows of each group, ranked from 1.

    Spark also applies a row number limit before the shuffle, so a group's task receives
    at most `limit` rows from each upstream task rather than the whole group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_column, row_number).filter(col(rank_column) <= limit)


def top_rows(
    df: DataFrame,
    order_by: Sequence[Column | str],
    limit: int,
    rank_column: str = "rank",
) -> DataFrame:
    """Return the top `limit` rows, ranked from 1. The limit is applied before the global window."""
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(limit).select(row_number.alias(rank_column), "*")
