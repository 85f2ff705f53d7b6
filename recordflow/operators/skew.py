"""Hot key detection and skew-tolerant joins."""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    xxhash64,
)
from pyspark.sql.types import AtomicType, BinaryType, DataType, StringType, StructType

from recordflow.session import broadcast_bytes, rows_per_task
from recordflow.sources.scratch import materialize

# A split holds the target number of rows for one task. Splits grow once the data would need more
# than MAX_SPLITS of them, which bounds the size of the sample and everything derived from it.
MAX_SPLITS = 32768
SAMPLES_PER_SPLIT = 8

_KEY = "_key"
_HOT_KEY = "_hot_key"
_SHARES = "_shares"
_SALT = "_salt"
_BYTES_PER_FIELD = 16


def sample_for_splits(rows: DataFrame, row_weight: int = 1) -> DataFrame | None:
    """Sample about `SAMPLES_PER_SPLIT` rows per split; return None if one split fits all rows."""
    row_count = rows.count()
    split_size = max(
        rows_per_task(rows.sparkSession) / row_weight, row_count / MAX_SPLITS
    )
    if row_count <= split_size:
        return None
    return rows.sample(min(SAMPLES_PER_SPLIT / split_size, 1.0), seed=0)


def fits_broadcast(table: DataFrame) -> bool:
    """Check whether the estimated size, including strings, is below the broadcast threshold."""
    size_bytes = table.agg(F.sum(_size(struct("*"), table.schema))).first()[0] or 0
    return size_bytes < broadcast_bytes(table.sparkSession)


def _size(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        field_sizes = (_size(value[field.name], field.dataType) for field in data_type)
        return sum(field_sizes, lit(_BYTES_PER_FIELD).cast("bigint"))
    if isinstance(data_type, StringType | BinaryType):
        return coalesce(octet_length(value), lit(0)) + _BYTES_PER_FIELD
    if isinstance(data_type, AtomicType):
        return lit(_BYTES_PER_FIELD)
    raise TypeError(f"Can't measure a column of type {data_type.simpleString()}")


def lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], spread_by: Sequence[str]
) -> DataFrame:
    """Left-join potentially skewed `rows` to a lookup table with few rows per key.

    The join is null-safe. See `plan_lookup` for the join strategy.
    """
    table = materialize(table)
    return plan_lookup(rows, keys, spread_by, fits_broadcast(table))(table)


def semi_join(rows: DataFrame, keys: DataFrame, spread_by: Sequence[str]) -> DataFrame:
    """Return rows matching `keys`, which must be distinct and materialized. Joins like `lookup`."""
    join = plan_lookup(rows, keys.columns, spread_by, fits_broadcast(keys))
    return (
        join(keys.withColumn("_matched", lit(True))).filter("_matched").drop("_matched")
    )


def plan_lookup(
    rows: DataFrame, keys: Sequence[str], spread_by: Sequence[str], small_table: bool
) -> Callable[[DataFrame], DataFrame]:
    """Prepare `rows` once for left joins with any number of similarly sized lookup tables.

    A table that `fits_broadcast` is broadcast. Otherwise the rows of each hot key are salted with
    a hash of `spread_by`, which is deterministic across task retries, and only the lookup rows of
    hot keys are replicated, once per salt. Hot key detection reads `rows`, so pass a table scan
    or a materialized result.
    """
    if small_table:
        condition = struct(*keys) == col(_KEY)
        return lambda table: rows.join(
            broadcast(_with_join_key(table, keys)), condition, "left"
        ).drop(_KEY)
    hot_keys = _find_hot_keys(rows, keys)
    return partial(
        _join_salted, _with_salt(rows, keys, spread_by, hot_keys), keys, hot_keys
    )


@contextmanager
def repeated_lookup(
    rows: DataFrame, keys: Sequence[str], spread_by: Sequence[str], small_table: bool
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Like `plan_lookup`, but shuffle, sort and cache the rows once for iterative joins."""
    if small_table:
        yield plan_lookup(rows, keys, spread_by, small_table)
        return
    hot_keys = _find_hot_keys(rows, keys)
    salted = _with_salt(rows, keys, spread_by, hot_keys).repartition(
        _partition_count(rows), _KEY, _SALT
    )
    salted = salted.sortWithinPartitions(_KEY, _SALT).persist()
    try:
        # The planner only knows a cache's partitioning once the cache is materialized.
        salted.count()
        yield partial(_join_salted, salted, keys, hot_keys)
    finally:
        salted.unpersist()


def _with_join_key(table: DataFrame, keys: Sequence[str]) -> DataFrame:
    return table.withColumn(_KEY, struct(*keys)).drop(*keys)


def _with_salt(
    rows: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    hot_keys: DataFrame | None,
) -> DataFrame:
    join_cols = {_KEY: struct(*keys), _SALT: pmod(xxhash64(*spread_by), col(_SHARES))}
    return _with_split_counts(rows, keys, hot_keys).withColumns(join_cols).drop(_SHARES)


def _join_salted(
    salted: DataFrame, keys: Sequence[str], hot_keys: DataFrame | None, table: DataFrame
) -> DataFrame:
    salts = explode(sequence(lit(0), col(_SHARES) - 1))
    replicated_df = (
        _with_split_counts(table, keys, hot_keys).withColumn(_SALT, salts).drop(_SHARES)
    )
    return salted.join(
        _with_join_key(replicated_df, keys).hint("merge"), [_KEY, _SALT], "left"
    ).drop(_KEY, _SALT)


def _partition_count(rows: DataFrame) -> int:
    """Return the shuffle partition count. Passing it explicitly prevents AQE coalescing."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return keys that need multiple splits, with their split counts. At most `MAX_SPLITS` rows."""
    sample_df = sample_for_splits(rows.select(struct(*keys).alias(_HOT_KEY)))
    if sample_df is None:
        return None
    split_counts_df = sample_df.groupBy(_HOT_KEY).agg(
        ceil(count("*") / SAMPLES_PER_SPLIT).alias(_SHARES)
    )
    return materialize(split_counts_df.filter(col(_SHARES) > 1))


def _with_split_counts(
    rows: DataFrame, keys: Sequence[str], hot_keys: DataFrame | None
) -> DataFrame:
    default_splits = lit(1).cast("bigint")
    if hot_keys is None:
        return rows.withColumn(_SHARES, default_splits)
    rows = rows.join(broadcast(hot_keys), struct(*keys) == col(_HOT_KEY), "left")
    return rows.withColumn(_SHARES, coalesce(_SHARES, default_splits)).drop(_HOT_KEY)


def tiled_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Perform a many-to-many inner join where keys may be skewed on both sides.

    If a key produces more row pairs than fit in one split, they are divided into square tiles and
    distributed across tasks. Both sides are read twice and must share no column names but the keys.
    """
    spark, keys = left.sparkSession, list(keys)
    tile_size = math.isqrt(rows_per_task(spark))
    tile_cols = {"_rows": "_row", "_columns": "_column"}
    tagged_keys_df = left.select(*keys, lit(True).alias("_is_left"))
    tagged_keys_df = tagged_keys_df.union(right.select(*keys, lit(False)))
    tile_counts_df = tagged_keys_df.groupBy(keys).agg(
        ceil(count_if("_is_left") / tile_size).alias("_rows"),
        ceil(count_if(~col("_is_left")) / tile_size).alias("_columns"),
    )
    hot_keys = materialize(tile_counts_df.filter(col("_rows") * col("_columns") > 1))
    if hot_keys.isEmpty():
        return left.join(right, keys)

    def assign_tiles(rows: DataFrame, hash_axis: str, replica_axis: str) -> DataFrame:
        with_counts_df = rows.join(hot_keys, keys, "left").fillna(1, list(tile_cols))
        tiled_df = with_counts_df.select(
            *rows.columns,
            pmod(xxhash64(*rows.columns), col(hash_axis)).alias(tile_cols[hash_axis]),
            explode(sequence(lit(0), col(replica_axis) - 1)).alias(
                tile_cols[replica_axis]
            ),
        )
        return tiled_df.repartition(_partition_count(rows), *keys, *tile_cols.values())

    tiled_dfs = assign_tiles(left, "_rows", "_columns"), assign_tiles(
        right, "_columns", "_rows"
    )
    return DataFrame.join(*tiled_dfs, [*keys, *tile_cols.values()]).drop(
        *tile_cols.values()
    )
