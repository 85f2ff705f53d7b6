"""Skew-tolerant lags, running sums and row numbers over ordered groups.

A window sends each group to one task, which fails when one film, chart or deployment holds a
third of all rows. Here, large groups are range-partitioned into slices at sampled boundaries.
The window runs per slice, and the state a slice needs from preceding slices (their last rows,
their totals) is supplied separately. Sampling only affects the partitioning: the result is always
the same as that of a regular window.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_set,
    desc,
    get,
    lag,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    when,
)

from recordflow.operators.groups import top_per_group
from recordflow.operators.skew import SAMPLES_PER_SPLIT, sample_for_splits
from recordflow.sources.scratch import materialize

_GROUP = "_group"
_CUTS = "_cuts"
_IS_CUT = "_is_cut"
_SLICE = "_slice"
_BORROWED = "_borrowed"
# monotonically_increasing_id() stores the row index within its partition in this many low bits.
_ROW_BITS = 33


@dataclass(frozen=True)
class OrderedGroups:
    """Totally ordered row groups. Create with `ordered_groups`; get the result with `rows()`."""

    _rows: DataFrame
    _keys: Sequence[str]
    _order: Sequence[str]

    def rows(self) -> DataFrame:
        return self._rows.drop(_IS_CUT, _SLICE)

    def previous(self, **values: Column | str) -> "OrderedGroups":
        """Add each value lagged by one row; null for the first row of a group."""
        return self._look_back(
            1, {name: self._lag(value, 1) for name, value in values.items()}
        )

    def recent(
        self, output_col: str, value: Column | str, count: int
    ) -> "OrderedGroups":
        """Add an array of the previous `count` values, most recent first, padded with nulls."""
        lags = [self._lag(value, offset + 1) for offset in range(count)]
        return self._look_back(count, {output_col: array(*lags)})

    def running_sum(self, **values: Column) -> "OrderedGroups":
        """Add the cumulative sum of each value, including the current row. Nulls count as 0."""
        values = {name: coalesce(value, lit(0)) for name, value in values.items()}
        running_window = self._window().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        # Materialize sliced input: it is read twice and may include lag computations.
        source_df = materialize(self._rows) if self._is_sliced() else self._rows
        df = source_df.withColumns(
            {n: F.sum(v).over(running_window) for n, v in values.items()}
        )
        if not self._is_sliced():
            return replace(self, _rows=df)

        slice_id = struct(*self._keys, _SLICE)
        prior_window = Window.partitionBy(*self._keys).orderBy(_SLICE)
        prior_window = prior_window.rowsBetween(Window.unboundedPreceding, -1)
        prior_totals = struct(
            *(F.sum(name).over(prior_window).alias(name) for name in values)
        )
        # Small enough to broadcast: one row per slice, at most twice `skew.MAX_SPLITS`.
        offsets_df = (
            source_df.filter(_IS_CUT)
            .groupBy(*self._keys, _SLICE)
            .agg(*(F.sum(value).alias(name) for name, value in values.items()))
            .select(slice_id.alias(_GROUP), prior_totals.alias("_carried"))
        )
        df = df.join(broadcast(offsets_df), slice_id == col(_GROUP), "left")
        totals = {n: col(n) + coalesce(col("_carried")[n], lit(0)) for n in values}
        return replace(self, _rows=df.withColumns(totals).drop(_GROUP, "_carried"))

    def _is_sliced(self) -> bool:
        return _SLICE in self._rows.columns

    def _window(self) -> WindowSpec:
        keys = [*self._keys, _SLICE] if self._is_sliced() else self._keys
        return Window.partitionBy(*keys).orderBy(*self._order)

    def _lag(self, value: Column | str, offset: int) -> Column:
        return lag(value, offset).over(self._window())

    def _look_back(self, max_lag: int, columns: dict[str, Column]) -> "OrderedGroups":
        """Compute lag columns, temporarily copying each slice's last rows into the next slice."""
        if max_lag > SAMPLES_PER_SPLIT:
            raise ValueError(
                f"A slice is only sure to hold {SAMPLES_PER_SPLIT} rows to look at"
            )
        if not self._is_sliced():
            return replace(self, _rows=self._rows.withColumns(columns))

        desc_order = [desc(name) for name in self._order]
        overlap_df = top_per_group(
            self._rows.filter(_IS_CUT),
            [*self._keys, _SLICE],
            desc_order,
            max_lag,
            _BORROWED,
        ).withColumn(_SLICE, col(_SLICE) + 1)
        df = self._rows.unionByName(overlap_df, allowMissingColumns=True).withColumns(
            columns
        )
        return replace(self, _rows=df.filter(col(_BORROWED).isNull()).drop(_BORROWED))


def ordered_groups(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], row_weight: int = 1
) -> OrderedGroups:
    """Group by `keys` and sort ascending by `order_by`, which must be unique within each group.

    The input is read several times, so pass a table scan or a materialized result. `row_weight`
    is the size of a row relative to a narrow row; set it for rows that contain arrays.
    """
    bounds_df = _cut_points(df, keys, order_by, row_weight)
    max_bounds = _max_cut_count(bounds_df)
    if not max_bounds:
        return OrderedGroups(df, keys, order_by)

    # Small enough to broadcast: at most `skew.MAX_SPLITS` boundaries in total.
    df = df.join(broadcast(bounds_df), struct(*keys) == col(_GROUP), "left")
    df = df.withColumn(_IS_CUT, col(_CUTS).isNotNull())
    df = _with_slices(df, order_by, col(_CUTS), max_bounds)
    return OrderedGroups(df.drop(_GROUP, _CUTS), keys, order_by)


def _with_slices(
    df: DataFrame, order_by: Sequence[str], bounds: Column, max_bounds: int
) -> DataFrame:
    """Assign each row a slice by binary search over the boundaries, one projection per bit."""
    df = df.withColumn(_SLICE, lit(0))
    for bit in reversed(range(max_bounds.bit_length())):
        candidate = col(_SLICE) + (1 << bit)
        exceeds_bound = get(bounds, candidate - 1) < struct(*order_by)
        df = df.withColumn(
            _SLICE, when(exceeds_bound, candidate).otherwise(col(_SLICE))
        )
    return df


def _max_cut_count(bounds_df: DataFrame | None) -> int:
    return 0 if bounds_df is None else bounds_df.agg(F.max(size(_CUTS))).first()[0] or 0


def _cut_points(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], row_weight: int
) -> DataFrame | None:
    """Return the upper bounds of each large group's slices, in ascending order."""
    sort_keys_df = df.select(
        struct(*keys).alias(_GROUP), struct(*order_by).alias("place")
    )
    sample_df = sample_for_splits(sort_keys_df, row_weight)
    if sample_df is None:
        return None
    sampled_keys = sort_array(collect_set("place"))
    bounds = F.filter(
        sampled_keys, lambda _, index: (index + 1) % SAMPLES_PER_SPLIT == 0
    )
    return materialize(
        sample_df.groupBy(_GROUP).agg(bounds.alias(_CUTS)).filter(size(_CUTS) > 0)
    )


def sort_and_number(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a global row number starting at 1, ascending by `order_by`, which must be unique.

    The output is sorted across and within partitions. Because the boundaries are precomputed,
    slices can be counted without sorting, and the sorted rows are numbered without being stored.
    The input is read several times, so pass a table scan or a materialized result.
    """
    bounds_df = _cut_points(df, [], order_by, row_weight=1)
    if num_bounds := _max_cut_count(bounds_df):
        sliced_df = _with_slices(
            df, order_by, bounds_df.select(_CUTS).scalar(), num_bounds
        )
        # One row per slice, so at most about `skew.MAX_SPLITS` rows.
        row_offset = F.sum("count").over(Window.orderBy(_SLICE)) - col("count")
        offsets_df = (
            sliced_df.groupBy(_SLICE)
            .count()
            .select(_SLICE, row_offset.alias("_before"))
        )
        sliced_df = sliced_df.join(broadcast(offsets_df), _SLICE, "left")
        partitioned_df = sliced_df.repartitionById(num_bounds + 1, _SLICE)
    else:
        # The entire input fits in a single task.
        partitioned_df = df.withColumn("_before", lit(0)).coalesce(1)
    row_num = (
        col("_before")
        + monotonically_increasing_id().bitwiseAND((1 << _ROW_BITS) - 1)
        + 1
    )
    return partitioned_df.sortWithinPartitions(*order_by).select(
        *df.columns, row_num.alias(output_col)
    )
