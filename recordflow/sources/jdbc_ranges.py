"""Range-partition a JDBC table into partitions with roughly equal row counts.

Equal-width ranges between min and max are prone to skew: one outlier year can put nearly every row
in a single partition. Instead, the database computes a histogram and oversized bins are split
recursively. An oversized bin with a single value is split on the next column.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

# Runs a query in the database and returns its small result set.
QueryRunner = Callable[[str], list[tuple]]
# A prefix of a row's partition column values, in column order. Nulls sort first.
Key = tuple[int | None, ...]

_HISTOGRAM_BINS = 1024
_BINS_PER_RANGE = 2


def balanced_predicates(
    run_query: QueryRunner, table: str, columns: Sequence[str], max_ranges: int
) -> list[str]:
    """Return up to `max_ranges` partition predicates on the given quoted integer columns.

    Every row matches exactly one predicate, including rows inserted later. Only rows with equal
    values in all `columns` cannot be split across ranges.
    """
    ((total_rows,),) = run_query(f"SELECT COUNT(*) AS total FROM {table}")
    range_size = total_rows / max_ranges
    cumulative_rows = 0
    bounds = []
    prev_range_id = 0
    for start, bin_size in _histogram_bins(
        run_query, table, columns, "1 = 1", range_size / _BINS_PER_RANGE
    ):
        range_id = (cumulative_rows + bin_size / 2) // range_size
        if cumulative_rows and range_id > prev_range_id:
            bounds.append(_lower_bound_predicate(columns, start))
        cumulative_rows = cumulative_rows + bin_size
        prev_range_id = range_id
    return [
        f"({start}) AND NOT ({end})"
        for start, end in pairwise(["1 = 1", *bounds, "1 = 0"])
    ]


def _histogram_bins(
    run_query: QueryRunner,
    table: str,
    columns: Sequence[str],
    where: str,
    max_rows: float,
) -> Iterator[tuple[Key, int]]:
    """Yield the start key and row count of each histogram bin, in key order."""
    column, *remaining_columns = columns
    from_sql = f"FROM {table} WHERE {where}"
    min_max = f"MIN({column}) AS low, MAX({column}) AS high"
    ((min_value, max_value),) = run_query(f"SELECT {min_max} {from_sql}")
    bin_width = (
        1 if min_value is None else (max_value - min_value) // _HISTOGRAM_BINS + 1
    )
    bin_query = f"SELECT {column}, FLOOR({column} / {bin_width}E0) AS bar {from_sql}"
    bins = run_query(
        f"SELECT {min_max}, COUNT(*) AS total FROM ({bin_query}) barred GROUP BY bar"
    )

    for low, high, bin_size in sorted(
        bins, key=lambda row: (row[0] is not None, row[0])
    ):
        in_bin = (
            f"{column} IS NULL" if low is None else f"{column} BETWEEN {low} AND {high}"
        )
        if bin_size > max_rows and low != high:
            yield from _histogram_bins(
                run_query, table, columns, f"{where} AND {in_bin}", max_rows
            )
        elif bin_size > max_rows and remaining_columns:
            sub_bins = _histogram_bins(
                run_query, table, remaining_columns, f"{where} AND {in_bin}", max_rows
            )
            yield from (
                ((low, *start), sub_bin_size) for start, sub_bin_size in sub_bins
            )
        else:
            yield (low,), bin_size


def _lower_bound_predicate(columns: Sequence[str], start: Key) -> str:
    """Build a predicate for rows with key >= `start`. It never evaluates to null."""
    if not start:
        return "1 = 1"
    column = columns[0]
    value = start[0]
    rest = _lower_bound_predicate(columns[1:], start[1:])
    if value is None:
        return f"{column} IS NOT NULL OR ({rest})"
    return f"{column} IS NOT NULL AND ({column} > {value} OR {column} = {value} AND ({rest}))"
