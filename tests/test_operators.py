"""Check the skew-handling and graph operators against simple reference implementations."""

from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, lag, lit, spark_partition_id

from recordflow.operators.components import connected_components
from recordflow.operators.linear_system import solve_symmetric
from recordflow.operators.multisets import multiset_difference
from recordflow.operators.ordered import ordered_groups, sort_and_number
from recordflow.operators.skew import fits_broadcast, lookup
from recordflow.session import BROADCAST_BYTES
from recordflow.sources.literals import literal_rows
from tests.comparing import assert_same_rows

NUM_ROWS = 3000


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where about half the rows have the key 'hot' and a sixth a null key."""
    rng = Random(0)
    rows = [
        (
            rng.choice(["hot", "hot", "hot", None, f"k{n % 9}", f"k{n}"]),
            n,
            rng.choice([None, n]),
        )
        for n in rng.sample(range(NUM_ROWS), NUM_ROWS)
    ]
    return literal_rows(spark, "key string, place int, value int", rows)


@pytest.fixture
def many_tasks(set_conf, as_on_a_cluster):
    set_conf("spark.sql.shuffle.partitions", 16)
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", False)


@pytest.mark.usefixtures("many_tasks")
def test_ordered_groups_match_window_functions_without_skew(skewed):
    actual_df = (
        ordered_groups(skewed, ["key"], ["place"])
        .previous(before="value")
        .recent("last_three", "place", 3)
        .running_sum(total=col("value"))
        .rows()
    )
    window = Window.partitionBy("key").orderBy("place")
    expected_df = skewed.select(
        "*",
        lag("value").over(window),
        array(*(lag("place", offset).over(window) for offset in (1, 2, 3))),
        F.sum(coalesce("value", lit(0))).over(window),
    )
    _assert_same_rows_without_skew(actual_df, expected_df)


@pytest.mark.usefixtures("many_tasks")
def test_salted_lookup_matches_left_join_without_skew(spark, skewed):
    names = [("hot", "a"), ("hot", "b"), (None, "c"), ("k3", "d"), ("unused", "e")]
    dim_df = literal_rows(spark, "key string, name string", names)
    expected_df = skewed.join(dim_df, skewed.key.eqNullSafe(dim_df.key), "left").drop(
        dim_df.key
    )
    _assert_same_rows_without_skew(
        lookup(skewed, dim_df, ["key"], spread_by=["place"]), expected_df
    )


def test_broadcast_threshold_measures_strings_in_bytes(spark, set_conf):
    set_conf(BROADCAST_BYTES, 1000)
    assert fits_broadcast(literal_rows(spark, "plot string", [("x" * 300,), (None,)]))
    assert not fits_broadcast(
        literal_rows(spark, "plot string", [("\U0001f30a" * 300,)])
    )


@pytest.mark.usefixtures("many_tasks")
def test_sort_and_number_matches_global_row_number(skewed):
    order_cols = ["key", "place"]
    expected_df = skewed.withColumn(
        "number", F.row_number().over(Window.orderBy(*order_cols))
    )
    _assert_same_rows_without_skew(
        sort_and_number(skewed, order_cols, "number"), expected_df
    )


@pytest.mark.parametrize("count", [0, 1, 50])
def test_sort_and_number_handles_small_inputs(spark, count):
    df = spark.range(count, numPartitions=3).select((-col("id")).alias("place"))
    numbered_rows = sort_and_number(df, ["place"], "number").collect()
    assert numbered_rows == [
        (row_number - count, row_number) for row_number in range(1, count + 1)
    ]


def test_multiset_difference_matches_except_all_in_both_directions(spark):
    schema = "name string, value double"
    new_df = literal_rows(
        spark, schema, [("hot", None)] * 25_000 + [("a", 1.0), (None, 2.0)] * 2
    )
    old_df = literal_rows(
        spark, schema, [("hot", None), ("b", 1.0)] + [(None, 2.0)] * 3
    )
    added_df = new_df.exceptAll(old_df).select(lit("added"), "*")
    removed_df = old_df.exceptAll(new_df).select(lit("removed"), "*")
    assert_same_rows(multiset_difference(new_df, old_df), added_df.union(removed_df))


def test_connected_components_of_long_chain_star_and_pair(spark):
    chain = [(n, n + 1) for n in range(300)]
    star = [(1000, n) for n in range(1001, 1300)]
    edges = literal_rows(
        spark, "a int, b int", [*chain, *star, (2000, 2001), (2001, 2000), (7, 7)]
    )
    by_component = connected_components(edges).groupBy("component")
    assert_same_rows(
        by_component.agg(F.min("node"), F.max("node"), F.count("*")).drop("component"),
        [(0, 300, 301), (1000, 1299, 300), (2000, 2001, 2)],
    )


def test_solver_converges_or_raises_at_max_steps(spark):
    matrix = np.array([[4.0, -1, 0], [-1, 3, -1], [0, -1, 5]])
    rhs = [1.0, 2.0, -3.0]
    rows = [(n, matrix[n, n], rhs[n]) for n in range(3)]
    equations = literal_rows(spark, "node int, diagonal double, target double", rows)
    entries = [(0, 1, -1.0), (1, 0, -1.0), (1, 2, -1.0), (2, 1, -1.0)]
    off_diagonal = literal_rows(spark, "node int, other int, weight double", entries)
    result = (
        solve_symmetric(equations, off_diagonal, max_residual=1e-9)
        .orderBy("node")
        .collect()
    )
    assert [row.solution for row in result] == pytest.approx(
        np.linalg.solve(matrix, rhs)
    )
    with pytest.raises(RuntimeError, match="after 1 steps"):
        solve_symmetric(equations, off_diagonal, max_residual=1e-9, max_steps=1)


def _assert_same_rows_without_skew(actual_df, expected_df) -> None:
    rows = actual_df.withColumn("task", spark_partition_id()).collect()
    assert_same_rows([row[:-1] for row in rows], expected_df)
    assert max(Counter(row.task for row in rows).values()) < len(rows) / 5
