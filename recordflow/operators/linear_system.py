"""Solve a sparse linear system stored as a table with one row per unknown."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from recordflow.operators.skew import fits_broadcast, plan_lookup, repeated_lookup
from recordflow.sources.scratch import materialize


def solve_symmetric(
    equations: DataFrame,
    couplings: DataFrame,
    max_residual: float,
    max_steps: int = 1000,
) -> DataFrame:
    """Solve a symmetric positive definite system, adding a `solution` column to `equations`.

    `equations` has one row per `node`, with its `diagonal` coefficient and its `target`, the
    right-hand side. `couplings` has the off-diagonal coefficients as `node`, `other` and `weight`,
    in both directions.

    Uses conjugate gradients with a Jacobi (diagonal) preconditioner. Each iteration takes one join
    and one aggregation, and collects only five scalars to the driver. High-degree nodes are salted.
    Nodes are mapped to numeric IDs first to avoid shuffling their names in every iteration.
    """
    equations = materialize(
        equations.withColumn("number", monotonically_increasing_id())
    )
    node_ids = equations.select("node", "number")
    can_broadcast = fits_broadcast(node_ids)
    couplings = couplings.select("node", "other", "weight")
    partly_indexed = _index_and_reverse_couplings(couplings, node_ids, can_broadcast)
    couplings = _index_and_reverse_couplings(
        partly_indexed if can_broadcast else materialize(partly_indexed),
        node_ids,
        can_broadcast,
    )

    indexed_equations = equations.select(
        col("number").alias("node"), "diagonal", "target"
    )
    with repeated_lookup(
        materialize(couplings), ["node"], ["other"], can_broadcast
    ) as join_directions:
        solution = _iterate(indexed_equations, join_directions, max_residual, max_steps)
    return equations.join(solution.toDF("number", "solution"), "number").drop("number")


def _index_and_reverse_couplings(
    couplings: DataFrame, node_ids: DataFrame, can_broadcast: bool
) -> DataFrame:
    """Map one endpoint to its ID and reverse each coupling, so a second call maps the other."""
    indexed = plan_lookup(couplings, ["node"], ["other"], can_broadcast)(node_ids)
    return indexed.select("other", "number", "weight").toDF("node", "other", "weight")


def _iterate(
    equations: DataFrame,
    join_directions: Callable[[DataFrame], DataFrame],
    max_residual: float,
    max_steps: int,
) -> DataFrame:
    diagonal = col("diagonal")
    residual = col("residual")
    direction = col("direction")
    product = col("product")

    def with_matrix_product(state: DataFrame) -> DataFrame:
        """Multiply the matrix by the search direction, carrying node state through the sum."""
        off_diagonal_terms = join_directions(state.select("node", "direction")).select(
            col("other").alias("node"), (col("weight") * direction).alias("product")
        )
        diagonal_terms = state.withColumn("product", diagonal * direction)
        sums = (
            F.sum(name).alias(name) for name in diagonal_terms.columns if name != "node"
        )
        return (
            diagonal_terms.unionByName(off_diagonal_terms, allowMissingColumns=True)
            .groupBy("node")
            .agg(*sums)
        )

    state = equations.select(
        "node",
        "diagonal",
        lit(0.0).alias("solution"),
        col("target").alias("residual"),
        (col("target") / diagonal).alias("direction"),
    )
    for _ in range(max_steps):
        state = materialize(with_matrix_product(state))
        residual_norm, rho, curvature, cross_term, quadratic_term = state.agg(
            F.max(F.abs(residual)),
            F.sum(residual * residual / diagonal),
            F.sum(direction * product),
            F.sum(residual * product / diagonal),
            F.sum(product * product / diagonal),
        ).first()
        if residual_norm is None or residual_norm <= max_residual:
            return state.select("node", "solution")

        step_size = rho / curvature
        next_rho = (
            rho - 2 * step_size * cross_term + step_size * step_size * quadratic_term
        )
        next_residual = residual - step_size * product
        state = state.select(
            "node",
            "diagonal",
            (col("solution") + step_size * direction).alias("solution"),
            next_residual.alias("residual"),
            (next_residual / diagonal + next_rho / rho * direction).alias("direction"),
        )
    raise RuntimeError(
        f"The residual is still above {max_residual} after {max_steps} steps"
    )
