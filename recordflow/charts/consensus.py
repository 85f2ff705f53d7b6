"""Aggregate charts that list different films into one score per film using Colley's method.

Each pair of adjacent chart entries is a matchup won by the higher-ranked film. The scores solve

    (2 + matchups) * score - sum of the opponents' scores = 1 + (wins - losses) / 2

which is a sparse, symmetric, positive definite system with one equation per film.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrays_zip,
    col,
    count_if,
    inline,
    lit,
    stack,
)

from recordflow.operators.extraction import select_film_keys
from recordflow.operators.linear_system import solve_symmetric
from recordflow.sources.scratch import materialize

_NEUTRAL_SCORE = 0.5


def compute_consensus_scores(charts: DataFrame, tolerance: float = 1e-4) -> DataFrame:
    """Return `wins`, `losses` and `score` per film, with scores accurate to within `tolerance`."""
    pairwise_results = materialize(_count_pairwise_results(charts))
    wins, losses = F.sum("wins"), F.sum("losses")
    # Solve for the offset from the neutral score, which cancels the constant 1.
    equations = pairwise_results.groupBy("node").agg(
        wins.alias("wins"),
        losses.alias("losses"),
        (2.0 + wins + losses).alias("diagonal"),
        ((wins - losses) / 2).alias("target"),
    )
    weight = -(col("wins") + col("losses"))
    off_diagonal = pairwise_results.select("node", "other", weight.alias("weight"))
    # The matrix is diagonally dominant by 2, so the error is at most half the maximum residual.
    solved = solve_symmetric(equations, off_diagonal, max_residual=tolerance)
    score = col("solution") + _NEUTRAL_SCORE
    return solved.select("node.*", "wins", "losses", score.alias("score"))


def _count_pairwise_results(charts: DataFrame) -> DataFrame:
    """Count wins and losses for each film (`node`) against each adjacent film (`other`)."""
    pairs = arrays_zip("entries", F.slice("entries", 2, array_size("entries")))
    matchups = select_film_keys(charts).select(inline(pairs).alias("winner", "loser"))
    winner, loser = col("winner"), col("loser")
    is_valid_pair = (winner["title"] != "") & (loser["title"] != "") & (winner != loser)
    outcomes = stack(lit(2), winner, loser, lit(True), loser, winner, lit(False))
    return (
        matchups.filter(is_valid_pair)
        .select(outcomes.alias("node", "other", "won"))
        .groupBy("node", "other")
        .agg(count_if("won").alias("wins"), count_if(~col("won")).alias("losses"))
    )
