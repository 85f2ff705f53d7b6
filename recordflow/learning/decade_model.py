"""Predict the decade from the plot for records whose year is missing or out of range.

The model is naive Bayes, stored as a table with one row per term. Most terms are uninformative and
would only add noise, so each term's log ratios are scaled by its Akaike weight: the probability
that its distribution over decades differs from that of the whole corpus.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    count_if,
    element_at,
    exp,
    explode,
    explode_outer,
    length,
    lit,
    log,
    monotonically_increasing_id,
    when,
    zeroifnull,
)

from recordflow.functions.records import decade
from recordflow.learning.evaluation import in_split, split
from recordflow.learning.features import with_plot_terms
from recordflow.operators.rules import FIRST_YEAR, LAST_YEAR
from recordflow.operators.skew import lookup
from recordflow.sources.scratch import materialize

_MIN_PLOT_LENGTH = 10
# Smoothing pseudocount for each term, distributed across decades by the class priors.
_PRIOR_PLOTS = 8


def predict_decades(records: DataFrame) -> DataFrame:
    """Return `split`, `decade` and `predicted_decade` for each distinct plot and year."""
    label = when(col("year").between(FIRST_YEAR, LAST_YEAR), decade())
    plots = (
        records.filter(length("plot") >= _MIN_PLOT_LENGTH)
        .select("plot", "year")
        .distinct()
    )
    derived_cols = {
        "split": split(label),
        "decade": label,
        "row": monotonically_increasing_id(),
    }
    plots = materialize(with_plot_terms(plots).withColumns(derived_cols))

    train = plots.filter(in_split("train"))
    # Safe to collect: at most one row per decade in the valid year range.
    if class_counts := dict(sorted(train.groupBy("decade").count().collect())):
        priors = {
            start_year: count / sum(class_counts.values())
            for start_year, count in class_counts.items()
        }
        predictions = plots.join(
            _predict(plots, _compute_term_log_ratios(train, priors), priors), "row"
        )
    else:
        predictions = plots.withColumn("predicted_decade", lit(None).cast("int"))
    return predictions.select("plot", "year", "split", "decade", "predicted_decade")


def _compute_term_log_ratios(train: DataFrame, priors: dict[int, float]) -> DataFrame:
    """Compute the weighted log ratio of P(decade | term) to P(decade) per `term` and decade."""
    occurrences = train.select(explode("terms").alias("term"), "decade")
    count_exprs = (
        count_if(col("decade") == start_year).alias(f"in_{start_year}")
        for start_year in priors
    )
    term_counts = occurrences.groupBy("term").agg(
        F.count("*").alias("plots"), *count_exprs
    )

    doc_freq = col("plots")
    log_likelihood_gain = lit(0.0)
    log_ratios = {}
    for start_year, prior in priors.items():
        count = col(f"in_{start_year}")
        log_likelihood_gain += zeroifnull(count * log(count / (doc_freq * prior)))
        log_ratios[start_year] = log(
            (count / prior + _PRIOR_PLOTS) / (doc_freq + _PRIOR_PLOTS)
        )
    weighted_terms = term_counts.withColumn(
        "weight", 1 / (1 + exp(len(priors) - 1 - log_likelihood_gain))
    )
    ratio_exprs = (
        (col("weight") * log_ratio).alias(f"for_{start_year}")
        for start_year, log_ratio in log_ratios.items()
    )
    return weighted_terms.select("term", *ratio_exprs)


def _predict(
    plots: DataFrame, term_log_ratios: DataFrame, priors: dict[int, float]
) -> DataFrame:
    """Predict the most likely decade for each row, choosing the earliest on ties.

    Scores are rounded so that floating-point summation order doesn't affect the result.
    """
    occurrences = plots.select("row", explode_outer("terms").alias("term"))
    scores = [
        F.round(math.log(prior) + zeroifnull(F.sum(f"for_{start_year}")), 9)
        for start_year, prior in priors.items()
    ]
    grouped = lookup(occurrences, term_log_ratios, ["term"], spread_by=["row"]).groupBy(
        "row"
    )
    best_position = array_position("scores", array_max("scores")).cast("int")
    prediction = element_at(lit(list(priors)), best_position).alias("predicted_decade")
    return grouped.agg(array(*scores).alias("scores")).select("row", prediction)
