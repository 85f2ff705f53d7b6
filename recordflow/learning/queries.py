"""Jobs that train and apply the models on a directory of tables."""

from pyspark.sql import DataFrame, SparkSession

from recordflow.learning.anomalies import compute_anomaly_scores
from recordflow.learning.decade_model import predict_decades
from recordflow.learning.evaluation import (
    evaluate_decades,
    evaluate_ratings,
    report_evaluation,
)
from recordflow.learning.rating_model import estimate_ratings
from recordflow.learning.themes import assign_themes
from recordflow.operators.validation import valid_messages
from recordflow.session import run_concurrently
from recordflow.sources.scratch import materialize
from recordflow.sources.tables import read_for_parsing, read_table


def rating_estimates(
    spark: SparkSession, data_dir: str, report_path: str | None = None
) -> DataFrame:
    """Estimate a rating for every film and save the model and baseline test errors.

    `split` indicates whether the film's rating was used for training ('train'), held out ('test')
    or is unknown ('predict').
    """
    estimates = materialize(estimate_ratings(read_table(spark, data_dir, "movies")))
    report_evaluation(evaluate_ratings(estimates), report_path)
    return estimates


def decade_from_plot(
    spark: SparkSession, data_dir: str, report_path: str | None = None
) -> DataFrame:
    """Predict a decade for every plot and save the model and baseline test accuracy.

    `split` indicates whether the plot's year was used for training ('train'), held out ('test')
    or is unknown ('predict').
    """
    predictions = materialize(predict_decades(read_table(spark, data_dir, "movies")))
    report_evaluation(evaluate_decades(predictions), report_path)
    return predictions


def model_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the rating and decade models on held-out films against constant baselines."""
    movies = read_table(spark, data_dir, "movies")
    estimates, predictions = run_concurrently(
        spark, lambda: estimate_ratings(movies), lambda: predict_decades(movies)
    )
    return evaluate_ratings(estimates).union(evaluate_decades(predictions))


def plot_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each film a theme learned from the plots.

    Records have no genre, so themes give the index a facet to browse by. `label` contains the
    theme's most representative terms.
    """
    return assign_themes(read_table(spark, data_dir, "movies"))


def record_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the anomaly score and most anomalous feature of each valid message.

    Sort by `score` to find implausible records that pass validation, such as those with two
    billion votes or a plot shared by dozens of films.
    """
    return compute_anomaly_scores(
        valid_messages(read_for_parsing(spark, data_dir, "movie_messages"))
    )
