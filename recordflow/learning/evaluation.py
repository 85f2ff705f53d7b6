"""Train/test splitting and model evaluation.

An evaluation is a single row with the model's test metric (`result`) and the same metric for the
best constant predictor fitted on the training set (`baseline`).
"""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    lit,
    max_by,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from recordflow.sources.folder_table import overwrite_and_read
from recordflow.sources.scratch import new_workspace

_log = logging.getLogger(__name__)


def split(label: Column) -> Column:
    """Assign 'predict' to unlabeled rows, 'test' to years divisible by five, else 'train'.

    Splitting by year keeps the assignment deterministic across runs.
    """
    return (
        when(label.isNull(), "predict")
        .when(col("year") % 5 == 0, "test")
        .otherwise("train")
    )


def in_split(name: str) -> Column:
    return col("split") == name


def evaluate_ratings(estimates: DataFrame) -> DataFrame:
    """Compute the test RMSE of the estimates and of a baseline that predicts the training mean."""
    actual = when(in_split("test"), col("rating"))
    train_mean = avg(when(in_split("train"), col("rating")))
    return estimates.agg(
        lit("rating").alias("model"),
        lit("root mean squared error").alias("measure"),
        count_if(in_split("train")).alias("train_rows"),
        count_if(in_split("test")).alias("test_rows"),
        sqrt(avg((col("estimate") - actual) ** 2)).alias("result"),
        sqrt(var_pop(actual) + (avg(actual) - train_mean) ** 2).alias("baseline"),
    )


def evaluate_decades(predictions: DataFrame) -> DataFrame:
    """Compute the test accuracy of the model and of predicting the most common training decade."""
    is_correct = col("predicted_decade") == col("decade")
    decade_counts = predictions.groupBy("decade").agg(
        count_if(in_split("train")).alias("train"),
        count_if(in_split("test")).alias("test"),
        count_if(in_split("test") & is_correct).alias("right"),
    )
    frequency_order = when(col("train") > 0, struct("train", -col("decade")))
    return decade_counts.agg(
        lit("decade").alias("model"),
        lit("accuracy").alias("measure"),
        zeroifnull(F.sum("train")).alias("train_rows"),
        zeroifnull(F.sum("test")).alias("test_rows"),
        try_divide(F.sum("right"), F.sum("test")).alias("result"),
        try_divide(max_by("test", frequency_order), F.sum("test")).alias("baseline"),
    )


def report_evaluation(evaluation: DataFrame, path: str | None = None) -> None:
    """Log an evaluation and write it to `path`, or to a new workspace if no path is given."""
    path = path or f"{new_workspace(evaluation.sparkSession)}/evaluation"
    log_format = "%s model: %s from %d train rows on %d test rows is %s; the baseline's is %s. See %s"
    _log.info(log_format, *overwrite_and_read(evaluation, path).first(), path)
