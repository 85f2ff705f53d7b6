"""Predict a film's rating from its year, vote count and plot, as a better imputation than zero.

The model is a ridge regression fitted with L-BFGS. Terms are feature-hashed, so none are dropped.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_repeat,
    col,
    concat,
    explode,
    greatest,
    least,
    lit,
    log1p,
    when,
)

from recordflow.learning.evaluation import in_split, split
from recordflow.learning.features import with_plot_terms
from recordflow.operators.groups import deduplicate_films
from recordflow.operators.rules import FIRST_YEAR, LAST_YEAR
from recordflow.schemas import FILM_KEY
from recordflow.sources.scratch import materialize

_LOWEST, _HIGHEST = 1.0, 10.0
# The L2 penalty acts as a prior of this many films in which a term has no effect.
_PRIOR_FILMS = 20
# Scale up numeric features so that regularisation barely shrinks their effect.
_NUMERIC_FEATURE_SCALE = 10.0
# Knots of a linear spline on log vote count, so outliers don't distort the fit for other counts.
_VOTE_KNOTS = range(0, 25, 4)
_SLOTS_PER_TERM, _MOST_SLOTS = 8, 1 << 20
_TOLERANCE, _NO_STEP_LIMIT = 1e-4, 2**31 - 1


def estimate_ratings(records: DataFrame) -> DataFrame:
    """Return one row per film with its `split`, `rating` (if known) and predicted `estimate`."""
    rating = when(col("rating").between(_LOWEST, _HIGHEST), col("rating"))
    derived_columns = {
        "rating": rating,
        "split": split(rating),
        "terms": concat("terms", _numeric_features_as_terms()),
    }
    films = with_plot_terms(deduplicate_films(records)).drop("image", "plot")
    films = materialize(films.withColumns(derived_columns))

    train_df = films.filter(in_split("train"))
    if train_count := train_df.count():
        predictions = _fit(train_df, train_count).transform(films)
        estimate = _clamp(col("prediction"), _LOWEST, _HIGHEST)
    else:
        predictions = films
        estimate = lit(None).cast("double")
    return predictions.select(*FILM_KEY, "split", "rating", estimate.alias("estimate"))


def _numeric_features_as_terms() -> Column:
    """Encode each numeric feature as a term whose frequency is the feature's rounded value.

    This avoids `VectorAssembler`, which names every hash bucket and ships the names with each task.
    """
    counts = {
        f"#{name}": F.round(value).cast("int")
        for name, value in _numeric_features().items()
    }
    return concat(*(array_repeat(lit(term), count) for term, count in counts.items()))


def _numeric_features() -> dict[str, Column]:
    """Build the numeric features. Invalid values become 0 and set a missing-value indicator."""
    is_valid_year = col("year").between(FIRST_YEAR, LAST_YEAR)
    log_votes = when(col("vote_count") >= 0, log1p("vote_count"))

    def spline_basis(knot: int) -> Column:
        return _NUMERIC_FEATURE_SCALE * greatest(
            lit(0.0), 1 - F.abs(log_votes - knot) / _VOTE_KNOTS.step
        )

    return {
        "age": when(is_valid_year, (LAST_YEAR - col("year")) / 10).otherwise(0.0),
        "no_year": when(is_valid_year, 0.0).otherwise(_NUMERIC_FEATURE_SCALE),
        "no_votes": when(log_votes.isNull(), _NUMERIC_FEATURE_SCALE).otherwise(0.0),
        **{f"votes_near_{knot}": spline_basis(knot) for knot in _VOTE_KNOTS},
    }


def _fit(train_df: DataFrame, train_count: int) -> PipelineModel:
    term_count_df = train_df.select(explode("terms").alias("term")).agg(
        approx_count_distinct("term")
    )
    n_features = min(
        _SLOTS_PER_TERM << term_count_df.first()[0].bit_length(), _MOST_SLOTS
    )
    regression = LinearRegression(
        labelCol="rating",
        solver="l-bfgs",
        regParam=_PRIOR_FILMS / train_count,
        standardization=False,
        tol=_TOLERANCE,
        maxIter=_NO_STEP_LIMIT,
    )
    hashing_tf = HashingTF(
        numFeatures=n_features, inputCol="terms", outputCol="features"
    )
    return Pipeline(stages=[hashing_tf, regression]).fit(train_df)


def _clamp(value: Column, low: float, high: float) -> Column:
    return greatest(lit(low), least(value, lit(high)))
