"""Anomaly scoring for valid messages.

Uses a histogram-based outlier score (Goldstein and Dengel, 2012). Each feature is coarsely binned,
and one histogram per feature is fitted on the topic. A film counts once per bin, so that a heavily
duplicated outlier can't appear normal.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    floor,
    greatest,
    length,
    lit,
    log2,
    map_from_arrays,
    map_from_entries,
    max_by,
    sqrt,
    struct,
    trim,
    when,
    xxhash64,
)

from recordflow.operators.skew import lookup
from recordflow.schemas import FILM_KEY
from recordflow.sources.scratch import materialize

_OUTPUT_COLUMNS = ("message_id", *FILM_KEY, "rating", "vote_count")
# Values shared by many films are likely placeholders.
_REUSE_FEATURES = {"plot_reuse": "plot", "poster_reuse": "image"}


def compute_anomaly_scores(valid_messages: DataFrame) -> DataFrame:
    """Compute each message's anomaly `score` and most anomalous feature (`strangest_trait`).

    A feature's score is the log2 ratio of the modal bin's film count to that of its own bin. The
    overall score is the L2 norm, so one extreme feature outweighs several mildly unusual ones:
    0 is entirely typical, and 10 corresponds to a value a thousand times rarer than the mode.
    """
    base_features = {
        "vote_count_size": _log2_bin(col("vote_count"), per_bin=2),
        "rating_band": floor("rating"),
        "release_decade": floor(col("year") / 10),
        "title_length": _log2_bin(length(trim("title"))),
        "plot_length": _log2_bin(length(trim("plot"))),
    }
    hashes = {field: xxhash64(field) for field in _REUSE_FEATURES.values()}
    binned = valid_messages.withColumns(base_features | hashes).select(
        *_OUTPUT_COLUMNS, *base_features, *hashes
    )
    messages = binned = materialize(binned)
    for feature, field in _REUSE_FEATURES.items():
        messages = lookup(
            messages, _find_shared_values(binned, field), [field], ["message_id"]
        )
        is_reused = col("films").isNotNull() & ~col("owner").eqNullSafe(
            struct(*FILM_KEY)
        )
        reuse_bin = when(is_reused, _log2_bin(col("films") - 1)).otherwise(0)
        messages = messages.withColumn(feature, reuse_bin).drop("films", "owner")

    feature_scores = _fit_feature_scores(messages, [*base_features, *_REUSE_FEATURES])
    score_structs = (
        struct(col(name).alias("points"), lit(name).alias("trait"))
        for name in feature_scores
    )
    score = sqrt(sum(col(name) ** 2 for name in feature_scores))
    top_feature = when(score > 0, greatest(*score_structs)["trait"])
    return messages.withColumns(feature_scores).select(
        *_OUTPUT_COLUMNS, score.alias("score"), top_feature.alias("strangest_trait")
    )


def _log2_bin(value: Column, per_bin: int = 1) -> Column:
    return floor(log2(value + 1.0) / per_bin)


def _find_shared_values(messages: DataFrame, field: str) -> DataFrame:
    """Return the values of `field` shared by multiple films, with the film count in `films`.

    `owner` is the film that accounts for a majority of the value's messages, if there is one.
    """
    has_majority = 2 * F.max("count") > F.sum("count")
    majority_film = when(has_majority, max_by(struct(*FILM_KEY), "count"))
    return (
        messages.groupBy(field, *FILM_KEY)
        .count()
        .groupBy(field)
        .agg(count("*").alias("films"), majority_film.alias("owner"))
        .filter(col("films") > 1)
    )


def _fit_feature_scores(messages: DataFrame, features: list[str]) -> dict[str, Column]:
    """Fit histograms and return a score expression per feature. Each has at most 64 bins."""
    histograms = dict(
        messages.select(*FILM_KEY, *features)
        .distinct()
        .unpivot(list(FILM_KEY), features, "trait", "bin")
        .groupBy("trait", "bin")
        .agg(count_distinct(*FILM_KEY).alias("films"))
        .groupBy("trait")
        .agg(map_from_entries(collect_list(struct("bin", "films"))))
        .collect()
    )

    def build_score_expr(feature: str) -> Column:
        bin_scores = _score_bins(histograms.get(feature, {0: 1}))
        return map_from_arrays(lit(list(bin_scores)), lit(list(bin_scores.values())))[
            col(feature)
        ]

    return {feature: build_score_expr(feature) for feature in features}


def _score_bins(histogram: dict[int, int]) -> dict[int, float]:
    """Compute bin scores that are non-decreasing with distance from the modal bin.

    A cluster of films beyond a gap is therefore treated as a systematic error, such as a vote
    count set to the maximum integer, rather than as a legitimate second mode.
    """
    modal_bin = max(sorted(histogram), key=histogram.get)
    scores = {modal_bin: 0.0}
    for step, last_bin in ((1, max(histogram)), (-1, min(histogram))):
        effective_count = histogram[modal_bin]
        for bin_id in range(modal_bin + step, last_bin + step, step):
            effective_count = (
                min(effective_count, histogram[bin_id])
                if bin_id in histogram
                else min(effective_count, 1) / 2
            )
            scores[bin_id] = math.log2(histogram[modal_bin] / effective_count)
    return scores
