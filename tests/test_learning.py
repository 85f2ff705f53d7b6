"""Tests for model accuracy on held-out films and on synthetic data with known patterns."""

import math
from collections import Counter
from random import Random
from statistics import fmean

import pytest
from pyspark.sql.functions import col, lit, pmod, xxhash64

from recordflow.learning import queries
from recordflow.learning.anomalies import compute_anomaly_scores
from recordflow.learning.decade_model import predict_decades
from recordflow.learning.evaluation import evaluate_decades, evaluate_ratings
from recordflow.learning.rating_model import estimate_ratings
from recordflow.learning.themes import assign_themes
from recordflow.operators.validation import valid_messages
from recordflow.schemas import MESSAGE, RECORD
from recordflow.sources.folder_table import FolderTable
from recordflow.sources.tables import read_table
from tests.awkward_tables import EDGE_CASE_TABLES
from tests.building import INT_MAX, make_dataframe, message, record

EVALUATION_SCHEMA = "result double, baseline double"
SMALL_TABLES = {
    "awkward": EDGE_CASE_TABLES["movies"],
    "one train film": [
        record(),
        record("Held out", year=2000),
        record(year=1, rating=None),
    ],
}


@pytest.fixture
def movies(spark, data_root):
    return read_table(spark, str(data_root / "sf0.1"), "movies")


def test_rating_model_beats_mean_baseline_on_test_set(spark, data_root, tmp_path):
    films = queries.rating_estimates(
        spark, str(data_root / "sf0.1"), str(tmp_path)
    ).collect()
    evaluation = FolderTable(spark, str(tmp_path), EVALUATION_SCHEMA).read().first()
    train_mean = fmean(film.rating for film in films if film.split == "train")
    test_rows = [film for film in films if film.split == "test"]
    rmse = math.sqrt(fmean((film.estimate - film.rating) ** 2 for film in test_rows))
    baseline_rmse = math.sqrt(
        fmean((train_mean - film.rating) ** 2 for film in test_rows)
    )
    assert rmse <= 0.85 * baseline_rmse
    assert (evaluation.result, evaluation.baseline) == pytest.approx(
        (rmse, baseline_rmse)
    )


def test_decade_model_beats_majority_class_baseline_on_test_set(
    spark, data_root, tmp_path
):
    plots = queries.decade_from_plot(
        spark, str(data_root / "sf0.1"), str(tmp_path)
    ).collect()
    evaluation = FolderTable(spark, str(tmp_path), EVALUATION_SCHEMA).read().first()
    counts = Counter(plot.decade for plot in plots if plot.split == "train")
    test_rows = [plot for plot in plots if plot.split == "test"]
    accuracy = fmean(plot.predicted_decade == plot.decade for plot in test_rows)
    baseline = fmean(
        max(sorted(counts), key=counts.get) == plot.decade for plot in test_rows
    )
    assert accuracy >= 1.5 * baseline
    assert (evaluation.result, evaluation.baseline) == pytest.approx(
        (accuracy, baseline)
    )


def test_models_beat_baselines_with_small_training_set(spark, movies, tmp_path):
    movies.filter(pmod(xxhash64("title"), lit(8)) == 0).write.parquet(
        str(tmp_path / "movies.parquet")
    )
    rating, decade = queries.model_evaluation(spark, str(tmp_path)).collect()
    assert 1000 <= rating.train_rows < 1300 and 1000 <= decade.train_rows < 1300
    assert (
        rating.result <= 0.85 * rating.baseline
        and decade.result >= 1.5 * decade.baseline
    )


def test_models_learn_from_rare_terms_among_many_common_terms(spark):
    rng, rows = Random(0), []
    for i in range(6000):
        term_id = rng.randrange(200)
        plot = " ".join(
            [f"rare{term_id}", *(f"common{n}" for n in rng.sample(range(1100), 12))]
        )
        year = 1950 + term_id % 5 * 10 + rng.randrange(10)
        rows.append(
            record(f"Film {i}", year=year, rating=3.0 + term_id % 2 * 5, plot=plot)
        )
    films_df = make_dataframe(spark, RECORD, rows)
    evaluation = evaluate_ratings(estimate_ratings(films_df)).first()
    assert evaluation.result <= 0.85 * evaluation.baseline
    assert evaluate_decades(predict_decades(films_df)).first().result >= 0.95


@pytest.mark.parametrize("rows", SMALL_TABLES.values(), ids=SMALL_TABLES)
def test_estimates_rating_for_every_film_without_test_set_leakage(spark, rows):
    films = (
        estimate_ratings(make_dataframe(spark, RECORD, rows))
        .sort("title", "year")
        .collect()
    )
    assert len(films) == len(_films(rows))
    assert all(1 <= film.estimate <= 10 for film in films)
    assert all((film.rating is None) == (film.split == "predict") for film in films)

    extended_rows = [*rows, record("\U0010ffff last", year=2005, rating=1.0)]
    retrained = (
        estimate_ratings(make_dataframe(spark, RECORD, extended_rows))
        .sort("title", "year")
        .collect()
    )
    assert [film.estimate for film in retrained[:-1]] == pytest.approx(
        [f.estimate for f in films]
    )


@pytest.mark.parametrize("rows", SMALL_TABLES.values(), ids=SMALL_TABLES)
def test_predicts_one_decade_per_plot_from_training_labels(spark, rows):
    plots = predict_decades(make_dataframe(spark, RECORD, rows)).collect()
    assert len(plots) == len(
        {(r["plot"], r["year"]) for r in rows if len(r["plot"] or "") >= 10}
    )
    train_decades = {plot.decade for plot in plots if plot.split == "train"}
    assert {plot.predicted_decade for plot in plots} <= train_decades
    assert len({(p.plot, p.predicted_decade) for p in plots}) == len(
        {p.plot for p in plots}
    )


def test_themes_recover_synthetic_topics(spark):
    rng = Random(0)
    rows = [record("No plot", plot=None)]
    for i in range(300):
        topic = rng.choice(["sea", "court", "space"])
        words = [f"{topic}{word_id}" for word_id in rng.sample(range(12), 5)]
        rows.append(record(f"{topic} {i}", plot=f"A story about {' and '.join(words)}"))
    films = assign_themes(make_dataframe(spark, RECORD, rows), themes=3).collect()
    assignments = {(film.title.split()[0], film.theme, film.label) for film in films}
    assert len(films) == len(rows) and len(assignments) == 4
    assert {theme for _, theme, _ in assignments} == {None, 1, 2, 3}
    assert all(label.count(topic) == 5 for topic, theme, label in assignments if theme)


@pytest.mark.parametrize("themes", [3, 8])
def test_imbalanced_topics_get_separate_themes(spark, themes):
    rng, rows = Random(0), []
    for topic, size in {"sea": 2000, "court": 300, "space": 40}.items():
        plots = (
            " ".join(f"{topic}{n}" for n in rng.sample(range(20), 6))
            for _ in range(size)
        )
        rows += [
            record(f"{topic} {n}", plot=f"A story of {plot}")
            for n, plot in enumerate(plots)
        ]
    films = assign_themes(make_dataframe(spark, RECORD, rows), themes).collect()
    assignments = {(film.theme, film.title.split()[0]) for film in films}
    assert len(dict(assignments)) == len(assignments) and None not in dict(assignments)


def test_sample_themes_are_balanced_with_distinct_label_terms(spark, data_root):
    films = queries.plot_themes(spark, str(data_root / "sf0.01")).collect()
    theme_sizes = Counter(film.label for film in films if film.theme)
    assert len(theme_sizes) == 8 and min(theme_sizes.values()) > len(films) / 16
    assert len({term for label in theme_sizes for term in label.split()}) == 40


def test_vote_count_outliers_in_sample_messages_get_high_anomaly_scores(
    spark, data_root
):
    tables = str(data_root / "sf0.1")
    valid_df = valid_messages(read_table(spark, tables, "movie_messages"))
    outliers_df = valid_df.filter(col("vote_count") == INT_MAX).select("message_id")
    scores_df = queries.record_anomaly_scores(spark, tables).select(
        "message_id", "score"
    )
    scores = dict(scores_df.collect())
    p95_score = sorted(scores.values())[len(scores) * 95 // 100]
    assert min(scores[row.message_id] for row in outliers_df.collect()) > p95_score


@pytest.mark.parametrize("rows", SMALL_TABLES.values(), ids=SMALL_TABLES)
def test_theme_assignment_preserves_every_film(spark, rows):
    assert assign_themes(make_dataframe(spark, RECORD, rows), themes=2).count() == len(
        _films(rows)
    )


def test_injected_anomalies_score_highest_even_when_heavily_duplicated(spark):
    rng = Random(0)

    def make_film(film_id: int, **overrides) -> dict:
        numeric_fields = {
            "rating": rng.uniform(5, 9),
            "vote_count": rng.randrange(500, 50_000),
        }
        plot = f"Story {film_id}: " + "and then " * rng.randrange(8, 16)
        text_fields = {"image": f"https://posters.example/{film_id}.jpg", "plot": plot}
        return record(
            f"Film number {film_id}", **numeric_fields | text_fields | overrides
        )

    injected = {
        "vote_count_size": [make_film(1000, vote_count=INT_MAX)] * 400,
        "plot_length": [make_film(1001, plot="TBA")],
        "poster_reuse": [
            make_film(2000 + n, image="https://posters.example/none") for n in range(9)
        ],
    }
    records = [
        *map(make_film, range(500)),
        *(row for rows in injected.values() for row in rows),
    ]
    messages_df = make_dataframe(
        spark, MESSAGE, [message(n, row) for n, row in enumerate(records)]
    )
    scored = (
        compute_anomaly_scores(valid_messages(messages_df))
        .orderBy("message_id")
        .collect()
    )
    inliers, outliers = scored[:500], scored[500:]
    assert max(row.score for row in inliers) < min(row.score for row in outliers)
    assert [row.strangest_trait for row in outliers] == [
        t for t, rows in injected.items() for _ in rows
    ]


def _films(rows: list[dict]) -> set[tuple]:
    return {
        (row["title"], row["year"])
        for row in rows
        if row["title"] and row["year"] is not None
    }
