"""A semi-supervised quality classifier trained on a few labels and many unlabelled documents.

Based on Blum and Mitchell, "Combining labeled and unlabeled data with co-training" (1998). One
classifier uses content features and another uses metadata features. In each round, both score all
unlabelled documents, and each one's most confident predictions become pseudo-labels for the other.
Finally, both are calibrated on held-out labels and combined by stacking.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    coalesce,
    col,
    desc,
    lit,
    struct,
    xxhash64,
)

from recordflow.llm import quality_views, ragged
from recordflow.llm.documents import text_hash, select_texts, sanitize_text
from recordflow.llm.logistic import LogisticModel, fit_logistic, sigmoid
from recordflow.llm.workers import configure_workers
from recordflow.operators.groups import max_row_per_group, top_per_group
from recordflow.sources.scratch import save_scratch_table

VIEW_SIZES = {
    "content": quality_views.CONTENT_SIZE,
    "metadata": quality_views.METADATA_SIZE,
}

_OTHER_VIEW = {"content": "metadata", "metadata": "content"}
_STORAGE_DTYPE = np.dtype("<f2")
_VIEWS_SCHEMA = "content binary, metadata binary, is_blank boolean"
_PSEUDO_LABEL_SCHEMA = f"text_hash bigint, views struct<{_VIEWS_SCHEMA}>, sureness double, label double, teacher string"
_SCORES_SCHEMA = "content_score double, metadata_score double, score double"
_L2_PENALTY = 0.05
_NUM_FOLDS = 3


@dataclass(frozen=True)
class CoTrainingConfig:
    """Hyperparameters for co-training.

    Up to `most_labels` labelled documents are sampled by hash for training; all other texts are
    treated as unlabelled. In each of `exchanges` rounds, a view pseudo-labels up to `per_exchange`
    distinct texts per class, with a predicted probability of at least `confidence`.
    `pseudo_weight` is the weight of a pseudo-label relative to a true label.
    """

    most_labels: int = 20_000
    exchanges: int = 3
    per_exchange: int = 500
    confidence: float = 0.9
    pseudo_weight: float = 0.2

    def __post_init__(self):
        # Spark applies larger top-k limits only after the shuffle, in a single task per group.
        if not 0 < self.per_exchange <= 1000:
            raise ValueError("An exchange hands over 1 to 1000 documents per class")
        if not 0.5 < self.confidence < 1:
            raise ValueError("The confidence must lie between 0.5 and 1")


@dataclass(frozen=True)
class QualityModel:
    """Calibrated per-view classifiers, their combiner, and how many pseudo-labels each received."""

    views: dict[str, LogisticModel]
    combiner: LogisticModel
    pseudo_labels: dict[str, int]

    def scores(self, views_col: Column) -> Column:
        """Return per-view probabilities of good quality and a combined score (0 for blank text)."""

        @arrow_udf(_SCORES_SCHEMA)
        def predict_probabilities(rows: pa.Array) -> pa.Array:
            log_odds = _log_odds(self.views, rows)
            is_blank = rows.field("is_blank").to_numpy(zero_copy_only=False)
            combined = np.where(
                is_blank, 0.0, sigmoid(self.combiner.log_odds(log_odds))
            )
            names = [*(f"{view}_score" for view in VIEW_SIZES), "score"]
            return pa.StructArray.from_arrays([*sigmoid(log_odds).T, combined], names)

        return predict_probabilities(views_col)


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    config: CoTrainingConfig | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Return `doc_id`, `content_score`, `metadata_score`, `score` and `keep` for each row.

    `labels` has `doc_id` and `quality` (0 or 1). Null labels are dropped, and labels with the same
    id are averaged. A label counts once, however many rows share its id; if their texts differ, it
    is assigned to one of them, chosen by hash. `docs` may have `source`, `lang` and `n_chars`; null
    or missing values form their own category. Null or blank text scores 0. With no labels, all
    other texts score 0.5 and are kept. Rows with null ids are unlabelled, and duplicate rows get
    the same scores. Other columns are ignored, and empty input gives empty output.
    """
    featurized = _featurize_documents(docs)
    model = _co_train(featurized, labels, config or CoTrainingConfig())
    scored = featurized.select("doc_id", model.scores(col("views")).alias("scores"))
    return scored.select(
        "doc_id", "scores.*", (col("scores.score") >= threshold).alias("keep")
    )


def train_quality_model(
    docs: DataFrame, labels: DataFrame, config: CoTrainingConfig | None = None
) -> QualityModel:
    """Train the model used by `score_quality`, for scoring these or other documents."""
    return _co_train(_featurize_documents(docs), labels, config or CoTrainingConfig())


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep rows scoring at least `threshold`, preserving all columns. Requires no shuffle."""
    return docs.filter(model.scores(_extract_views(docs))["score"] >= threshold)


def _extract_views(docs: DataFrame) -> Column:
    configure_workers(docs.sparkSession)

    @arrow_udf(_VIEWS_SCHEMA)
    def featurize(rows: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_struct_array(rows)
        views = quality_views.extract_content_features(
            batch["text"]
        ), quality_views.extract_metadata_features(batch)
        is_blank = pc.equal(pc.ascii_trim_whitespace(batch["text"]), "")
        return pa.StructArray.from_arrays(
            [*map(_serialize_features, views), is_blank], [*VIEW_SIZES, "is_blank"]
        )

    def get_optional_column(name: str) -> Column:
        return sanitize_text(name) if name in docs.columns else lit("")

    n_chars = coalesce(get_optional_column("n_chars").try_cast("bigint"), lit(0)).alias(
        "n_chars"
    )
    categorical_cols = [
        get_optional_column(name).alias(name) for name in ("source", "lang")
    ]
    return featurize(struct(sanitize_text().alias("text"), n_chars, *categorical_cols))


def _featurize_documents(docs: DataFrame) -> DataFrame:
    """Materialize `doc_id`, `text_hash` and the feature struct `views` for every row."""
    return save_scratch_table(
        select_texts(docs, text_hash(), _extract_views(docs).alias("views")).drop(
            "text"
        )
    )


def _co_train(
    featurized: DataFrame, labels: DataFrame, config: CoTrainingConfig
) -> QualityModel:
    non_blank = featurized.filter(~col("views.is_blank"))
    sample = _sample_labelled(non_blank, labels, config.most_labels)

    pseudo_labels = {view: sample.slice(0, 0) for view in VIEW_SIZES}
    for _ in range(config.exchanges):
        models = {
            view: _fit_view(view, sample, pseudo_labels[view], config)
            for view in VIEW_SIZES
        }
        # Also exclude duplicates of labelled texts, which would leak into the calibration.
        used_hashes = pa.concat_tables([sample, *pseudo_labels.values()])[
            "text_hash"
        ].to_numpy()
        selected = _select_pseudo_labels(non_blank, models, used_hashes, config)
        for teacher, student in _OTHER_VIEW.items():
            new_rows = selected.filter(pc.field("teacher") == teacher).drop_columns(
                "teacher"
            )
            pseudo_labels[student] = pa.concat_tables(
                [pseudo_labels[student], new_rows.cast(sample.schema)]
            )
    return _calibrate(sample, pseudo_labels, config)


def _sample_labelled(
    featurized: DataFrame, labels: DataFrame, max_labels: int
) -> pa.Table:
    """Return `text_hash`, `views` and `label` for up to `max_labels` ids.

    Choosing the sample shuffles only keys and labels, not features.
    """
    quality = col("quality").cast("int")
    mean_labels = (
        labels.filter(quality.isin(0, 1))
        .groupBy("doc_id")
        .agg(avg(quality).alias("label"))
    )
    doc_hashes = featurized.groupBy("doc_id").agg(F.min("text_hash").alias("text_hash"))
    sampled_ids = (
        doc_hashes.join(mean_labels, "doc_id")
        .orderBy(xxhash64("doc_id", "text_hash"))
        .limit(max_labels)
    )
    labelled = featurized.join(
        broadcast(save_scratch_table(sampled_ids)), ["doc_id", "text_hash"]
    )
    sample = (
        max_row_per_group(labelled, ["doc_id"], ["views"]).toArrow().sort_by("doc_id")
    )
    return sample.select(["text_hash", "views", "label"])


def _select_pseudo_labels(
    featurized: DataFrame,
    models: dict[str, LogisticModel],
    used_hashes: np.ndarray,
    config: CoTrainingConfig,
) -> pa.Table:
    """Select the highest-confidence distinct texts per view and class, excluding `used_hashes`."""
    min_margin = math.log(config.confidence / (1 - config.confidence))
    top_k = config.per_exchange

    def select_partition_top_k(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        top_rows: dict[tuple[str, float], pa.RecordBatch] = {}
        for batch in batches:
            unused = batch.filter(~np.isin(batch["text_hash"].to_numpy(), used_hashes))
            log_odds = dict(
                zip(VIEW_SIZES, _log_odds(models, unused["views"]).T, strict=True)
            )
            for teacher, label in product(VIEW_SIZES, (0.0, 1.0)):
                margins = log_odds[teacher] * (2 * label - 1)
                confident = unused.append_column("sureness", pa.array(margins)).filter(
                    margins >= min_margin
                )
                current_top = top_rows.get((teacher, label), confident.slice(0, 0))
                top_rows[teacher, label] = _top_texts_by_confidence(
                    pa.concat_batches([current_top, confident]), top_k
                )
        for (teacher, label), rows in top_rows.items():
            labelled = rows.append_column("label", pa.repeat(label, len(rows)))
            yield labelled.append_column("teacher", pa.repeat(teacher, len(rows)))

    candidates = featurized.select("text_hash", "views").mapInArrow(
        select_partition_top_k, _PSEUDO_LABEL_SCHEMA
    )
    deduplicated = max_row_per_group(
        candidates, ["teacher", "label", "text_hash"], ["sureness"]
    )
    selected = top_per_group(
        deduplicated, ["teacher", "label"], [desc("sureness"), "text_hash"], top_k
    )
    selected = selected.select("text_hash", "views", "label", "teacher").toArrow()
    return selected.sort_by(
        [(name, "ascending") for name in ("teacher", "text_hash", "label")]
    )


def _top_texts_by_confidence(batch: pa.RecordBatch, top_k: int) -> pa.RecordBatch:
    """Return the `top_k` distinct texts by `sureness`, keeping the highest-scoring row of each."""
    hashes = batch["text_hash"].to_numpy()
    order = np.lexsort((hashes, -batch["sureness"].to_numpy()))
    first_indices = np.unique(hashes[order], return_index=True)[1]
    return batch.take(order[np.sort(first_indices)[:top_k]])


def _fit_view(
    view: str, labelled: pa.Table, pseudo_labels: pa.Table, config: CoTrainingConfig
) -> LogisticModel:
    rows = pa.concat_tables([labelled, pseudo_labels])
    # Cap the total pseudo-label weight so it never exceeds that of the true labels, however few.
    pseudo_weight = config.pseudo_weight * min(
        len(labelled) / max(len(pseudo_labels), 1), 1
    )
    sample_weights = np.repeat(
        [1.0, pseudo_weight], [len(labelled), len(pseudo_labels)]
    )
    features = _deserialize_features(rows["views"].combine_chunks(), view)
    return fit_logistic(features, rows["label"].to_numpy(), _L2_PENALTY, sample_weights)


def _calibrate(
    sample: pa.Table, pseudo_labels: dict[str, pa.Table], config: CoTrainingConfig
) -> QualityModel:
    """Fit Platt scaling and stacking on out-of-fold scores. Duplicate texts share a fold."""
    labels = sample["label"].to_numpy()
    folds = sample["text_hash"].to_numpy() % _NUM_FOLDS
    calibrated, held_out_scores = {}, []
    for view in VIEW_SIZES:
        features = _deserialize_features(sample["views"].combine_chunks(), view)
        scores = np.zeros(len(labels))
        for fold in range(_NUM_FOLDS):
            model = _fit_view(
                view, sample.filter(folds != fold), pseudo_labels[view], config
            )
            scores[folds == fold] = model.log_odds(features[folds == fold])
        calibrator = fit_logistic(scores[:, None], labels, penalty=1.0)
        held_out_scores.append(calibrator.log_odds(scores[:, None]))
        model = _fit_view(view, sample, pseudo_labels[view], config)
        slope = calibrator.weights[0]
        calibrated[view] = LogisticModel(
            slope * model.weights, slope * model.intercept + calibrator.intercept
        )
    combiner = fit_logistic(np.column_stack(held_out_scores), labels, penalty=1.0)
    return QualityModel(
        calibrated, combiner, {view: len(rows) for view, rows in pseudo_labels.items()}
    )


def _log_odds(models: dict[str, LogisticModel], rows: pa.StructArray) -> np.ndarray:
    return np.column_stack(
        [
            models[view].log_odds(_deserialize_features(rows, view))
            for view in VIEW_SIZES
        ]
    )


def _serialize_features(features: np.ndarray) -> pa.Array:
    bounds = np.arange(len(features) + 1) * features.shape[1]
    return ragged.to_binary_array(features.astype(_STORAGE_DTYPE).ravel(), bounds)


def _deserialize_features(rows: pa.StructArray, view: str) -> np.ndarray:
    values, _ = ragged.from_binary_array(rows.field(view), _STORAGE_DTYPE)
    return values.reshape(-1, VIEW_SIZES[view]).astype(np.float64)
