"""Low-dimensional embeddings that place plots with co-occurring terms close together.

The components are the leading eigenvectors of the term covariance matrix, computed by subspace
iteration (Halko et al., "Finding structure with randomness", 2011) with one pass over the plots per
iteration. Terms are hashed and weighted by the square root of their inverse document frequency, so
that small themes separate as well as large ones. The covariance diagonal is removed so that no
single term forms a component.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    col,
    count,
    explode,
    lit,
    pmod,
    size,
    transform,
)

from recordflow.session import add_package_to_worker_path
from recordflow.sources.scratch import materialize

_NUM_HASH_FEATURES = 1 << 18
_POWER_ITERATIONS = 6
_OVERSAMPLING_DIMS = 16
# Fraction of the corpus added to each document frequency, so a few duplicates can't form a theme.
_PRIOR_SHARE = 0.01


@dataclass(frozen=True)
class _Cells:
    """A batch of plots as a sparse matrix in coordinate (COO) format, with one row per plot."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    @staticmethod
    def of(plots: pa.Array, feature_ids: np.ndarray, weights: np.ndarray) -> "_Cells":
        lengths = plots.value_lengths().to_numpy()
        rows = np.repeat(np.arange(len(plots)), lengths)
        columns = np.searchsorted(feature_ids, plots.flatten().to_numpy())
        values = weights[columns] / np.sqrt(lengths[rows])
        return _Cells(rows, columns, values, (len(plots), len(feature_ids)))

    def transposed(self) -> "_Cells":
        return _Cells(self.columns, self.rows, self.values, self.shape[::-1])

    def times(self, matrix: np.ndarray) -> np.ndarray:
        products = (self.values * vector[self.columns] for vector in matrix.T)
        return np.column_stack(
            [np.bincount(self.rows, product, self.shape[0]) for product in products]
        )


def with_embedding(plots: DataFrame, dimensions: int, seed: int = 0) -> DataFrame:
    """Add an `embedding` column of unit-norm or all-zero vectors. Requires non-empty `terms`."""
    sc = plots.sparkSession.sparkContext
    add_package_to_worker_path(plots.sparkSession)
    hashes = transform(
        "terms", lambda term: pmod(F.hash(term), lit(_NUM_HASH_FEATURES))
    )
    hashed_plots = materialize(plots.select(array_distinct(hashes).alias("slots")))
    num_docs = hashed_plots.count()
    feature_ids, doc_freqs, sums, sums_of_squares = _compute_feature_stats(hashed_plots)
    weights = (doc_freqs + _PRIOR_SHARE * num_docs) ** -0.5
    mean = weights * sums / num_docs
    variance = weights**2 * sums_of_squares - num_docs * mean**2

    product = np.random.default_rng(seed).normal(
        size=(len(feature_ids), dimensions + _OVERSAMPLING_DIMS)
    )
    for _ in range(_POWER_ITERATIONS):
        basis = np.linalg.qr(product)[0]
        product = _multiply_gram_matrix(hashed_plots, feature_ids, weights, basis)
        product -= num_docs * np.outer(mean, mean @ basis) + variance[:, None] * basis
    eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ product)
    components = (product @ eigenvectors * (eigenvalues > 1e-9))[:, -dimensions:]
    broadcast_params = sc.broadcast((feature_ids, weights, components))
    projected_mean = mean @ components

    @arrow_udf("array<double>")
    def embed(batch: pa.Array) -> pa.Array:
        *feature_params, matrix = broadcast_params.value
        embeddings = _Cells.of(batch, *feature_params).times(matrix) - projected_mean
        embeddings /= np.maximum(
            np.linalg.norm(embeddings, axis=1, keepdims=True), 1e-12
        )
        return pa.array(list(embeddings), pa.list_(pa.float64()))

    featurized = plots.withColumn("slots", array_distinct(hashes))
    return featurized.withColumn("embedding", embed("slots")).drop("slots")


def _compute_feature_stats(hashed_plots: DataFrame) -> list[np.ndarray]:
    """Return the feature IDs, document frequencies, and unweighted sums and sums of squares."""
    value = col("cell")
    entries = hashed_plots.select(
        (size("slots") ** -0.5).alias("cell"), explode("slots").alias("slot")
    )
    feature_stats = entries.groupBy("slot").agg(
        count("*"), F.sum(value), F.sum(value * value)
    )
    return [
        column.to_numpy() for column in feature_stats.toArrow().sort_by("slot").columns
    ]


def _multiply_gram_matrix(
    hashed_plots: DataFrame,
    feature_ids: np.ndarray,
    weights: np.ndarray,
    basis: np.ndarray,
) -> np.ndarray:
    """Compute `X.T @ X @ basis`, where X is the weighted document-term matrix of all plots."""
    broadcast_params = hashed_plots.sparkSession.sparkContext.broadcast(
        (feature_ids, weights, basis)
    )
    component_cols = [f"axis_{i}" for i in range(basis.shape[1])]

    def multiply_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        *feature_params, matrix = broadcast_params.value
        partial_sum = np.zeros_like(matrix)
        for batch in batches:
            doc_term_matrix = _Cells.of(batch["slots"], *feature_params)
            partial_sum += doc_term_matrix.transposed().times(
                doc_term_matrix.times(matrix)
            )
        yield pa.record_batch(
            [np.arange(len(partial_sum)), *partial_sum.T], ["row", *component_cols]
        )

    schema = ", ".join(["row bigint", *(f"{name} double" for name in component_cols)])
    sums = (
        hashed_plots.mapInArrow(multiply_partition, schema)
        .groupBy("row")
        .sum(*component_cols)
        .toArrow()
    )
    broadcast_params.destroy()
    return np.column_stack(sums.sort_by("row").columns[1:])
