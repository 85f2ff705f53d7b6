"""Learn themes from plots, as a browsing facet for records without a genre.

Films are clustered with k-means on their plot embeddings. With k equal to the number of themes,
k-means tends to split one theme and combine two others. To avoid this, it runs with a larger k,
and the clusters with the lowest merge cost are then merged.
"""

import numpy as np
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, element_at, get, lit, log, size

from recordflow.learning.embedding import with_embedding
from recordflow.learning.features import count_terms, with_plot_terms
from recordflow.operators.groups import deduplicate_films, top_per_group
from recordflow.schemas import FILM_KEY
from recordflow.sources.scratch import materialize

_CLUSTERS_PER_THEME = 3
_TOLERANCE, _NO_STEP_LIMIT = 0.01, 2**31 - 1
_TERMS_PER_LABEL = 5


def assign_themes(records: DataFrame, themes: int = 8, seed: int = 0) -> DataFrame:
    """Return one row per film with its `theme` (1 is the largest) and a `label` of top terms.

    Both are null only if the film's plot has no terms.
    """
    films = materialize(
        with_plot_terms(deduplicate_films(records)).select(*FILM_KEY, "terms")
    )
    null_columns = (
        lit(None).cast("int").alias("theme"),
        lit(None).cast("string").alias("label"),
    )
    unassigned_df = films.filter(size("terms") == 0).select(*FILM_KEY, *null_columns)
    films_with_terms = films.filter(size("terms") > 0)
    if films_with_terms.isEmpty():
        return unassigned_df

    embeddings = materialize(with_embedding(films_with_terms, themes, seed))
    embeddings = embeddings.withColumn("features", array_to_vector("embedding"))
    kmeans = KMeans(
        k=themes * _CLUSTERS_PER_THEME, tol=_TOLERANCE, maxIter=_NO_STEP_LIMIT
    )
    model = kmeans.setSeed(seed).fit(embeddings)
    theme_by_cluster, theme_sizes = _merge_clusters(model, themes)

    theme = get(lit(theme_by_cluster), "prediction")
    assigned_df = model.transform(embeddings).withColumn("theme", theme)
    label = element_at(lit(_labels(assigned_df, theme_sizes)), col("theme")).alias(
        "label"
    )
    return assigned_df.select(*FILM_KEY, "theme", label).union(unassigned_df)


def _merge_clusters(model: KMeansModel, themes: int) -> tuple[list[int], list[int]]:
    """Merge clusters into themes and return each cluster's theme id and each theme's size.

    The norm of a group's vector sum equals its points' total cosine similarity to the centroid.
    The merge cost is the reduction in that norm, so tiny clusters are cheap to merge anywhere.
    """
    centroids = np.array(model.clusterCenters())
    sizes = np.array(model.summary.clusterSizes[: len(centroids)])
    groups = [[cluster] for cluster in range(len(centroids))]
    while len(groups) > themes:
        sums = np.array([sizes[members] @ centroids[members] for members in groups])
        norms = np.linalg.norm(sums, axis=1)
        costs = norms[:, None] + norms - np.linalg.norm(sums[:, None] + sums, axis=2)
        np.fill_diagonal(costs, np.inf)
        target, source = sorted(np.unravel_index(costs.argmin(), costs.shape))
        groups[target] += groups.pop(source)

    groups.sort(key=lambda members: -sizes[members].sum())
    theme_by_cluster = {
        cluster: theme for theme, members in enumerate(groups, 1) for cluster in members
    }
    theme_sizes = [int(sizes[members].sum()) for members in groups]
    return [theme_by_cluster[cluster] for cluster in range(len(centroids))], theme_sizes


def _labels(assigned_df: DataFrame, theme_sizes: list[int]) -> list[str]:
    """Label each theme with the terms that are both frequent and overrepresented in it."""
    count = col("count")
    share = element_at(lit(theme_sizes), col("theme")) / sum(theme_sizes)
    expected = share * F.sum(count).over(Window.partitionBy("term"))
    term_scores = count_terms(assigned_df, "theme").withColumn(
        "typical", count * log(count / expected)
    )
    top_terms = top_per_group(
        term_scores, ["theme"], [desc("typical"), "term"], _TERMS_PER_LABEL
    )
    labels: list[list[str]] = [[] for _ in theme_sizes]
    for theme, _, term in sorted(top_terms.select("theme", "rank", "term").collect()):
        labels[theme - 1].append(term)
    return [" ".join(label) for label in labels]
