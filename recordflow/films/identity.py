"""Entity resolution for records with no primary key: cluster listings of the same film."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, trim

from recordflow.functions.records import UNKNOWN_TITLE
from recordflow.functions.text import normalize_title
from recordflow.operators.components import connected_components
from recordflow.operators.groups import top_per_group
from recordflow.operators.skew import lookup
from recordflow.schemas import FILM_KEY
from recordflow.sources.scratch import materialize


def cluster_listings(records: DataFrame, max_listings_per_poster: int = 5) -> DataFrame:
    """Cluster distinct (title, year) listings and label each cluster with its minimum listing.

    Listings are linked if they differ only in case and whitespace, or share a non-placeholder
    poster. Title variants normalize to the same graph node and need no edges, so only the few
    listings with a shared poster take part in the connected components search.
    """
    has_title_and_year = col("year").isNotNull() & (trim("title") != "")
    valid_records = records.filter(has_title_and_year & (col("title") != UNKNOWN_TITLE))
    node = struct(normalize_title(col("title")).alias("title"), "year")
    posters = materialize(
        valid_records.select(*FILM_KEY, "image").distinct().withColumn("node", node)
    )

    components = connected_components(
        _build_poster_edges(posters, max_listings_per_poster)
    )
    listings = lookup(
        posters.drop("image").distinct(), components, ["node"], spread_by=["title"]
    )
    members = materialize(
        listings.select(*FILM_KEY, coalesce("component", "node").alias("cluster"))
    )
    canonical_listing = F.min(struct(*FILM_KEY))
    clusters = members.groupBy("cluster").agg(
        canonical_listing["title"].alias("cluster_title"),
        canonical_listing["year"].alias("cluster_year"),
        count("*").alias("cluster_size"),
    )
    # Most clusters are singletons and can be excluded from the lookup table.
    labeled = lookup(
        members, clusters.filter(col("cluster_size") > 1), ["cluster"], FILM_KEY
    )
    return labeled.select(
        *FILM_KEY,
        coalesce("cluster_title", "title").alias("cluster_title"),
        coalesce("cluster_year", "year").alias("cluster_year"),
        coalesce("cluster_size", lit(1)).alias("cluster_size"),
    )


def _build_poster_edges(posters: DataFrame, max_listings: int) -> DataFrame:
    """Build an edge from each listing to the minimum listing with the same non-placeholder poster.

    A poster with more than `max_listings` listings is a placeholder, so at most `max_listings + 1`
    rows per poster are needed to detect one.
    """
    with_image = posters.filter(col("image") != "")
    capped_listings = top_per_group(with_image, ["image"], FILM_KEY, max_listings + 1)
    poster_window = Window.partitionBy("image")
    edges = capped_listings.select(
        "node",
        F.min("node").over(poster_window).alias("other"),
        count("*").over(poster_window).alias("count"),
    )
    return edges.filter(col("count") <= max_listings).drop("count")
