"""Film report queries that run on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from recordflow.films.consolidation import consolidate_records
from recordflow.films.identity import cluster_listings
from recordflow.films.rankings import (
    get_top_films_per_decade,
    get_rated_films,
    summarize_by_decade,
)
from recordflow.films.typos import find_similar_titles
from recordflow.sources.folder_table import overwrite_and_read
from recordflow.sources.scratch import new_workspace
from recordflow.sources.tables import read_table


def film_consolidation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidate the record table into one record per film and store the result.

    Rows with more votes take priority, and the others fill in missing values. `conflicts` lists
    the fields with conflicting values across a film's rows.
    """
    return overwrite_and_read(
        consolidate_records(read_table(spark, data_dir, "movies")), new_workspace(spark)
    )


def decade_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize films and ratings by decade and rating band, with subtotals.

    Each film with valid numeric fields is counted once. A null decade or band marks a subtotal.
    """
    return summarize_by_decade(get_rated_films(read_table(spark, data_dir, "movies")))


def top_rated_per_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-rated films of each decade.

    Films with valid numeric fields are deduplicated, keeping the row with the most votes.
    """
    return get_top_films_per_decade(
        get_rated_films(read_table(spark, data_dir, "movies"))
    )


def film_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each listing in the record table and its snapshots to a film cluster.

    Listings match if they differ only in case and whitespace or share a poster, and matches are
    transitive. Posters with more than five listings are treated as placeholders and ignored.
    """
    snapshot_records = read_table(spark, data_dir, "movie_snapshots").drop(
        "snapshot_date"
    )
    return cluster_listings(
        read_table(spark, data_dir, "movies").unionByName(snapshot_records)
    )


def similar_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of films from the same year whose titles differ by a likely typo.

    ASCII case and whitespace are normalized before comparison. `distance` is the edit distance
    (0 or 1). Titles shorter than five characters are excluded.
    """
    return find_similar_titles(read_table(spark, data_dir, "movies"))
