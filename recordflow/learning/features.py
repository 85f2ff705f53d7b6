"""Binary bag-of-words features for plots."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, coalesce, explode, lit

from recordflow.functions.text import terms


def with_plot_terms(df: DataFrame) -> DataFrame:
    """Add a `terms` array with the distinct terms of the full plot, empty if the plot is null."""
    return df.withColumn("terms", array_distinct(terms(coalesce("plot", lit("")))))


def count_terms(df: DataFrame, *group_cols: str) -> DataFrame:
    """Count the rows containing each `term`, optionally also grouped by `group_cols`."""
    return (
        df.select(explode("terms").alias("term"), *group_cols)
        .groupBy("term", *group_cols)
        .count()
    )
