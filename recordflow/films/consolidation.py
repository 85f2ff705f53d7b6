"""Merge each film's rows into a single record."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from recordflow.functions.records import has_film_key, concat_matching_names
from recordflow.operators.groups import DEDUP_ORDER
from recordflow.schemas import FILM_KEY, RECORD_FIELDS


def consolidate_records(records: DataFrame) -> DataFrame:
    """Merge rows per film, taking each field from the highest-priority row with a valid value.

    `conflicts` lists the fields with conflicting values. Runs as a single aggregation.
    """
    validity_checks = {
        "image": col("image") != "",
        "rating": col("rating").between(0, 10),
        "vote_count": col("vote_count") >= 0,
        "plot": col("plot") != "",
    }

    def select_best_value(name: str) -> Column:
        # Omit later sort columns: they only break ties between equal values of this field.
        sort_key = struct(*DEDUP_ORDER[: DEDUP_ORDER.index(name) + 1])
        return F.max(when(col(name).isNotNull(), sort_key))[name].alias(name)

    conflicts = concat_matching_names(
        {name: F.min(name) != F.max(name) for name in validity_checks}
    )
    return (
        records.filter(has_film_key())
        .withColumns(
            {
                name: when(is_valid, col(name))
                for name, is_valid in validity_checks.items()
            }
        )
        .groupBy(*FILM_KEY)
        .agg(
            *map(select_best_value, validity_checks),
            count("*").alias("row_count"),
            conflicts.alias("conflicts")
        )
        .select(*RECORD_FIELDS, "row_count", "conflicts")
    )
