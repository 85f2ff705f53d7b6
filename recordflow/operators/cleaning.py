"""Fill missing values and derive the decade column."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from recordflow.functions.records import (
    MISSING_RATING,
    UNKNOWN_TITLE,
    decade,
    is_missing_number,
)


def with_decade(records: DataFrame) -> DataFrame:
    return records.withColumn("decade", decade())


def fill_missing(records: DataFrame) -> DataFrame:
    """Fill null titles and null or NaN ratings with defaults. Empty titles are left unchanged."""
    return records.fillna({"title": UNKNOWN_TITLE, "rating": MISSING_RATING})


def clean_and_flag(records: DataFrame) -> DataFrame:
    """Fill missing values, flag them in `title_filled` and `rating_filled`, and add `decade`."""
    fill_flags = {
        "title_filled": col("title").isNull(),
        "rating_filled": is_missing_number(col("rating")),
    }
    return fill_missing(with_decade(records).withColumns(fill_flags))
