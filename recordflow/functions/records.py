"""Column expressions over the six record fields."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import col, concat_ws, isnan, when

# Fill values for missing titles and ratings.
UNKNOWN_TITLE = "Unknown"
MISSING_RATING = 0.0


def decade(year_col: str = "year") -> Column:
    """Truncate the year toward zero to a multiple of ten, e.g. 1999 to 1990 and -15 to -10."""
    return (col(year_col) / 10).cast("int") * 10


def is_missing_number(value: Column) -> Column:
    return value.isNull() | isnan(value)


def has_film_key() -> Column:
    """Check for a non-empty title and a year, the natural key used because records have no ID."""
    return (col("title") != "") & col("year").isNotNull()


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the true conditions in order, or '' if there are none."""
    return concat_ws(
        ",", *(when(condition, name) for name, condition in conditions.items())
    )
