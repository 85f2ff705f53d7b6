"""Prevent expensive expressions from being evaluated more than once per row."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline_outer, struct


def with_columns_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns like `withColumns`, but evaluate them once through a single-row generator.

    Catalyst pushes a filter below a projection by inlining the projected expression, so six
    predicates on a parsed record would parse it seven times. A generator prevents this, while
    filters on the other columns are still pushed down to the scan.
    """
    columns_struct = struct(*(value.alias(name) for name, value in columns.items()))
    return df.select("*", inline_outer(array(columns_struct)))
