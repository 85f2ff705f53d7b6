"""Column profiling, as a basis for defining data quality rules."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    isnan,
    length,
    lit,
    nullif,
    stack,
    try_divide,
    when,
)
from pyspark.sql.types import NumericType, StructField

from recordflow.functions.text import url_host, url_scheme
from recordflow.operators.rules import BATCH_RULES
from recordflow.sources.literals import literal_rows


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's missing and distinct counts, top value frequency, min, max and mean.

    Numeric columns are cast to double. All others are cast to string and measured by length.
    Values are pre-aggregated, so all columns share one scan and duplicates aren't shuffled.
    """
    stack_args = [expr for field in df.schema for expr in _profile_cell(field)]
    stacked = stack(lit(len(df.columns)), *stack_args).alias(
        "column_name", "text", "number"
    )
    value_counts = df.select(stacked).groupBy("column_name", "text", "number").count()
    # Add a zero-count null per column so every column is reported, even for an empty table.
    placeholders = [(name, None, None, 0) for name in df.columns]
    value_counts = value_counts.union(
        literal_rows(df.sparkSession, value_counts.schema, placeholders)
    )

    count = col("count")
    text = col("text")
    number = col("number")
    is_empty = text.eqNullSafe("") | isnan(number)
    measure = when(~is_empty, coalesce(number, length(text)))

    def count_when(condition: Column) -> Column:
        return when(condition, count).otherwise(0)

    non_missing_count = count_when(measure.isNotNull())
    return value_counts.groupBy("column_name").agg(
        F.sum(count).alias("total_rows"),
        F.sum(count_when(text.isNull() & number.isNull())).alias("null_rows"),
        F.sum(count_when(is_empty)).alias("empty_rows"),
        F.count(measure).alias("distinct_values"),
        F.max(non_missing_count).alias("top_count"),
        F.min(measure).alias("min_value"),
        F.max(measure).alias("max_value"),
        try_divide(F.sum(measure * count), F.sum(non_missing_count)).alias(
            "mean_value"
        ),
    )


def _profile_cell(field: StructField) -> tuple[Column, Column, Column]:
    value, null = col(field.name), lit(None)
    text, number = (
        (null, value) if isinstance(field.dataType, NumericType) else (value, null)
    )
    return lit(field.name), text.cast("string"), number.cast("double")


def audit_image_hosts(records: DataFrame) -> DataFrame:
    """Count posters, image rule violations and images shared across titles, per scheme and host."""
    title = nullif("title", lit(""))
    images = (
        records.filter(col("image").isNotNull())
        .groupBy("image")
        .agg(
            F.count("*").alias("rows"),
            (F.min(title) != F.max(title)).alias("is_shared"),
        )
    )
    (image_rule,) = (rule for rule in BATCH_RULES if rule.column == "image")
    image = col("image")
    return images.groupBy(
        url_scheme(image).alias("scheme"), url_host(image).alias("host")
    ).agg(
        F.sum("rows").alias("row_count"),
        F.count("*").alias("distinct_images"),
        F.sum(when(image_rule.broken(), col("rows")).otherwise(0)).alias(
            "failing_rows"
        ),
        count_if("is_shared").alias("shared_images"),
    )
