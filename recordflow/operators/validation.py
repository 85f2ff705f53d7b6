"""Message validation for the streaming job. Works on both streams and batch reads of a topic."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if

from recordflow.operators.cleaning import fill_missing, with_decade
from recordflow.operators.codec import decode_messages
from recordflow.operators.rules import (
    STREAM_RULES,
    Rule,
    violates_any_rule,
    failing_columns,
)


def validate_records(
    records: DataFrame, rules: Sequence[Rule] = STREAM_RULES
) -> DataFrame:
    """Fill missing values; add `decade`, `is_valid` and `reasons` (failing fields, '' if valid)."""
    filled_df = with_decade(fill_missing(records))
    return filled_df.withColumns(
        {"is_valid": ~violates_any_rule(rules), "reasons": failing_columns(rules)}
    )


def validate_messages(
    messages: DataFrame, rules: Sequence[Rule] = STREAM_RULES
) -> DataFrame:
    return validate_records(decode_messages(messages), rules)


def valid_messages(
    messages: DataFrame, rules: Sequence[Rule] = STREAM_RULES
) -> DataFrame:
    return (
        validate_messages(messages, rules)
        .filter("is_valid")
        .drop("is_valid", "reasons")
    )


def validity_counts(validated_df: DataFrame) -> DataFrame:
    """Return a single row with the `valid` and `invalid` record counts."""
    is_valid = col("is_valid")
    return validated_df.agg(
        count_if(is_valid).alias("valid"), count_if(~is_valid).alias("invalid")
    )
