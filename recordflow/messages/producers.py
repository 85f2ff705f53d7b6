"""Payload schema profiling and per-producer data quality metrics."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    broadcast,
    coalesce,
    col,
    count_if,
    element_at,
    from_json,
    greatest,
    inline,
    least,
    lit,
    map_keys,
    map_values,
    regexp_replace,
    reverse,
    sha2,
    sqrt,
    struct,
    substr,
    substring,
    transform,
    try_divide,
    unhex,
    when,
)

from recordflow.functions.times import to_micros, micros_between
from recordflow.operators.codec import decode_messages
from recordflow.operators.rules import STREAM_RULES
from recordflow.operators.validation import validate_records
from recordflow.quality.rule_reports import rule_report
from recordflow.schemas import RECORD_FIELDS
from recordflow.sources.scratch import materialize

# Also match unterminated strings; otherwise the search would restart at each quote inside them.
_JSON_STRING = r'(?s)"((?:[^"\\]++|\\.)*+"?)'


def profile_schema(messages: DataFrame) -> DataFrame:
    """Count messages per top-level key and JSON type, including fields decoding ignores or nulls.

    Payloads that aren't JSON objects are counted under the key '' and the type 'unreadable'. Nearly
    all messages share a few schemas, so counts are aggregated by schema before exploding fields.
    """
    grouped_by_schema = _with_shape(messages).groupBy("keys", "initials")
    schema_counts = grouped_by_schema.agg(
        F.count("*").alias("messages"),
        F.min("received_at").alias("first_seen"),
        F.max("received_at").alias("last_seen"),
    )
    unreadable = array(
        struct(lit("").alias("field"), lit("unreadable").alias("json_type"))
    )
    field_types = transform(array_distinct("keys"), _describe_last_value)
    fields = schema_counts.select("*", inline(coalesce(field_types, unreadable)))
    return fields.groupBy("field", "json_type").agg(
        col("field").isin(*RECORD_FIELDS).alias("known"),
        F.sum("messages").alias("messages"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )


def _with_shape(messages: DataFrame) -> DataFrame:
    """Add each payload's `keys` and the first character of each value (`initials`).

    Both arrays are in reverse payload order, and duplicate keys are preserved.
    """
    # Prefix all strings, including keys, with 's' so 12 and "12" still differ when parsed as text.
    prefixed_json = regexp_replace(col("value").cast("string"), _JSON_STRING, '"s$1')
    parsed_df = messages.withColumn(
        "members", from_json(prefixed_json, "map<string,string>")
    )
    first_chars = transform(map_values("members"), lambda value: substring(value, 1, 1))
    return parsed_df.withColumns(
        {"keys": reverse(map_keys("members")), "initials": reverse(first_chars)}
    )


def _describe_last_value(marked_key: Column) -> Column:
    first_char = element_at("initials", array_position("keys", marked_key).cast("int"))
    json_type = (
        when(first_char.isNull(), "null")
        .when(first_char == "s", "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )
    return struct(
        substr(marked_key, lit(2)).alias("field"), json_type.alias("json_type")
    )


def build_producer_scorecard(
    messages: DataFrame, late_after: timedelta = timedelta(minutes=10)
) -> DataFrame:
    """Count invalid, blank, duplicate and late messages per producer.

    Duplicates are detected by SHA-256 digest, which shuffles 32 bytes instead of the full payload.
    """
    is_blank = least(*(col(name).isNull() for name in RECORD_FIELDS))
    validated_df = validate_records(
        decode_messages(messages).withColumn("is_blank", is_blank)
    )
    delay_micros = micros_between("sent_at", "received_at")
    counts = {
        "messages": F.count("*"),
        "invalid": count_if(~col("is_valid")),
        "blank": count_if("is_blank"),
        "repeats": greatest(F.count("digest") - 1, lit(0)),
        "late": count_if(delay_micros > to_micros(late_after)),
        "clock_ahead": count_if(delay_micros < 0),
    }
    return (
        validated_df.withColumn("digest", unhex(sha2("value", 256)))
        .groupBy("producer", "digest")
        .agg(*(count.alias(name) for name, count in counts.items()))
        .groupBy("producer")
        .agg(*(F.sum(name).alias(name) for name in counts))
        .withColumn("invalid_share", col("invalid") / col("messages"))
    )


def compare_failure_rates(validated_df: DataFrame) -> DataFrame:
    """Compare each producer's failure rate per failing field with that of all other producers.

    `z_score` is the two-proportion z-test statistic. A score above about 4 indicates a
    producer-specific problem; a score near 0 points to the shared upstream source.
    """
    counts = materialize(rule_report(validated_df, STREAM_RULES, by=["producer"]))
    # One row per rule, so the totals are small enough to broadcast.
    totals = counts.groupBy("rule").agg(
        F.sum("total_rows").alias("all_rows"),
        F.sum("failing_rows").alias("all_failing"),
    )
    producer_rows = col("total_rows")
    producer_failures = col("failing_rows")
    other_rows = col("all_rows") - producer_rows
    pooled_rate = col("all_failing") / col("all_rows")
    producer_rate = producer_failures / producer_rows
    other_rate = try_divide(col("all_failing") - producer_failures, other_rows)
    variance = (
        pooled_rate
        * (1 - pooled_rate)
        * (1 / producer_rows + try_divide(lit(1), other_rows))
    )
    return (
        counts.filter(producer_failures > 0)
        .join(broadcast(totals), "rule")
        .select(
            "producer",
            col("rule").alias("field"),
            producer_rows.alias("messages"),
            producer_failures.alias("failing"),
            producer_rate.alias("failing_share"),
            other_rate.alias("others_share"),
            try_divide(producer_rate - other_rate, sqrt(variance)).alias("z_score"),
        )
    )
