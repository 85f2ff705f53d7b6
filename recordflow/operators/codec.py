"""Encode and decode records as JSON. Topic messages keep null fields; index documents omit them."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    contains,
    current_timestamp,
    from_json,
    lit,
    substring,
    when,
)
from pyspark.sql.types import (
    FractionalType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from recordflow.functions.json_values import (
    MISMATCH_FIELD,
    is_integer,
    is_json,
    is_number,
    to_json_with_nulls,
    to_json_without_nulls,
    parse_object,
    protect_numbers,
    restore_numbers,
)
from recordflow.operators.projection import with_columns_once
from recordflow.schemas import (
    DOCUMENT_BODY,
    DOCUMENT_FIELDS,
    RECORD,
    RECORD_FIELDS,
    STREAM_RECORD,
)
from recordflow.session import built_once

# JSON has no literals for non-finite numbers, so writers emit them as these strings.
_QUOTED_NUMBERS = ("NaN", "Infinity", "-Infinity")
# Matches text that the parser may have reserialized: a normalized number, an array or an object.
_RESERIALIZED_PATTERN = (
    r'\A(?:[\[{]|(?:0|-?[0-9]+\.[0-9]+(?:E-?[0-9]+)?|"?-?Infinity"?)\z)'
)


def encode_messages(
    records: DataFrame, key_columns: Sequence[str] = (), sent_at: str | None = None
) -> DataFrame:
    """Serialize each record to a UTF-8 JSON `value`, with an optional JSON `key` and `sent_at`."""
    message_fields = (
        {"key": key_columns, "value": RECORD_FIELDS}
        if key_columns
        else {"value": RECORD_FIELDS}
    )
    return records.select(
        *(
            to_json_with_nulls(fields).cast("binary").alias(name)
            for name, fields in message_fields.items()
        ),
        *([col(sent_at).alias("sent_at")] if sent_at else []),
    )


def decode_messages(messages: DataFrame, schema: str = STREAM_RECORD) -> DataFrame:
    """Parse each message's JSON `value` and add the record fields as columns."""
    return decode_json(messages, "value", schema)


def decode_keyed_records(messages: DataFrame, key_schema: str) -> DataFrame:
    """Return only the parsed `key` and record fields of each message, with the rating as sent."""
    decoded = decode_messages(decode_json(messages, "key", key_schema), RECORD)
    return decoded.drop(*messages.columns)


def encode_documents(
    records: DataFrame, doc_id: Column, lineage_columns: Sequence[str] = ()
) -> DataFrame:
    """Encode each record and its decade as a document, with `lineage_columns` beside the body."""
    return records.select(
        doc_id.alias("doc_id"),
        current_timestamp().alias("indexed_at"),
        to_json_without_nulls(DOCUMENT_FIELDS).alias("body"),
        *lineage_columns,
    )


def decode_documents(documents: DataFrame, schema: str = DOCUMENT_BODY) -> DataFrame:
    """Parse each document's JSON `body` and add the record fields and decade as columns."""
    return decode_json(documents, "body", schema)


def decode_json(df: DataFrame, column: str, schema: str) -> DataFrame:
    """Add a flat JSON object's fields as columns. Bad input never drops a row or fails the job.

    Text that isn't a JSON object yields all nulls, and a type mismatch nulls only that field.
    Duplicate keys use the last value, and numbers in string fields keep their original formatting.
    The few rows where Spark's typed parser behaves differently are parsed again.
    """
    parse_steps, field_exprs = _decoding_columns(column, schema)
    for step in parse_steps:
        df = df.withColumns(step)
    return with_columns_once(df, **field_exprs).drop("_typed", "_reread", "_verbatim")


@built_once
def _decoding_columns(column: str, schema: str) -> tuple[list[dict], dict[str, Column]]:
    """Build the typed and fallback parse steps, and the field expressions that read from them."""
    text = col(column).cast("string")
    fields = StructType.fromDDL(schema).fields
    typed = col("_typed")
    reparsed = col("_reread")
    verbatim = col("_verbatim")
    typed_is_valid = typed[MISMATCH_FIELD].isNull()
    maybe_reserialized = lit(False)
    field_exprs = {}
    for field in fields:
        if isinstance(field.dataType, FractionalType):
            # Recheck infinite values, since the typed parser also accepts strings like "+INF".
            typed_is_valid &= ~F.abs(typed[field.name]).eqNullSafe(math.inf)
    for field in fields:
        fallback = _cast_if_well_typed(reparsed[field.name], field)
        value = field_exprs[field.name] = when(
            typed_is_valid, typed[field.name]
        ).otherwise(fallback)
        if field.dataType == StringType():
            maybe_reserialized |= _looks_reserialized(value)
            was_reserialized = verbatim[field.name] != value
            restored = restore_numbers(verbatim[field.name])
            field_exprs[field.name] = when(was_reserialized, restored).otherwise(value)

    fallback_schema = ", ".join(
        f"{field.name} {_fallback_type(field)}" for field in fields
    )
    return [
        {"_typed": parse_object(text, schema)},
        {
            "_reread": when(
                ~typed_is_valid & is_json(text), from_json(text, fallback_schema)
            )
        },
        {
            "_verbatim": when(
                maybe_reserialized, from_json(protect_numbers(text), fallback_schema)
            )
        },
    ], field_exprs


def _looks_reserialized(text: Column) -> Column:
    """Check whether the parser may have reserialized the text.

    Testing the first character rules out nearly all values without decoding the rest.
    """
    return contains(lit('-0123456789[{"I'), substring(text, 1, 1)) & text.rlike(
        _RESERIALIZED_PATTERN
    )


def _fallback_type(field: StructField) -> str:
    return "string" if field.dataType == StringType() else "variant"


def _cast_if_well_typed(value: Column, field: StructField) -> Column:
    if field.dataType == StringType():
        return value
    if field.dataType == IntegerType():
        well_typed = is_integer(value)
    else:
        well_typed = is_number(value) | value.cast("string").isin(*_QUOTED_NUMBERS)
    return when(well_typed, value.try_cast(field.dataType))
