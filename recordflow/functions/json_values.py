"""JSON serialization, and parsing of single JSON values with stricter typing than a cast."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    lit,
    regexp_replace,
    schema_of_variant,
    size,
    struct,
    substring_index,
    to_json,
    transform,
    when,
)

# Corrupt record field, set by Spark's JSON parser when the input doesn't fully match the schema.
MISMATCH_FIELD = "_mismatch"

_END_MARKER = "_end_of_text"
# Captures the text before the next number outside a string literal, then the number itself.
_NEXT_NUMBER = (
    r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++|-(?![0-9]))*+)(-?[0-9][0-9.eE+-]*+)'
)
# A Unicode noncharacter, reserved for internal use.
_NUMBER_MARKER = "\ufdd0"
_QUOTED_INTEGER = r"\A-?[0-9]+\z"
_QUOTED_DECIMAL = r"\A-?[0-9]+(\.[0-9]+)?\z"


def to_json_with_nulls(fields: Sequence[Column | str]) -> Column:
    return to_json(struct(*fields), {"ignoreNullFields": "false"})


def to_json_without_nulls(fields: Sequence[Column | str]) -> Column:
    return to_json(struct(*fields), {"ignoreNullFields": "true"})


def parse_object(text: Column, fields: str, **options: str) -> Column:
    """Parse a JSON object, adding a `MISMATCH_FIELD` that is null if it matches the schema."""
    return from_json(
        text,
        f"{fields}, {MISMATCH_FIELD} string",
        {"columnNameOfCorruptRecord": MISMATCH_FIELD, **options},
    )


def is_json(text: Column) -> Column:
    """Check whether the text is exactly one complete JSON value.

    `from_json` ignores anything after the first value, so the text is wrapped in an array with a
    trailing sentinel. The sentinel is the second element only if the text is a single value.
    """
    wrapped = concat(lit("["), text, lit(f',"{_END_MARKER}"]'))
    values = from_json(wrapped, "array<string>", {"allowSingleQuotes": "false"})
    return get(values, 1).eqNullSafe(_END_MARKER)


def parse_strict(text: Column, data_type: str) -> Column:
    """Parse a single JSON value, returning null unless it is valid and fully matches `data_type`.

    Parses only once, using the same sentinel technique as `is_json`.
    """
    wrapped = concat(lit('{"values":['), text, lit(f'],"{_END_MARKER}":true}}'))
    strict_options = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    parsed = parse_object(
        wrapped, f"values array<{data_type}>, {_END_MARKER} boolean", **strict_options
    )

    def extract_single_value(result: Column) -> Column:
        is_valid = (
            result[MISMATCH_FIELD].isNull()
            & result[_END_MARKER]
            & (size(result["values"]) == 1)
        )
        return when(is_valid, result["values"][0])

    # Bind the result to a lambda variable to avoid reparsing the text for each condition.
    return transform(array(parsed), extract_single_value)[0]


def protect_numbers(text: Column) -> Column:
    """Encode JSON numbers as marker-prefixed strings so that parsing preserves their formatting."""
    return regexp_replace(text, _NEXT_NUMBER, f'$1"{_NUMBER_MARKER}$2"')


def restore_numbers(value: Column) -> Column:
    """Undo `protect_numbers` in the text of a parsed number, array or object."""
    return regexp_replace(value, f'"?{_NUMBER_MARKER}([0-9.eE+-]+)"?', "$1")


def is_integer(variant: Column) -> Column:
    """Check whether a JSON value is an integer literal with no quotes, fraction or exponent."""
    return schema_of_variant(variant) == "BIGINT"


def is_number(variant: Column) -> Column:
    return substring_index(schema_of_variant(variant), "(", 1).isin(
        "BIGINT", "DECIMAL", "DOUBLE"
    )


def convert_to_int(variant: Column) -> Column:
    """Cast a number or quoted integer to int, truncating toward zero.

    Returns null for any other value or on 32-bit overflow.
    """
    return _cast_variant(variant, _QUOTED_INTEGER, "int")


def convert_to_fraction(variant: Column, data_type: str = "double") -> Column:
    """Cast a number or quoted decimal to `data_type`, returning null for any other value."""
    return _cast_variant(variant, _QUOTED_DECIMAL, data_type)


def _cast_variant(variant: Column, quoted_pattern: str, data_type: str) -> Column:
    is_castable = is_number(variant) | variant.cast("string").rlike(quoted_pattern)
    return when(is_castable, variant.try_cast(data_type))
