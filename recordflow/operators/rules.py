"""Data quality rules: four rule types, and the batch and stream rule sets for film records."""

import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnan,
    lit,
    octet_length,
    regexp_extract,
    when,
)

from recordflow.functions.records import concat_matching_names
from recordflow.session import built_once


@dataclass(frozen=True)
class Rule:
    """A predicate on one column. `complaint` completes the error message 'N rows have ...'."""

    column: str
    holds: Callable[[Column], Column]
    complaint: str

    @built_once
    def kept(self) -> Column:
        """Return a filter for valid rows that supports pushdown. May be null for invalid rows."""
        return self.holds(col(self.column))

    @built_once
    def broken(self) -> Column:
        """Return a violation flag. It is never null, so every row either passes or fails."""
        return ~coalesce(self.kept(), lit(False))


def non_empty(column: str, complaint: str = "") -> Rule:
    """Reject nulls and empty strings. Whitespace-only strings pass."""
    return Rule(column, lambda text: text != "", complaint or f"no {column}")


def in_range(
    column: str,
    low: float | None = None,
    high: float | None = None,
    complaint: str = "",
) -> Rule:
    """Reject nulls, NaN and values outside the inclusive bounds."""

    def predicate(value: Column) -> Column:
        # Spark sorts NaN above every number, so an upper bound already excludes it.
        within_upper_bound = ~isnan(value) if high is None else value <= high
        return within_upper_bound & (value.isNotNull() if low is None else value >= low)

    return Rule(column, predicate, complaint or f"{column} out of range")


def starts_with(column: str, prefix: str, complaint: str = "") -> Rule:
    """Reject strings that don't start with `prefix` (case-sensitive). Nulls pass."""
    complaint = complaint or f"{column} not starting with '{prefix}'"
    return Rule(column, lambda text: text.isNull() | text.startswith(prefix), complaint)


def not_short(column: str, length: int = 10, complaint: str = "") -> Rule:
    """Reject single-line strings of fewer than `length` code points. Nulls pass."""

    def predicate(text: Column) -> Column:
        # A code point is at most four bytes, so longer strings can skip the regex.
        is_short = (octet_length(text) < 4 * length) & text.rlike(
            f"^.{{0,{length - 1}}}$"
        )
        return text.isNull() | ~is_short

    return Rule(column, predicate, complaint or f"a very short {column}")


def single_line_length(text: Column) -> Column:
    """Return the length `not_short` checks, ignoring a trailing newline; null if multiline."""
    return when(text.rlike("^.*+$"), F.length(regexp_extract(text, "^.*+", 0)))


_KINDS = {
    factory.__name__: factory
    for factory in (non_empty, in_range, starts_with, not_short)
}


def rule_from_settings(settings: Mapping) -> Rule:
    """Build a rule from settings such as `{"kind": "in_range", "column": "price", "low": 0}`."""
    kwargs = dict(settings)
    kind = kwargs.pop("kind", None)
    if kind not in _KINDS:
        raise ValueError(
            f"Unknown kind of rule {kind!r}; choose from {', '.join(_KINDS)}"
        )
    return _KINDS[kind](**kwargs)


def passes_all_rules(rules: Sequence[Rule]) -> Column:
    return reduce(operator.and_, (rule.kept() for rule in rules), lit(True))


def violates_any_rule(rules: Sequence[Rule]) -> Column:
    return reduce(operator.or_, [rule.broken() for rule in rules] or [lit(False)])


def broken_count(rules: Sequence[Rule]) -> Column:
    return sum((rule.broken().cast("int") for rule in rules), lit(0))


def failing_columns(rules: Sequence[Rule]) -> Column:
    """Return the comma-separated names of a row's columns that violate a rule, in rule order."""
    columns = dict.fromkeys(rule.column for rule in rules)
    return concat_matching_names(
        {c: violates_any_rule([r for r in rules if r.column == c]) for c in columns}
    )


# Inclusive range of valid release years.
FIRST_YEAR, LAST_YEAR = 1900, 2025


def batch_rules(last_year: int = LAST_YEAR) -> tuple[Rule, ...]:
    """Return the batch quality gate rules, for unfilled records. Image and plot are nullable."""
    return (
        non_empty("title", "null or empty titles"),
        in_range("rating", 0, 10, "invalid ratings"),
        in_range("year", FIRST_YEAR, last_year, "invalid years"),
        in_range("vote_count", 0, None, "invalid vote counts"),
        starts_with("image", "http", "invalid image URLs"),
        not_short("plot", 10, "very short plot descriptions"),
    )


def stream_rules(last_year: int = LAST_YEAR) -> tuple[Rule, ...]:
    """Return the stream rules, run after `fill_missing`: null titles pass, null ratings fail."""
    return (
        non_empty("title"),
        in_range("year", FIRST_YEAR, last_year),
        in_range("rating", 1, 10),
        in_range("vote_count", 0),
        non_empty("plot"),
        non_empty("image"),
    )


BATCH_RULES = batch_rules()
STREAM_RULES = stream_rules()
