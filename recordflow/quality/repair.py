"""Repair of rows that would fail the quality gate, using values from earlier snapshots."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id, struct, when

from recordflow.functions.records import has_film_key, concat_matching_names
from recordflow.operators.rules import (
    BATCH_RULES,
    Rule,
    violates_any_rule,
    failing_columns,
    passes_all_rules,
)
from recordflow.operators.skew import lookup
from recordflow.schemas import FILM_KEY, RECORD_FIELDS
from recordflow.sources.scratch import materialize

# Title and year form the join key, so they can't be repaired by lookup.
_REPAIRABLE_FIELDS = ("rating", "vote_count", "image", "plot")


def repair_records(
    records: DataFrame, snapshots: DataFrame, rules: Sequence[Rule] = BATCH_RULES
) -> DataFrame:
    """Return all records, replacing each invalid field with the film's latest valid value, if any.

    `mended_fields` lists the repaired fields, and `broken_rules` lists the remaining violations.
    Only invalid rows are joined; valid rows pass through unchanged.
    """
    rules_by_field = {
        field: [rule for rule in rules if rule.column == field]
        for field in _REPAIRABLE_FIELDS
    }
    # Duplicate rows are otherwise identical, so add a unique ID to salt the join with.
    invalid_with_id = records.filter(violates_any_rule(rules)).withColumn(
        "copy", monotonically_increasing_id()
    )
    invalid_df = materialize(invalid_with_id)
    latest_values = _latest_valid_values(snapshots, rules_by_field)
    lookup_df = latest_values.join(
        invalid_df.select(*FILM_KEY).distinct(), list(FILM_KEY)
    )

    can_repair = {
        f: violates_any_rule(rules_by_field[f]) & col(f"sound_{f}").isNotNull()
        for f in _REPAIRABLE_FIELDS
    }
    repaired_columns = {
        f: when(can_repair[f], col(f"sound_{f}")).otherwise(col(f))
        for f in _REPAIRABLE_FIELDS
    }
    repaired_df = (
        lookup(invalid_df, lookup_df, FILM_KEY, spread_by=["copy"])
        .withColumns(
            {**repaired_columns, "mended_fields": concat_matching_names(can_repair)}
        )
        .select(
            *RECORD_FIELDS,
            "mended_fields",
            failing_columns(rules).alias("broken_rules"),
        )
    )
    valid_df = records.filter(passes_all_rules(rules)).select(
        *RECORD_FIELDS, lit(""), lit("")
    )
    return repaired_df.union(valid_df)


def _latest_valid_values(
    snapshots: DataFrame, rules_by_field: dict[str, list[Rule]]
) -> DataFrame:
    """Return the latest valid value per film and field, breaking ties by the greatest value."""
    aggregations = []
    for field, rules in rules_by_field.items():
        is_valid = passes_all_rules(rules) & col(field).isNotNull()
        dated_value = when(is_valid, struct("snapshot_date", field))
        aggregations.append(F.max(dated_value)[field].alias(f"sound_{field}"))
    return snapshots.filter(has_film_key()).groupBy(*FILM_KEY).agg(*aggregations)
