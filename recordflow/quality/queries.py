"""Data quality report entry points. Each reads its tables from a data directory."""

import json
from collections.abc import Mapping, Sequence
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from recordflow.operators.rules import rule_from_settings
from recordflow.quality.drift import daily_rating_drift
from recordflow.quality.profiles import audit_image_hosts, profile_columns
from recordflow.quality.repair import repair_records
from recordflow.quality.rule_reports import (
    check_tables,
    compare_rule_sets,
    daily_trend,
    rule_report,
    split_by_rules,
)
from recordflow.quality.suggestions import suggest_rules, evaluate_suggested_rules
from recordflow.session import run_concurrently
from recordflow.sources.folder_table import overwrite_and_read
from recordflow.sources.scratch import new_workspace
from recordflow.sources.tables import read_table


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows of the record table that violate each batch rule.

    Returns one row per rule. `only_rows` counts the rows that violate no other rule and would
    become valid if this field alone were fixed.
    """
    return rule_report(read_table(spark, data_dir, "movies"))


def quality_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return the rows of the record table that fail the quality gate.

    Each row keeps its fields and lists its violations in `broken_rules`. Valid rows are written to
    a separate clean table.
    """
    workspace = new_workspace(spark)
    valid_df, invalid_df = split_by_rules(read_table(spark, data_dir, "movies"))
    _, quarantined_df = run_concurrently(
        spark,
        lambda: overwrite_and_read(valid_df, f"{workspace}/clean"),
        lambda: overwrite_and_read(invalid_df, f"{workspace}/quarantine"),
    )
    return quarantined_df


def repair_from_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the record table with invalid fields replaced by their latest valid snapshot value.

    No rows are dropped. `mended_fields` lists the repaired fields, and `broken_rules` lists the
    violations that still need manual review.
    """
    snapshots = read_table(spark, data_dir, "movie_snapshots")
    return repair_records(read_table(spark, data_dir, "movies"), snapshots)


def suggested_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer rules from the daily snapshots and count the current rows that would violate them.

    Each rule holds for at least 99% of the snapshot rows. `settings` is the rule as JSON, in the
    format that `rules_on_any_table` accepts.
    """
    snapshots = read_table(spark, data_dir, "movie_snapshots")
    return evaluate_suggested_rules(
        read_table(spark, data_dir, "movies"), suggest_rules(snapshots)
    )


def rule_set_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the batch quality gate and the stream filter on the same records.

    Returns one row per combination of failing fields, which explains why the two indexes contain
    different records.
    """
    return compare_rule_sets(read_table(spark, data_dir, "movies"))


def quality_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each batch rule's failures across the daily snapshots.

    Returns one row per date and rule. `state` is 'broke', 'failing', 'recovered' or 'clean',
    relative to the previous available snapshot.
    """
    return daily_trend(read_table(spark, data_dir, "movie_snapshots"))


def rules_on_any_table(
    spark: SparkSession,
    data_dir: str,
    settings: Mapping[str, Sequence[Mapping]] | None = None,
) -> DataFrame:
    """Count failing rows per table and rule in `settings`, which defaults to `table_rules.json`."""
    if settings is None:
        settings = json.loads(
            (files(__package__) / "table_rules.json").read_text("utf-8")
        )
    tables = {
        name: (
            read_table(spark, data_dir, name),
            [rule_from_settings(rule) for rule in rules],
        )
        for name, rules in settings.items()
    }
    return check_tables(tables)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the missing values, range and skew of each column of the record table.

    Empty strings and NaN count as `empty_rows` and, like nulls, are excluded from the value
    statistics. Strings are measured by length.
    """
    return profile_columns(read_table(spark, data_dir, "movies"))


def image_host_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize poster URLs by scheme and host, including rule violations and reused images.

    Non-URL values are grouped under an empty scheme and host. An image is shared if it appears
    with multiple titles, as placeholders do.
    """
    return audit_image_hosts(read_table(spark, data_dir, "movies"))


def rating_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift in the rating distribution between consecutive daily snapshots.

    `distance` ranges from 0 for identical distributions to 1 for non-overlapping ones. Only
    ratings that pass the range rule are included.
    """
    return daily_rating_drift(read_table(spark, data_dir, "movie_snapshots"))
