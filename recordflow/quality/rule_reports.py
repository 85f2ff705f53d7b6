"""Rule violation reports. Each report evaluates all of its rules in a single scan."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    count,
    count_if,
    inline,
    lag,
    lit,
    struct,
    when,
)

from recordflow.operators.cleaning import fill_missing
from recordflow.operators.rules import (
    BATCH_RULES,
    STREAM_RULES,
    Rule,
    violates_any_rule,
    failing_columns,
    broken_count,
    passes_all_rules,
)


def rule_report(
    df: DataFrame, rules: Sequence[Rule] = BATCH_RULES, by: Sequence[str] = ()
) -> DataFrame:
    """Count violations per rule and `by` group. `only_rows` counts rows failing only that rule."""
    rules_by_flag = {f"_broken_{index}": rule for index, rule in enumerate(rules)}
    flagged_df = df.select(
        *by, *(rule.broken().alias(flag) for flag, rule in rules_by_flag.items())
    )
    has_one_violation = sum(col(flag).cast("int") for flag in rules_by_flag) == 1
    rule_stats = [
        struct(
            lit(rule.column).alias("rule"),
            lit(rule_no).alias("rule_no"),
            count_if(flag).alias("failing_rows"),
            count_if(col(flag) & has_one_violation).alias("only_rows"),
            count("*").alias("total_rows"),
        )
        for rule_no, (flag, rule) in enumerate(rules_by_flag.items(), start=1)
    ]
    report = (
        flagged_df.groupBy(*by)
        .agg(array(*rule_stats).alias("lines"))
        .select(*by, inline("lines"))
    )
    return report.withColumn("passed", col("failing_rows") == 0)


def split_by_rules(
    df: DataFrame, rules: Sequence[Rule] = BATCH_RULES
) -> tuple[DataFrame, DataFrame]:
    """Split rows into valid and invalid DataFrames, annotating the latter with their violations."""
    invalid_df = df.filter(violates_any_rule(rules)).withColumns(
        {"broken_rules": failing_columns(rules), "broken_count": broken_count(rules)}
    )
    return df.filter(passes_all_rules(rules)), invalid_df


def compare_rule_sets(records: DataFrame) -> DataFrame:
    """Count rows per combination of fields that fail the batch rules and the stream rules."""
    field_order = [rule.column for rule in BATCH_RULES]
    stream_rules = sorted(STREAM_RULES, key=lambda rule: field_order.index(rule.column))
    flagged_df = fill_missing(
        records.withColumn("batch_failures", failing_columns(BATCH_RULES))
    )
    flagged_df = flagged_df.withColumn("stream_failures", failing_columns(stream_rules))

    passes_batch = col("batch_failures") == ""
    passes_stream = col("stream_failures") == ""
    accepted_by = (
        when(passes_batch & passes_stream, "both")
        .when(passes_batch, "batch_only")
        .when(passes_stream, "stream_only")
        .otherwise("neither")
    )
    return flagged_df.groupBy("batch_failures", "stream_failures").agg(
        accepted_by.alias("accepted_by"), count("*").alias("row_count")
    )


def daily_trend(snapshots: DataFrame, rules: Sequence[Rule] = BATCH_RULES) -> DataFrame:
    """Count each rule's failures per snapshot and mark when it started failing or recovered."""
    # Each window partition has only one row per date.
    rule_window = Window.partitionBy("rule_no").orderBy("snapshot_date")
    failures = col("failing_rows")
    previous_failures = lag("failing_rows").over(rule_window)
    state = (
        when((failures > 0) & (previous_failures > 0), "failing")
        .when(failures > 0, "broke")
        .when(previous_failures > 0, "recovered")
        .otherwise("clean")
    )
    return rule_report(snapshots, rules, ["snapshot_date"]).select(
        "snapshot_date",
        "rule",
        "total_rows",
        "failing_rows",
        (failures / col("total_rows")).alias("failing_share"),
        previous_failures.alias("previous_failing"),
        state.alias("state"),
    )


def check_tables(tables: Mapping[str, tuple[DataFrame, Sequence[Rule]]]) -> DataFrame:
    """Count violations per table and rule, and flag whether each table passes all of its rules."""
    reports = (
        rule_report(df, rules).withColumn("table_name", lit(name))
        for name, (df, rules) in tables.items()
    )
    return reduce(DataFrame.union, reports).select(
        "table_name",
        col("rule").alias("column_name"),
        "total_rows",
        "failing_rows",
        bool_and("passed").over(Window.partitionBy("table_name")).alias("table_passed"),
    )
