"""Derive Pushgateway state from the push log and render it in the Prometheus text format."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    format_string,
    lit,
    max_by,
    replace,
    struct,
    when,
)

from recordflow.operators.groups import max_row_per_group
from recordflow.sources.folder_table import FolderTable

GROUP = ("job", "instance")
PUSH_ORDER = ("pushed_at", "push_id")


def current_metrics(pushes: DataFrame) -> DataFrame:
    """Return the metrics in each group's latest push, dropping any found only in earlier pushes."""
    latest_samples = max_row_per_group(pushes, [*GROUP, "metric"], PUSH_ORDER)
    latest_pushes = max_row_per_group(
        latest_samples.select(*GROUP, *PUSH_ORDER), GROUP, PUSH_ORDER
    )
    return latest_samples.join(
        latest_pushes, [*GROUP, *PUSH_ORDER], "left_semi"
    ).select(pushes.columns)


def apply_pushes(state_table: FolderTable, pushes: DataFrame) -> None:
    """Merge pushes into the state table, ignoring any older than their group's stored push."""
    state_table.replace(current_metrics(pushes.unionByName(state_table.read())))


def exposition_lines(metrics: DataFrame) -> DataFrame:
    """Add each metric's `name`, `series` and Prometheus HELP, TYPE and sample lines."""
    metric = col("metric")
    value = col("value")
    metric_type = coalesce("type", lit("untyped"))
    needs_suffix = (metric_type == "counter") & ~metric.endswith("_total")
    name = when(needs_suffix, concat(metric, lit("_total"))).otherwise(metric)
    series = format_string(
        '%s{instance="%s",job="%s"}',
        name,
        _escape_label_value("instance"),
        _escape_label_value("job"),
    )
    formatted_value = (
        when(value == float("inf"), "+Inf")
        .when(value == float("-inf"), "-Inf")
        .otherwise(value.cast("string"))
    )
    return metrics.withColumns(
        {
            "name": name,
            "help_line": concat(
                format_string("# HELP %s ", name), _escape_text("help")
            ),
            "type_line": format_string("# TYPE %s %s", name, metric_type),
            "series": series,
            "sample_line": concat_ws(" ", series, formatted_value),
        }
    )


def write_exposition(lines: DataFrame, path: str) -> FolderTable:
    """Write text files that form a single Prometheus exposition when read in filename order.

    The format allows one HELP and one TYPE line per metric name, before all of its samples. If
    deployments conflict, each field is taken from the latest push in which it is non-null.
    """

    def latest_metadata_line(field: str) -> Column:
        return max_by(f"{field}_line", struct(col(field).isNotNull(), *PUSH_ORDER))

    header = concat_ws("\n", latest_metadata_line("help"), latest_metadata_line("type"))
    headers = lines.groupBy("name").agg(lit(0).alias("part"), header.alias("line"))
    samples = lines.select("name", lit(1), "sample_line")
    output_table = FolderTable(lines.sparkSession, path, "line string", "text")
    output_table.replace(
        headers.union(samples).orderBy("name", "part", "line").select("line")
    )
    return output_table


def _escape_text(column: str) -> Column:
    backslashes_escaped = replace(column, lit("\\"), lit("\\\\"))
    return replace(backslashes_escaped, lit("\n"), lit("\\n"))


def _escape_label_value(column: str) -> Column:
    return replace(_escape_text(column), lit('"'), lit('\\"'))
