"""Monitoring report queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from recordflow.monitoring.counters import (
    hourly_throughput,
    lifetime_totals,
    rejection_alerts,
)
from recordflow.monitoring.gateway import (
    GROUP,
    apply_pushes,
    current_metrics,
    exposition_lines,
    write_exposition,
)
from recordflow.monitoring.losses import estimate_write_losses
from recordflow.monitoring.runs import (
    batch_calendar,
    record_count_drops,
    find_reporting_gaps,
)
from recordflow.schemas import METRIC_PUSH
from recordflow.sources.folder_table import FolderTable
from recordflow.sources.scratch import materialize, new_workspace
from recordflow.sources.tables import read_table


def gateway_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the metrics that the gateway exposes after all pushes are applied.

    A push replaces all earlier metrics for the same job and instance, so only the metrics from
    each group's latest push remain.
    """
    state_table = FolderTable(spark, new_workspace(spark), METRIC_PUSH)
    apply_pushes(state_table, _pushes(spark, data_dir))
    return state_table.read().select(
        *GROUP, "metric", "push_id", "pushed_at", "type", "help", "value"
    )


def metrics_exposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the current metrics in the Prometheus text format.

    Returns one row per job, instance and metric. Also writes the full exposition to text
    files.
    """
    lines = exposition_lines(materialize(current_metrics(_pushes(spark, data_dir))))
    write_exposition(lines, new_workspace(spark))
    return lines.select(
        *GROUP, "metric", "help_line", "type_line", "series", "value", "sample_line"
    )


def counter_throughput_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streaming job's throughput and invalid row ratio per deployment and hour.

    A decrease is treated as a counter reset, so the full new value counts as the increase.
    """
    return hourly_throughput(_pushes(spark, data_dir))


def counter_lifetime_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cumulative row totals across restarts of the streaming job.

    The result has one row per deployment, counter and segment, where a segment is the samples
    between two consecutive counter resets.
    """
    return lifetime_totals(_pushes(spark, data_dir))


def invalid_share_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods in which a deployment's stream rejected more than 20% of its rows.

    Consecutive hours above the threshold form one alert. An hour without samples ends the alert.
    """
    return rejection_alerts(hourly_throughput(_pushes(spark, data_dir)))


def index_write_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many valid rows from each deployment's stream are missing from its index.

    Returns one row per period between consecutive index size readings. A `shortfall` suggests
    that writes failed without stopping the stream.
    """
    return estimate_write_losses(_pushes(spark, data_dir))


def batch_status_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily batch status for every deployment and calendar day.

    A crashed batch pushes no metrics, so the days come from a generated date range. Days without
    a successful run are marked 'missing'.
    """
    return batch_calendar(_pushes(spark, data_dir))


def scrape_count_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return successful ingest runs whose record count is less than half the baseline.

    The baseline is the median of the deployment's previous five runs. A run with such a drop
    shrinks the table without raising an error.
    """
    return record_count_drops(_pushes(spark, data_dir))


def ingest_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intervals in which a deployment's ingest job missed at least one run."""
    return find_reporting_gaps(_pushes(spark, data_dir))


def _pushes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "metric_pushes")
