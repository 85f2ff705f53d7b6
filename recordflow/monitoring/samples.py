"""Build time series from pushed metric values."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from recordflow.monitoring.gateway import PUSH_ORDER
from recordflow.operators.ordered import OrderedGroups, ordered_groups
from recordflow.sources.metrics import Metric
from recordflow.sources.scratch import materialize

SERIES_KEY = ("instance", "metric")


def count_series(pushes: DataFrame, job: str, *metrics: Metric) -> OrderedGroups:
    """Return a job's samples grouped by deployment and metric, in push order.

    Samples are deduplicated, and invalid counts (null, negative, infinite or NaN) are dropped.
    """
    value = col("value")
    is_requested = (col("job") == job) & col("metric").isin(
        [metric.name for metric in metrics]
    )
    samples = pushes.filter(is_requested & (value >= 0) & (value < float("inf")))
    distinct_samples = samples.select(*SERIES_KEY, *PUSH_ORDER, "value").distinct()
    return ordered_groups(materialize(distinct_samples), SERIES_KEY, PUSH_ORDER)
