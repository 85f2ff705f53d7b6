"""Job metric definitions and metric sinks."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from typing import Protocol
from urllib.parse import quote
from urllib.request import Request, urlopen

from pyspark.sql import DataFrame, SparkSession

from recordflow.sources.folder_table import FolderTable
from recordflow.sources.folders import Folder
from recordflow.sources.literals import literal_rows


@dataclass(frozen=True)
class Metric:
    name: str
    type: str
    help: str


# Dashboards query these job and metric names.
INGEST_JOB = "scraper"
STREAM_JOB = "spark_stream_job"
BATCH_JOB = "batch_and_stream_metrics_collector"
SCRAPED_RECORDS = Metric(
    "scraped_records_total", "gauge", "Records taken from chart pages"
)
VALID_ROWS = Metric(
    "valid_rows_processed", "counter", "Messages that the stream indexed"
)
INVALID_ROWS = Metric(
    "invalid_rows_processed", "counter", "Messages that the stream set aside"
)
BATCH_SUCCESS = Metric(
    "spark_batch_success", "gauge", "1 if the last batch passed its gate"
)
STREAM_INDEX_SIZE = Metric(
    "stream_valid_rows_total", "gauge", "Size of the stream index"
)


class MetricSink(Protocol):
    def push(self, job: str, values: Mapping[Metric, float]) -> None:
        """Replace all metrics for `job`, leaving other jobs' metrics unchanged."""


class MetricFolder:
    """A sink that stores each job's latest metrics in a separate small table."""

    _SCHEMA = "job string, metric string, type string, help string, value double"

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._root = Folder(spark, path)
        self._groups: dict[str, FolderTable] = {}

    def push(self, job: str, values: Mapping[Metric, float]) -> None:
        rows = [
            (job, m.name, m.type, m.help, float(value)) for m, value in values.items()
        ]
        samples_df = literal_rows(self._spark, self._SCHEMA, rows).coalesce(1)
        self._group(f"job-{quote(job, safe='')}").replace(samples_df)

    def read(self) -> DataFrame:
        job_dfs = [self._group(name).read() for name in self._root.names("job-*")]
        return reduce(
            DataFrame.unionByName, job_dfs, literal_rows(self._spark, self._SCHEMA)
        )

    def _group(self, name: str) -> FolderTable:
        if name not in self._groups:
            self._groups[name] = FolderTable(
                self._spark, f"{self._root.path}/{name}", self._SCHEMA
            )
        return self._groups[name]


class PushGateway:
    """A Prometheus Pushgateway sink. Each PUT replaces the job's metric group."""

    def __init__(self, url: str, timeout_seconds: float = 30):
        self._url = url.rstrip("/")
        self._timeout = timeout_seconds

    def push(self, job: str, values: Mapping[Metric, float]) -> None:
        request = Request(
            f"{self._url}/metrics/job/{quote(job, safe='')}",
            "".join(
                self._lines(metric, value) for metric, value in values.items()
            ).encode(),
            {"Content-Type": "text/plain; version=0.0.4; charset=utf-8"},
            method="PUT",
        )
        urlopen(request, timeout=self._timeout).close()

    @staticmethod
    def _lines(metric: Metric, value: float) -> str:
        name = metric.name
        if metric.type == "counter":
            name = f"{name.removesuffix('_total')}_total"
        description = metric.help.replace("\\", "\\\\").replace("\n", "\\n")
        return f"# HELP {name} {description}\n# TYPE {name} {metric.type}\n{name} {float(value)}\n"
