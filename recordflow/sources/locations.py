"""Resolve location strings to tables, topics, indexes and metric sinks.

A location without a recognized prefix is treated as a folder on any file system Spark supports.
"""

from urllib.parse import parse_qs, urlsplit

from pyspark.sql import DataFrame, SparkSession

from recordflow.schemas import RECORD
from recordflow.session import connector_options
from recordflow.sources.document_index import (
    DocumentIndex,
    ElasticsearchIndex,
    IndexCatalog,
)
from recordflow.sources.folder_table import FolderTable
from recordflow.sources.jdbc_table import JdbcTable
from recordflow.sources.metrics import MetricFolder, MetricSink, PushGateway
from recordflow.sources.topics import DEFAULT_TOPIC, FolderTopic, KafkaTopic, Topic

DEFAULT_TABLE = "movies"


class LocationError(ValueError):
    """A location is malformed or does not support the requested operation."""


def open_table(spark: SparkSession, location: str) -> FolderTable | JdbcTable:
    """Open a record table from a folder or a JDBC URL with an optional `#table?settings` suffix.

    Supported settings are `connections` and either `split_by` or `predicates` (both repeatable):
    `#films?connections=16&split_by=year&split_by=vote_count`. See `JdbcTable`.
    """
    if not location.startswith("jdbc:"):
        return FolderTable(spark, location, RECORD)
    url, _, fragment = location.partition("#")
    name, _, query = fragment.partition("?")
    settings: dict = parse_qs(query)
    if unknown_keys := settings.keys() - {"connections", "split_by", "predicates"}:
        raise LocationError(
            f"A table has no setting {', '.join(sorted(unknown_keys))}."
        )
    if "connections" in settings:
        settings["connections"] = int(settings["connections"][-1])
    properties = connector_options(spark, "jdbc")
    return JdbcTable(
        spark, url, name or DEFAULT_TABLE, properties=properties, **settings
    )


def read_records(spark: SparkSession, location: str) -> DataFrame:
    """Read a record table, falling back to plain Parquet files. Raise if neither exists."""
    table = open_table(spark, location)
    if isinstance(table, JdbcTable) or table.exists():
        return table.read()
    return spark.read.parquet(location).to(table.schema)


def open_topic(spark: SparkSession, location: str, name: str = DEFAULT_TOPIC) -> Topic:
    """Open a folder-backed topic, or a Kafka topic at `kafka://host:port,host:port`."""
    if location.startswith("kafka://"):
        return KafkaTopic(
            spark, urlsplit(location).netloc, name, connector_options(spark, "topic")
        )
    return FolderTopic(spark, location, name)


def open_index(spark: SparkSession, location: str, name: str) -> DocumentIndex:
    """Open a folder-backed index, or an Elasticsearch index at `es://host:port,host:port`."""
    if location.startswith("es://"):
        options = connector_options(spark, "index")
        return ElasticsearchIndex(urlsplit(location).netloc, name, options)
    return IndexCatalog(spark, location)[name]


def open_catalog(spark: SparkSession, location: str) -> IndexCatalog:
    """Open a folder-backed index catalog for jobs that read or rewrite documents."""
    if location.startswith("es://"):
        raise LocationError(
            "This job reads whole indexes, so it needs them in a folder."
        )
    return IndexCatalog(spark, location)


def open_metrics(spark: SparkSession, location: str) -> MetricSink:
    """Open a folder-backed metric sink, or a Pushgateway at an `http://` or `https://` URL."""
    if location.startswith(("http://", "https://")):
        return PushGateway(location)
    return MetricFolder(spark, location)
