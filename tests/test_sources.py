"""Tests for tables, topics, indexes and metric sinks, including reads after retries and failures."""

import json
import re
from base64 import b64encode
from collections import Counter
from io import BytesIO
from pathlib import Path
from unittest.mock import MagicMock
from urllib.error import URLError

import pytest
from pyspark.sql.functions import col, lit, raise_error, timestamp_micros, when

from recordflow.operators.cleaning import with_decade
from recordflow.operators.codec import encode_messages
from recordflow.operators.gate import QualityGateError, require_quality
from recordflow.plans.batch import index_records
from recordflow.plans.drills import PlannedStop, stop
from recordflow.schemas import INDEX_DOCUMENT, MESSAGE, RECORD
from recordflow.sources import document_index, locations, metrics
from recordflow.sources.document_index import READ_ERRORS, IndexCatalog, count_or_zero
from recordflow.sources.folder_table import (
    ConcurrentRewriteError,
    FolderTable,
    superseded_paths,
)
from recordflow.sources.folders import Folder
from recordflow.sources.keyed_table import KeyedTable
from recordflow.sources.literals import literal_rows
from recordflow.sources.scratch import materialize, new_workspace, shared_folder
from recordflow.sources.topics import FolderTopic
from tests.building import at, document, make_dataframe, record
from tests.comparing import assert_same_rows, to_tuples


@pytest.fixture
def table(spark, tmp_path) -> FolderTable:
    return FolderTable(spark, f"{tmp_path}/table", "id bigint")


def ids(table) -> list[int]:
    return sorted(row.id for row in table.read().collect())


def create_failing_df(spark):
    return spark.range(8).select(
        when(col("id") < 7, col("id")).otherwise(raise_error("x"))
    )


def test_append_with_duplicate_label_is_skipped(spark, table):
    assert not table.exists() and ids(table) == []
    for label, row_id in (("run,1/*", 1), ("run,1/*", 2), ("1/*", 3), ("", 4), ("", 4)):
        table.append(spark.range(row_id, row_id + 1), label)
    assert ids(table) == [1, 3, 4, 4]


@pytest.mark.parametrize("write", [FolderTable.append, FolderTable.replace])
def test_failed_write_leaves_table_unchanged(spark, table, write):
    table.replace(spark.range(2))
    with pytest.raises(READ_ERRORS):
        write(table, create_failing_df(spark).toDF("id"))
    assert ids(table) == [0, 1]


def test_failed_audit_aborts_replace(spark, tmp_path):
    records_table = FolderTable(spark, str(tmp_path), RECORD)
    records_table.replace(
        make_dataframe(spark, RECORD, [record()]), audit=require_quality
    )
    with pytest.raises(QualityGateError):
        records_table.replace(
            make_dataframe(spark, RECORD, [record("")]), audit=require_quality
        )
    assert_same_rows(records_table.read(), [record()])


def test_reader_snapshot_is_isolated_from_replace(spark, table):
    table.replace(spark.range(2))
    snapshot_df = table.read()
    table.replace(spark.range(5, 6))
    assert (snapshot_df.count(), ids(table)) == (2, [5])


def test_rewrite_preserves_concurrent_appends(spark, table):
    table.append(spark.range(4))
    base_commits = table.commits()
    table.append(spark.range(10, 11))
    table.append(spark.range(11, 12))
    table.replace(table.read(base_commits).filter("id > 2"), based_on=base_commits)
    assert ids(table) == [3, 10, 11]


def test_conflicting_rewrite_is_rejected(spark, table):
    table.append(spark.range(4))
    base_commits = table.commits()
    table.replace(spark.range(1), based_on=base_commits)
    with pytest.raises(ConcurrentRewriteError):
        table.replace(spark.range(2), based_on=base_commits)
    assert ids(table) == [0]


def test_write_casts_rows_to_table_schema(spark, tmp_path):
    records_table = FolderTable(spark, str(tmp_path), RECORD)
    records_table.replace(literal_rows(spark, "rating int, year bigint", [(7, 1994)]))
    with pytest.raises(READ_ERRORS):
        records_table.replace(literal_rows(spark, "year string", [("TBA",)]))
    assert_same_rows(records_table.read(), [(None, None, 1994, 7.0, None, None)])


def test_cleanup_removes_only_folders_from_current_run(spark, table, tmp_path):
    table.replace(spark.range(1))
    (previous_run_dir,) = table.folders()
    reopened_table = FolderTable(spark, table.path, table.schema)
    for size in range(4):
        reopened_table.replace(spark.range(size))
    assert Path(previous_run_dir).exists()
    stale_paths = list(superseded_paths(Folder(spark, str(tmp_path))))
    assert previous_run_dir in stale_paths and all(
        Path(path).exists() for path in stale_paths
    )
    counts_by_dir = Counter(
        Path(path).relative_to(table.path).parts[0] for path in stale_paths
    )
    assert counts_by_dir == {"data": 2, "commits": 4}


def test_label_is_reusable_after_failure_before_commit_marker(
    spark, table, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(PlannedStop):
        patch.setattr(Folder, "create_empty_file", stop)
        table.append(spark.range(1), "batch")
    table.append(spark.range(2), "batch")
    assert ids(table) == [0, 1]


def test_upsert_handles_compaction_and_null_keys(spark, tmp_path):
    schema = "key string, value int"
    keyed_table = KeyedTable(spark, str(tmp_path), schema, ["key"], compact_after=2)
    expected = {}
    for changes in ({"a": 1, None: 1}, {None: 2}, {"a": None, "b": 3}, {}, {None: 4}):
        keyed_table.upsert(literal_rows(spark, schema, changes.items()))
        expected |= changes
        assert_same_rows(keyed_table.read(), expected.items())


def test_topic_assigns_offsets_and_skips_duplicate_and_failed_publishes(
    spark, tmp_path
):
    topic = FolderTopic(spark, str(tmp_path))
    messages = literal_rows(spark, "value binary", [(b"a",), (b"a",), (None,)])
    for label in ("first", "first", ""):
        topic.publish(messages, label)
    with pytest.raises(READ_ERRORS):
        topic.publish(create_failing_df(spark).toDF("value"))
    stored_df = topic.read()
    assert_same_rows(stored_df.select("value"), messages.union(messages))
    assert stored_df.select("log_partition", "log_offset").distinct().count() == 6


def test_catalog_supports_arbitrary_names_and_counts_corrupt_index_as_zero(
    spark, tmp_path
):
    names = ["", "../up", "A b", "a b", "long " * 200, "é*"]
    catalog = IndexCatalog(spark, str(tmp_path))
    catalog.load(
        make_dataframe(
            spark, INDEX_DOCUMENT, [document(name, "{}", name) for name in names]
        )
    )
    assert catalog.names() == names
    assert [catalog[name].read().first().doc_id for name in names] == names

    # Simulate corruption by writing an invalid Parquet file.
    Path(catalog["a b"].folders()[0], "part-9.parquet").write_text("not Parquet at all")
    assert [count_or_zero(catalog[name]) for name in ("A b", "a b", "absent")] == [
        1,
        0,
        0,
    ]


def test_push_replaces_only_metrics_of_same_job(spark, tmp_path):
    gateway = metrics.MetricFolder(spark, str(tmp_path))
    gateway.push("a/b", {metrics.VALID_ROWS: 1, metrics.INVALID_ROWS: 2})
    gateway.push("a", {metrics.BATCH_SUCCESS: True})
    gateway.push("a/b", {metrics.VALID_ROWS: 3})
    assert_same_rows(
        gateway.read().select("job", "metric", "value"),
        [("a/b", "valid_rows_processed", 3.0), ("a", "spark_batch_success", 1.0)],
    )


def test_pushgateway_request_uses_text_exposition_format(spark, monkeypatch):
    monkeypatch.setattr(metrics, "urlopen", mock_urlopen := MagicMock())
    locations.open_metrics(spark, "http://gateway.example:9091/").push(
        "j", {metrics.VALID_ROWS: 3}
    )
    (request,) = mock_urlopen.call_args.args
    assert request.method == "PUT"
    assert request.full_url == "http://gateway.example:9091/metrics/job/j"
    assert request.data.decode().splitlines()[1:] == [
        "# TYPE valid_rows_processed_total counter",
        "valid_rows_processed_total 3.0",
    ]


def test_kafka_records_are_mapped_to_message_schema(spark):
    kafka_schema = (
        "key binary, value binary, partition int, offset bigint, timestamp timestamp, "
    )
    kafka_schema += "headers array<struct<key: string, value: binary>>"
    sent_at_headers = [
        {"key": "sent_at", "value": b"%d" % (at(-1).timestamp() * 10**6)}
    ]
    rows = [
        (None, b"{}", 2, 7, at(0), None),
        (None, b"[]", 2, 8, at(0), sent_at_headers),
    ]
    mock_spark = MagicMock(sparkContext=spark.sparkContext)
    mock_spark.conf.getAll = {"spark.recordflow.topic.kafka.security.protocol": "SSL"}
    mock_spark.read.load.return_value = literal_rows(spark, kafka_schema, rows)
    mock_spark.readStream.option().load = mock_spark.read.load
    topic = locations.open_topic(mock_spark, "kafka://a:9092,b:9092")
    messages = topic.read()

    assert_same_rows(topic.stream(), messages)
    assert messages.drop("key").dtypes == make_dataframe(spark, MESSAGE, []).dtypes
    sorted_df = messages.sort("message_id").select(
        "log_partition", "log_offset", "value", "sent_at"
    )
    assert to_tuples(sorted_df) == [(2, 7, b"{}", at(0)), (2, 8, b"[]", at(-1))]
    options = mock_spark.read.load.call_args.kwargs
    assert options["kafka.bootstrap.servers"] == "a:9092,b:9092"
    assert (options["subscribe"], options["kafka.security.protocol"]) == (
        "movies_stream",
        "SSL",
    )


def test_connectors_receive_messages_and_documents_with_ids(spark, monkeypatch):
    writes = []

    def capture_write(df):
        writes.append((df, writer := MagicMock()))
        return writer

    records = with_decade(make_dataframe(spark, RECORD, [record(plot=None)]))
    monkeypatch.setattr(type(records), "write", property(capture_write))
    encoded_df = encode_messages(
        records.withColumn("time", timestamp_micros(lit(5))), (), "time"
    )
    locations.open_topic(spark, "kafka://a:9092", "films").publish(encoded_df)
    index_records(records, locations.open_index(spark, "es://a:9200", "films"), "run")

    (messages, kafka_writer), (documents, index_writer) = writes
    assert json.loads(messages.first().value) == record(plot=None)
    assert documents.drop("doc_id").first().asDict() == record(plot=None, decade=1990)
    assert re.fullmatch("run-[0-9a-f]{32}", documents.first().doc_id)
    assert messages.first().headers == [("sent_at", b"5")]
    assert kafka_writer.format().options.call_args.kwargs["kafka.acks"] == "all"
    assert index_writer.format().options.call_args.kwargs["es.mapping.id"] == "doc_id"


def test_elasticsearch_count_uses_count_api(spark, set_conf, monkeypatch):
    # Dummy credentials for the test.
    for option, value in {
        "ssl": "true",
        "http.auth.user": "me",
        "http.auth.pass": "pw",
    }.items():
        set_conf(f"spark.recordflow.index.es.net.{option}", value)
    mock_urlopen = MagicMock(side_effect=[BytesIO(b'{"count": 12}'), URLError("down")])
    monkeypatch.setattr(document_index, "urlopen", mock_urlopen)
    index = locations.open_index(spark, "es://a.example:9200,b.example:9200", "films")

    assert [count_or_zero(index), count_or_zero(index)] == [12, 0]
    (request,) = mock_urlopen.call_args.args
    assert request.full_url == "https://a.example:9200/films/_count"
    assert (
        request.get_header("Authorization") == f"Basic {b64encode(b'me:pw').decode()}"
    )


def test_table_location_is_jdbc_url_or_existing_folder(spark, tmp_path):
    jdbc_table = locations.open_table(
        spark, "jdbc:postgresql://db.example/films#charted"
    )
    assert (jdbc_table.url, jdbc_table.name) == (
        "jdbc:postgresql://db.example/films",
        "charted",
    )
    with pytest.raises(READ_ERRORS):
        locations.read_records(spark, f"{tmp_path}/mistyped")


def test_materialize_checkpoints_to_shared_folder(spark):
    assert materialize(spark.range(3)).count() == 3
    assert shared_folder(spark) in spark.sparkContext.getCheckpointDir()


def test_cluster_requires_shared_folder_config():
    mock_spark = MagicMock(conf={"spark.checkpoint.dir": "hdfs:///shared/"})
    mock_spark.sparkContext.configure_mock(master="yarn", getCheckpointDir=lambda: None)
    assert new_workspace(mock_spark).startswith("hdfs:///shared/recordflow-")
    mock_spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared/")
    mock_spark.conf = {}
    with pytest.raises(ValueError, match="every executor can reach"):
        new_workspace(mock_spark)
