"""Tests for what the streaming job reads when a micro-batch is replayed.

All messages, including the malformed ones, are synthetic test data.
"""

import os
from dataclasses import replace
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import raise_error

from recordflow.plans.drills import PlannedStop, stop
from recordflow.schemas import MESSAGE
from recordflow.streaming import drills
from recordflow.streaming.queries import stream_restart_after_stop
from recordflow.streaming.stream_job import StreamOutputs, validate_for_delivery
from tests.building import add_file, make_dataframe, message, record, write_tables
from tests.comparing import assert_same_rows

MESSAGES = [
    *[message(1, record(None))] * 2,
    message(
        2, record(plot='It says "vote_count": 5.', vote_count=7), log_partition=None
    ),
    message(3, None),
    message(4, "{"),
]


@pytest.fixture
def judged(spark):
    return validate_for_delivery(make_dataframe(spark, MESSAGE, MESSAGES))


@pytest.fixture
def outputs(spark, tmp_path) -> StreamOutputs:
    return StreamOutputs.in_folder(spark, str(tmp_path))


@pytest.fixture(scope="module")
def restarted(spark, tmp_path_factory):
    tables_dir = write_tables(
        tmp_path_factory.mktemp("messages"), movie_messages=MESSAGES
    )
    return stream_restart_after_stop(spark, tables_dir)


def assert_outputs_match(
    outputs: StreamOutputs, valid_count: int, invalid_count: int
) -> None:
    assert (outputs.index.count(), outputs.quarantine.read().count()) == (
        valid_count,
        invalid_count,
    )
    totals = {
        "valid_rows_processed": valid_count,
        "invalid_rows_processed": invalid_count,
    }
    for counters in (outputs.metrics.read(), outputs.counters()):
        assert dict(counters.select("metric", "value").collect()) == totals


def test_replay_pushes_totals_without_rereading_messages(outputs, judged):
    with pytest.raises(PlannedStop):
        replace(outputs, metrics=Mock(push=stop)).deliver(judged, "first")
    unreadable_df = judged.filter(
        raise_error("The messages were read again").cast("boolean")
    )
    outputs.deliver(unreadable_df, "first")
    assert_outputs_match(outputs, 3, 2)


def test_replaying_older_micro_batch_preserves_counts(outputs, judged):
    outputs.deliver(judged, "first")
    outputs.deliver(judged.filter("is_valid"), "second")
    outputs.deliver(judged, "first")
    assert_outputs_match(outputs, 6, 2)


def test_failure_is_injected_after_second_non_empty_micro_batch(
    spark, tmp_path, monkeypatch
):
    topic_dir = tmp_path / "messages"
    stopped_batch_ids = []
    for file_number, rows in enumerate([[], MESSAGES[:2], [], MESSAGES[2:]], start=1):
        add_file(topic_dir, MESSAGE, rows)
        # The file source processes files in modification-time order.
        os.utime(topic_dir / f"part-{file_number}.parquet", (file_number, file_number))

    def record_batch_and_stop(validated_df, label):
        stopped_batch_ids.append(label.rpartition("-")[2])
        stop()

    monkeypatch.setattr(drills, "stop", record_batch_and_stop)
    messages = (
        spark.readStream.schema(MESSAGE)
        .option("maxFilesPerTrigger", 1)
        .parquet(str(topic_dir))
    )
    assert_outputs_match(drills.run_with_restart(messages, f"{tmp_path}/outputs"), 3, 2)
    assert stopped_batch_ids == ["3"]


def test_restart_preserves_nulls_and_duplicates(restarted):
    assert_same_rows(restarted, [(0, 2, 2, 200, 1, 4), (None, 1, 0, 7, 2, 2)])


def test_restart_summary_decodes_only_vote_count(restarted, capsys):
    restarted.explain()
    plan = capsys.readouterr().out
    assert "StructField(vote_count," in plan and "StructField(plot," not in plan
