"""Scalability tests: cost must not grow with stream history or quadratically with value size.

The oversized and truncated values are synthetic.
"""

import json
import time
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql.functions import spark_partition_id

from recordflow.films.typos import find_similar_titles
from recordflow.messages.producers import profile_schema
from recordflow.operators.skew import lookup
from recordflow.schemas import MESSAGE, PAGE, RECORD
from recordflow.session import BROADCAST_BYTES, ROWS_PER_TASK
from recordflow.sources.folder_table import Commit
from recordflow.sources.folders import Folder
from recordflow.sources.tables import stream_files
from recordflow.streaming import delivery_audit, table_check
from recordflow.streaming.stream_job import StreamOutputs, validate_for_delivery
from tests.building import add_file, entry, make_dataframe, message, page, record

DAY_IN_MINUTES = 24 * 60


@pytest.fixture
def joined_rows(monkeypatch):
    """Record row counts for both sides of each lookup in the delivery audit and table check."""
    row_counts = []

    def lookup_spy(df, lookup_df, *args, **kwargs):
        row_counts.append((df.count(), lookup_df.count()))
        return lookup(df, lookup_df, *args, **kwargs)

    for module in (delivery_audit, table_check):
        monkeypatch.setattr(module, "lookup", lookup_spy)
    return row_counts


def test_long_truncated_message_is_parsed_in_linear_time(spark):
    truncated = json.dumps(record(plot='say "no" ' * 100_000))[:-9]
    start_time = time.monotonic()
    (profile,) = profile_schema(
        make_dataframe(spark, MESSAGE, [message(1, truncated)])
    ).collect()
    assert profile.json_type == "unreadable" and time.monotonic() - start_time < 60


def test_very_long_titles_are_compared_in_linear_time(spark):
    title = "é" * 100_000 + "ab" * 50_000
    films_df = make_dataframe(
        spark, RECORD, map(record, [title, title[1:], title[:-1] + "c"])
    )
    start_time = time.monotonic()
    assert (
        find_similar_titles(films_df).count() == 2
        and time.monotonic() - start_time < 60
    )


def test_similar_title_pairs_in_large_group_are_spread_across_partitions(
    spark, set_conf
):
    set_conf(ROWS_PER_TASK, 400)
    titles = [" " * n + "Part x" for n in range(150)] + [
        f"Part {chr(300 + n)}" for n in range(50)
    ]
    pairs_df = find_similar_titles(make_dataframe(spark, RECORD, map(record, titles)))
    counts = Counter(
        partition for (partition,) in pairs_df.select(spark_partition_id()).collect()
    )
    assert counts.total() == 200 * 199 / 2 and max(counts.values()) < counts.total() / 2


def test_file_listing_cost_does_not_grow_with_commit_history(
    spark, tmp_path, monkeypatch
):
    listed_names, original_names = [], Folder.names

    def names_spy(folder, pattern):
        listed_names.extend(matches := list(original_names(folder, pattern)))
        return iter(matches)

    def measure_listing_cost(num_prior_batches: int) -> int:
        outputs = StreamOutputs.in_folder(
            spark, root := f"{tmp_path}/{num_prior_batches}"
        )
        for table_path in (
            outputs.index.path,
            outputs.quarantine.path,
            f"{root}/stream_counts",
        ):
            Path(table_path, "data", "old").mkdir(parents=True)
            for version in range(1, num_prior_batches + 1):
                marker = Path(
                    table_path, "commits", Commit(version, "delta", "old").marker()
                )
                marker.parent.mkdir(parents=True, exist_ok=True)
                marker.touch()
        listed_names.clear()
        outputs.deliver(
            validate_for_delivery(
                make_dataframe(spark, MESSAGE, [message(1, record())])
            ),
            "new",
        )
        return len(listed_names)

    monkeypatch.setattr(Folder, "names", names_spy)
    assert measure_listing_cost(10_050) <= 1.1 * measure_listing_cost(50)


def test_late_message_is_joined_only_within_its_time_window(
    spark, tmp_path, joined_rows
):
    def run_audit(pages, messages):
        joined_rows.clear()
        streams = []
        for name, schema, rows in (
            ("pages", PAGE, pages),
            ("messages", MESSAGE, messages),
        ):
            add_file(tmp_path / name, schema, rows)
            streams.append(stream_files(spark, str(tmp_path / name), schema))
        job = delivery_audit.DeliveryAudit(*streams, f"{tmp_path}/audit")
        job.start().awaitTermination()
        return job

    run_audit([page(page_id, [entry()]) for page_id in range(0, 480, 4)], [])
    late_and_current = [message(1, record()), message(2, record(), 20 * DAY_IN_MINUTES)]
    for num_pending in (1, 0):
        assert run_audit([], late_and_current).undelivered().count() == 119
        assert joined_rows == [(num_pending, 4)]


def test_large_lookup_table_is_filtered_to_micro_batch_keys(
    spark, tmp_path, set_conf, joined_rows
):
    set_conf(BROADCAST_BYTES, 1000)
    add_file(
        tmp_path / "messages",
        MESSAGE,
        [message(1, record("7")), message(2, record("New"))],
    )
    messages_df = stream_files(spark, str(tmp_path / "messages"), MESSAGE)
    films_df = make_dataframe(spark, RECORD, [record(str(n)) for n in range(1000)])
    job = table_check.TableCheck(messages_df, films_df, f"{tmp_path}/check")
    job.start().awaitTermination()
    assert joined_rows == [(2, 1)]
    assert sorted(row.status for row in job.read().collect()) == [
        "same",
        "unknown_film",
    ]
