"""Tests for the delivery audit's file reads and its handling of edge cases and replays.

All pages and messages, including the malformed ones, are synthetic.
"""

import pytest
from pyspark.errors import StreamingQueryException

from recordflow.operators.skew import lookup
from recordflow.plans.drills import stop
from recordflow.schemas import MESSAGE, PAGE
from recordflow.sources.tables import stream_files
from recordflow.streaming import delivery_audit
from recordflow.streaming.delivery_audit import DeliveryAudit
from tests.building import add_file, entry, message, page, record
from tests.comparing import assert_same_rows


class _StopAfterWriteAudit(DeliveryAudit):
    def _update(self, events, label):
        super()._update(events, label)
        stop()


@pytest.fixture
def audit(spark, tmp_path):
    """Provide a helper that appends pages and messages, runs the audit and returns its result."""

    def run_audit(pages, messages, job_class=DeliveryAudit):
        streams = []
        for name, schema, rows in (
            ("pages", PAGE, pages),
            ("messages", MESSAGE, messages),
        ):
            add_file(tmp_path / name, schema, rows)
            streams.append(stream_files(spark, str(tmp_path / name), schema))
        job = job_class(*streams, f"{tmp_path}/audit")
        job.start().awaitTermination()
        return job.read()

    return run_audit


def test_micro_batch_does_not_reread_its_own_messages(audit, monkeypatch):
    files_read = []

    def lookup_spy(df, lookup_df, *args, **kwargs):
        files_read.append(lookup_df.inputFiles())
        return lookup(df, lookup_df, *args, **kwargs)

    monkeypatch.setattr(delivery_audit, "lookup", lookup_spy)
    result_df = audit([page(0, [entry(), entry("Lost")])], [message(1, record())])
    assert_same_rows(result_df, [(0, "chart-a", 2, 1, "partial")])
    assert files_read == [[]]


def test_replay_is_idempotent_with_nulls_and_duplicates(audit):
    duplicate = page(1, [entry(None), entry("Too late")], minutes=20, url=None)
    pages = [
        duplicate,
        duplicate,
        page(2, [entry()], fetched_at=None),
        page(3),
        page(4, html=None),
    ]
    messages = [
        *[message(1, record(None), minutes=49)] * 2,
        message(2, record("Too late"), minutes=50),
        message(3, record("Too late"), sent_at=None),
        message(4, record(), minutes=60),
        message(5, None, minutes=21),
    ]
    with pytest.raises(StreamingQueryException, match="PlannedStop"):
        audit(pages, messages, _StopAfterWriteAudit)
    assert_same_rows(
        audit([], []), [(1, None, 4, 2, "partial"), (2, "chart-a", 1, 0, "lost")]
    )


def test_empty_micro_batch_writes_no_data(audit, tmp_path):
    assert audit([], []).isEmpty()
    assert [folder.name for folder in (tmp_path / "audit").iterdir()] == ["checkpoint"]
