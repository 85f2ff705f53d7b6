"""Republish records that the delivery audit reported as missing."""

from pyspark.sql import DataFrame

from recordflow.operators.codec import encode_messages
from recordflow.operators.extraction import good_pages, page_records, parse_pages
from recordflow.operators.skew import semi_join
from recordflow.sources.folder_table import FolderTable
from recordflow.sources.folders import Folder
from recordflow.sources.scratch import materialize
from recordflow.sources.topics import Topic

# Schema of a republished message's JSON key, which identifies the source entry.
REPUBLISHED_KEY = "page_id bigint, position int"

_ENTRY_KEY = ["page_id", "position"]


def republish(
    pages: DataFrame, undelivered: DataFrame, topic: Topic, ledger_path: str
) -> None:
    """Publish each entry in `undelivered`, keyed by page and position, exactly once.

    Entries are committed to a ledger first, then published under that commit's label. This makes
    reruns idempotent and lets the next run complete an interrupted one. The topic is never read,
    and only the affected pages are parsed.
    """
    ledger = FolderTable(pages.sparkSession, ledger_path, REPUBLISHED_KEY)
    _publish_latest_commit(ledger, pages, topic)
    pending_keys = materialize(
        undelivered.select(*_ENTRY_KEY).join(ledger.read(), _ENTRY_KEY, "left_anti")
    )
    if not pending_keys.isEmpty():
        ledger.append(pending_keys)
        _publish_latest_commit(ledger, pages, topic)


def _publish_latest_commit(ledger: FolderTable, pages: DataFrame, topic: Topic) -> None:
    sent_markers = Folder(ledger.spark, f"{ledger.path}/sent")
    commit = ledger.latest_commit()
    if commit is None or (sent_markers / commit.folder).exists():
        return
    pending_keys = ledger.read([commit])
    affected_pages = semi_join(
        pages, materialize(pending_keys.select("page_id").distinct()), ["page_id"]
    )
    records = page_records(
        good_pages(parse_pages(affected_pages)), "page_id", "fetched_at"
    )
    topic.publish(
        encode_messages(
            records.join(pending_keys, _ENTRY_KEY), _ENTRY_KEY, "fetched_at"
        ),
        commit.folder,
    )
    sent_markers.create_empty_file(commit.folder)
