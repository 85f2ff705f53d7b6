"""Reconcile fetched pages with the topic to find ingest runs whose records were never published.

A stream-stream join would pair every chart entry for a popular film with every message about it.
Instead, messages are aggregated into send-time ranges: the first and last `sent_at` per record and
period, where the period length equals the deadline. A page's delivery window then spans the end of
one period and the start of the next, so two stored timestamps show whether a record was delivered.

Joins are incremental: each micro-batch joins its entries with the ranges in their delivery window,
and its ranges with the entries that are still undelivered. Both are stored by period, and only the
affected periods are read. The micro-batch's own messages are used directly rather than read back.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from recordflow.functions.times import (
    HALF_HOUR,
    to_micros,
    micros_between,
    period_index,
)
from recordflow.operators.codec import decode_messages
from recordflow.operators.extraction import good_pages, page_records, parse_pages
from recordflow.operators.skew import lookup
from recordflow.session import run_concurrently
from recordflow.sources.folder_table import FolderTable
from recordflow.sources.period_table import PeriodTable
from recordflow.streaming.micro_batches import start_micro_batches

_JOIN_KEY = ("title", "year", "vote_count")
_JOIN_KEY_SCHEMA = "title string, year int, vote_count int"
_ENTRY_KEY = ["page_id", "position"]
_ENTRY_KEY_SCHEMA = "page_id bigint, position int"
_PAGE_SCHEMA = "page_id bigint, url string, records bigint"
_LISTING_SCHEMA = (
    f"{_ENTRY_KEY_SCHEMA}, {_JOIN_KEY_SCHEMA}, fetched_at timestamp, period bigint"
)
_MATCHED_SCHEMA = f"{_ENTRY_KEY_SCHEMA}, period bigint"
_SENT_SCHEMA = f"{_JOIN_KEY_SCHEMA}, period bigint, first_sent_at timestamp, last_sent_at timestamp"


class DeliveryAudit:
    """Streaming reconciliation of page records with published messages.

    Either side may arrive first, with any delay. Tables and checkpoint are stored under `root`.
    """

    def __init__(
        self,
        pages: DataFrame,
        messages: DataFrame,
        root: str,
        deadline: timedelta = HALF_HOUR,
    ):
        spark = pages.sparkSession
        self._deadline = deadline
        self._checkpoint = f"{root}/checkpoint"
        self._pages = FolderTable(spark, f"{root}/pages", _PAGE_SCHEMA)
        self._sendings = PeriodTable(spark, f"{root}/sendings", _SENT_SCHEMA)
        self._missed = PeriodTable(spark, f"{root}/missed", _LISTING_SCHEMA)
        self._found_later = PeriodTable(spark, f"{root}/found_later", _MATCHED_SCHEMA)

        records = page_records(
            good_pages(parse_pages(pages)), "page_id", "url", "fetched_at"
        )
        entries = records.select(*_ENTRY_KEY, *_JOIN_KEY, "url", "fetched_at")
        published = decode_messages(messages, _JOIN_KEY_SCHEMA).select(
            *_JOIN_KEY, "sent_at"
        )
        period = period_index(coalesce("fetched_at", "sent_at"), deadline)
        events = entries.unionByName(published, allowMissingColumns=True)
        self._events = events.withColumn("period", period)

    def start(self, interval: str | None = None) -> StreamingQuery:
        return start_micro_batches(
            self._events, self._update, self._checkpoint, interval, skip_empty=False
        )

    def undelivered(self) -> DataFrame:
        """Return the entries not yet matched to a message sent within the deadline."""
        return self._still_missing().drop("period")

    def read(self) -> DataFrame:
        """Return `records`, `delivered` and `status` for each valid, non-empty page."""
        missing_count = zeroifnull("count")
        status = (
            when(missing_count == 0, "complete")
            .when(missing_count == col("records"), "lost")
            .otherwise("partial")
        )
        return (
            self._pages.read()
            .join(self.undelivered().groupBy("page_id").count(), "page_id", "left")
            .withColumns(
                {"delivered": col("records") - missing_count, "status": status}
            )
            .drop("count")
        )

    def _update(self, events: DataFrame, label: str) -> None:
        is_entry = col("page_id").isNotNull()
        entries = events.filter(is_entry)
        pages = entries.groupBy("page_id", "url").agg(count("*").alias("records"))
        messages = events.filter(~is_entry)
        send_ranges = messages.groupBy(*_JOIN_KEY, "period").agg(
            F.min("sent_at").alias("first_sent_at"),
            F.max("sent_at").alias("last_sent_at"),
        )

        # Safe to collect: these sets are bounded by the time range, not the number of events.
        periods = (
            when(condition, col("period")) for condition in (is_entry, ~is_entry)
        )
        entry_periods, message_periods = events.agg(*map(collect_set, periods)).first()

        def check_new_entries() -> None:
            if entry_periods:
                delivery_periods = {*entry_periods, *(p + 1 for p in entry_periods)}
                checked = self._check(
                    entries, self._sent_during(delivery_periods, messages)
                )
                self._missed.append(checked.filter(~col("delivered")), label)
                self._pages.append(pages, label)
            # Write the ranges last so the check above doesn't read them back.
            if message_periods:
                self._sendings.append(send_ranges, label)

        def recheck_undelivered_entries() -> None:
            if message_periods and self._missed.exists():
                pending = self._still_missing(
                    {*message_periods, *(p - 1 for p in message_periods)}
                )
                self._found_later.append(
                    self._check(pending, send_ranges).filter("delivered"), label
                )

        run_concurrently(
            events.sparkSession, check_new_entries, recheck_undelivered_entries
        )

    def _sent_during(self, periods: set[int], messages: DataFrame) -> DataFrame:
        """Return the stored send-time ranges for `periods`, plus one range per new message.

        On replay a message may appear on both sides of the union, which does not affect min or max.
        """
        bounds = (
            col("sent_at").alias(name) for name in ("first_sent_at", "last_sent_at")
        )
        new = messages.filter(col("period").isin(periods)).select(
            *_JOIN_KEY, "period", *bounds
        )
        return self._sendings.read(periods).unionByName(new)

    def _still_missing(self, periods: set[int] | None = None) -> DataFrame:
        return self._missed.read(periods).join(
            self._found_later.read(periods), _ENTRY_KEY, "left_anti"
        )

    def _check(self, entries: DataFrame, send_ranges: DataFrame) -> DataFrame:
        """Flag each entry as `delivered` if a matching message was sent within the deadline."""
        period_offset = col("ahead")
        send_bounds = (
            send_ranges.withColumn("ahead", explode(lit([0, 1])))
            .groupBy(*_JOIN_KEY, (col("period") - period_offset).alias("period"))
            .agg(
                F.max(when(period_offset == 0, col("last_sent_at"))).alias(
                    "last_in_period"
                ),
                F.min(when(period_offset == 1, col("first_sent_at"))).alias(
                    "first_in_next"
                ),
            )
        )
        within_deadline = (col("last_in_period") >= col("fetched_at")) | (
            micros_between("fetched_at", "first_in_next") < to_micros(self._deadline)
        )
        joined = lookup(
            entries, send_bounds, [*_JOIN_KEY, "period"], spread_by=_ENTRY_KEY
        )
        return joined.withColumn("delivered", coalesce(within_deadline, lit(False)))
