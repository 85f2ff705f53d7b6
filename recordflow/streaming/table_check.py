"""Compare incoming records with the record table to detect drift."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when
from pyspark.sql.streaming import StreamingQuery

from recordflow.functions.records import has_film_key
from recordflow.operators.skew import fits_broadcast, semi_join, lookup, plan_lookup
from recordflow.operators.validation import valid_messages
from recordflow.schemas import FILM_KEY
from recordflow.sources.folder_table import FolderTable
from recordflow.sources.scratch import materialize
from recordflow.streaming.micro_batches import start_micro_batches

_CHECK_SCHEMA = (
    "message_id bigint, title string, year int, vote_count int, "
    "table_rows bigint, table_votes int, status string"
)


class TableCheck:
    """Store one check result per valid message. The table is aggregated by film once, up front."""

    def __init__(self, messages: DataFrame, records: DataFrame, root: str):
        self._messages = valid_messages(messages).select(
            "message_id", *FILM_KEY, "vote_count"
        )
        self._checkpoint = f"{root}/checkpoint"
        self._checks = FolderTable(
            messages.sparkSession, f"{root}/table", _CHECK_SCHEMA
        )
        records_by_film = records.filter(has_film_key()).groupBy(*FILM_KEY)
        self._films = materialize(
            records_by_film.agg(
                count("*").alias("table_rows"), F.max("vote_count").alias("table_votes")
            )
        )
        self._films_are_few = fits_broadcast(self._films)

    def start(self, interval: str | None = None) -> StreamingQuery:
        return start_micro_batches(
            self._messages, self._check, self._checkpoint, interval
        )

    def read(self) -> DataFrame:
        return self._checks.read()

    def _check(self, messages: DataFrame, label: str) -> None:
        votes = col("vote_count")
        table_votes = col("table_votes")
        status = (
            when(col("table_rows") == 0, "unknown_film")
            .when(table_votes.isNull(), "no_votes")
            .when(votes < table_votes, "behind")
            .when(votes > table_votes, "ahead")
            .otherwise("same")
        )
        checks = (
            self._with_films(messages)
            .fillna({"table_rows": 0})
            .withColumn("status", status)
        )
        self._checks.append(checks, label)

    def _with_films(self, messages: DataFrame) -> DataFrame:
        """Join film aggregates, pre-filtering a large table to the batch's keys to avoid shuffling it."""
        if self._films_are_few:
            return plan_lookup(messages, FILM_KEY, ["message_id"], small_table=True)(
                self._films
            )
        batch_keys = materialize(messages.select(*FILM_KEY).distinct())
        films = semi_join(self._films, batch_keys, spread_by=FILM_KEY)
        return lookup(messages, films, FILM_KEY, spread_by=["message_id"])
