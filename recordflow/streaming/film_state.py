"""Each film's latest rating and vote count from the topic, and the live chart derived from them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from recordflow.films.rankings import best_first, ranks_at_least
from recordflow.operators.groups import top_rows
from recordflow.operators.validation import valid_messages
from recordflow.schemas import FILM_KEY
from recordflow.sources.folder_table import FolderTable
from recordflow.streaming.live_table import LiveTable

_CHART_SCHEMA = (
    "rank int, title string, year int, rating float, vote_count int, message_id bigint"
)


class FilmState(LiveTable):
    """Each film's first and last valid message by send time, regardless of arrival order."""

    def __init__(self, messages: DataFrame, root: str):
        event = struct("sent_at", "message_id", "rating", "vote_count")
        grouped = valid_messages(messages).groupBy(*FILM_KEY)
        aggregated = grouped.agg(
            count("*").alias("messages"),
            F.min(event).alias("first"),
            F.max(event).alias("last"),
        )
        vote_gain = col("last.vote_count").cast("bigint") - col("first.vote_count")
        state = aggregated.select(
            *FILM_KEY,
            "messages",
            col("first.sent_at").alias("first_sent_at"),
            col("first.rating").alias("first_rating"),
            col("last.message_id").alias("last_message_id"),
            col("last.sent_at").alias("last_sent_at"),
            "last.rating",
            "last.vote_count",
            vote_gain.alias("vote_gain"),
        )
        super().__init__(state, FILM_KEY, root)


class TopRatedChart(FilmState):
    """The top `size` films by latest rating.

    A micro-batch usually needs only the stored chart and the films it updated. The full state table
    is scanned when films drop out of the chart, so previously evicted films can re-enter.
    """

    def __init__(self, messages: DataFrame, root: str, size: int = 250):
        super().__init__(messages, root)
        self._size = size
        self._chart = FolderTable(messages.sparkSession, f"{root}/chart", _CHART_SCHEMA)

    def read(self) -> DataFrame:
        return self._chart.read()

    def _update(self, updates: DataFrame, label: str) -> None:
        super()._update(updates, label)
        self._chart.replace(
            top_rows(self._contenders(updates), best_first(), self._size)
        )

    def _contenders(self, updates: DataFrame) -> DataFrame:
        """Return a candidate set guaranteed to contain every film in the new chart."""
        chart = self._chart.read()
        unchanged = chart.join(updates, list(FILM_KEY), "left_anti").drop("rank")
        candidates = unchanged.unionByName(_select_chart_fields(updates))
        cutoff = chart.filter(col("rank") == self._size).first()
        if cutoff is None:
            return candidates
        # No film outside the candidates can outrank the previous chart's last entry.
        eligible = candidates.filter(ranks_at_least(cutoff))
        return (
            eligible
            if eligible.count() >= self._size
            else _select_chart_fields(self.table.read())
        )


def _select_chart_fields(state: DataFrame) -> DataFrame:
    message_id = col("last_message_id").alias("message_id")
    return state.select(*FILM_KEY, "rating", "vote_count", message_id)
