"""Reports on messages ordered by offset, send time or rating."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    lag,
    lead,
    lit,
    struct,
    when,
)

from recordflow.operators.ordered import ordered_groups, sort_and_number
from recordflow.schemas import FILM_KEY
from recordflow.session import rows_per_task
from recordflow.sources.scratch import materialize, save_scratch_table


def offset_gaps(messages: DataFrame) -> DataFrame:
    """Find missing offset ranges between consecutive ingested messages in each log partition.

    Offsets are split into task-sized range buckets to spread a skewed partition across tasks. Only
    the first and last rows of each bucket are then compared across buckets.
    """
    bucket_size = lit(rows_per_task(messages.sparkSession))
    current_row = struct("log_offset", "received_at").alias("here")
    bucket = call_function("div", col("log_offset"), bucket_size).alias("stretch")
    bucket_window = Window.partitionBy("log_partition", "stretch").orderBy(
        "here.log_offset"
    )
    is_last = lead("here").over(bucket_window).isNull()
    offsets = messages.select("log_partition", bucket, current_row)
    offsets = offsets.withColumns(
        {"before": lag("here").over(bucket_window), "is_last": is_last}
    )

    first_missing = col("before.log_offset") + 1
    last_missing = col("here.log_offset") - 1
    is_gap = when(col("before").isNotNull(), first_missing <= last_missing)
    is_boundary = col("before").isNull() | col("is_last")
    candidates = materialize(offsets.filter(is_gap | is_boundary))
    previous_boundary = lag("here").over(
        Window.partitionBy("log_partition").orderBy("here.log_offset")
    )
    boundaries = candidates.filter(is_boundary).withColumn(
        "before", coalesce("before", previous_boundary)
    )
    gaps = candidates.filter(~is_boundary).unionByName(boundaries.filter(is_gap))
    return gaps.select(
        "log_partition",
        first_missing.alias("first_missing"),
        last_missing.alias("last_missing"),
        (last_missing - first_missing + 1).alias("missing"),
        col("before.received_at").alias("before_at"),
        col("here.received_at").alias("after_at"),
    )


def vote_regressions(valid_df: DataFrame) -> DataFrame:
    """Return valid messages with fewer votes than the previous message sent for the same film."""
    votes = materialize(
        valid_df.select("message_id", *FILM_KEY, "sent_at", "vote_count")
    )
    return (
        ordered_groups(votes, FILM_KEY, ["sent_at", "message_id"])
        .previous(previous_message_id="message_id", previous_votes="vote_count")
        .rows()
        .withColumn(
            "votes_lost", col("previous_votes").cast("bigint") - col("vote_count")
        )
        .filter(col("votes_lost") > 0)
    )


def sort_by_rating(valid_df: DataFrame) -> DataFrame:
    """Sort valid messages by descending rating and add `position`.

    Write out the result to preserve the order.
    """
    record_columns = (*FILM_KEY, "rating", "vote_count", "decade")
    # The sort scans its input several times, so stage it to decode the messages only once.
    records = save_scratch_table(valid_df.select("message_id", *record_columns))
    records = records.withColumn("best_first", -col("rating"))
    ranked_df = sort_and_number(records, ["best_first", "message_id"], "position")
    return ranked_df.select("message_id", "position", *record_columns)
