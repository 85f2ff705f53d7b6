"""Format pairs of chosen and rejected conversations for preference training.

All transformations use column expressions, so no Python runs on the executors.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_position,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    length,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from recordflow.operators.skew import semi_join, lookup
from recordflow.sources.scratch import materialize

_PREFERENCE_SIDES = ("chosen", "rejected")
_MAX_TURN = 2**63 - 1


@dataclass(frozen=True)
class ChatTemplate:
    """Turn delimiters (ChatML by default) and the role whose turns the model is trained on."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    end_of_turn: str = "<|im_end|>"
    between_turns: str = "\n"
    trained_role: str = "assistant"

    def header(self, turn: Column) -> Column:
        return concat(lit(self.before_role), turn["role"], lit(self.after_role))

    def render(self, turns: Column) -> Column:
        suffix = lit(self.end_of_turn + self.between_turns)
        rendered = transform(
            turns, lambda turn: concat(self.header(turn), turn["text"], suffix)
        )
        return array_join(rendered, "")

    def mask(self, turns: Column) -> Column:
        """Return the spans of the trained role's text and end-of-turn markers in `render(turns)`."""

        def make_state(spans: Column, offset: Column) -> Column:
            return struct(spans.alias("spans"), offset.alias("place"))

        def add_turn(acc: Column, turn: Column) -> Column:
            start = acc["place"] + length(self.header(turn))
            end = start + length(turn["text"]) + len(self.end_of_turn)
            appended = array_append(
                acc["spans"], struct(start.alias("start"), end.alias("end"))
            )
            spans = when(turn["role"] == self.trained_role, appended).otherwise(
                acc["spans"]
            )
            return make_state(spans, end + len(self.between_turns))

        empty_spans = array().cast("array<struct<start: int, end: int>>")
        return aggregate(turns, make_state(empty_spans, lit(0)), add_turn)["spans"]


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate | None = None,
    turns_per_row: int = 1024,
) -> DataFrame:
    """Render each pair as a prompt (its longest common prefix of turns) and two completions.

    Both inputs have one row per turn: `conv_id`, `turn`, `role` and `text`. Turns match when their
    role and text are equal. The result has `conv_id`, `segment`, `prompt_turns`, `prompt`, the
    completions `chosen` and `rejected`, and their loss masks `chosen_mask` and `rejected_mask`.
    Mask spans are in code points, end exclusive. `usable` is true when both masks are non-empty.

    A pair produces one row, with segment 0, unless its turn numbers reach `turns_per_row`. It is
    then split across rows whose strings concatenate in `segment` order, so no conversation is too
    long for a task. Both sides of such a pair must use the same numbers for their shared turns.

    A null role or text is treated as empty, and duplicate rows count once. Distinct turns with the
    same number are sorted by role and text; unnumbered turns come last, in a separate segment.
    Rows with a null `conv_id` form one conversation. A side that is missing, or is a prefix of the
    other, has an empty completion. Other columns are ignored, and empty input gives empty output.
    """
    columns = ("conv_id", "turn", "role", "text")
    chosen = chosen.select(*columns, lit(True).alias("is_chosen"))
    rejected = rejected.select(*columns, lit(False).alias("is_chosen"))
    return format_labelled_turns(chosen.unionByName(rejected), template, turns_per_row)


def format_labelled_turns(
    labelled: DataFrame, template: ChatTemplate | None = None, turns_per_row: int = 1024
) -> DataFrame:
    """Format preference pairs from a single table whose `is_chosen` column identifies the side.

    A turn with a null `is_chosen` belongs to both sides; see `format_preferences` for all other
    cases. If a pair's turns are co-located, both sides are shuffled in one row, where the shared
    turns compress to little more than one copy.
    """
    template = template or ChatTemplate()
    turns = _segment_turns(labelled, turns_per_row)
    segments = lookup(
        _segments(turns),
        _find_divergent_segments(turns),
        ["conv_id"],
        spread_by=["segment"],
    )

    turn_matches = zip_with(
        "chosen", "rejected", lambda left, right: left.eqNullSafe(right)
    )
    prefix_length = (
        array_position(array_append(turn_matches, False), False).cast("int") - 1
    )
    segments = segments.withColumn(
        "prompt_turns", when(col("segment") > col("fork"), 0).otherwise(prefix_length)
    )
    completions = {
        side: F.slice(side, col("prompt_turns") + 1, size(side))
        for side in _PREFERENCE_SIDES
    }
    formatted = segments.select(
        "conv_id",
        "segment",
        "prompt_turns",
        template.render(F.slice("chosen", 1, col("prompt_turns"))).alias("prompt"),
        *(template.render(turns).alias(side) for side, turns in completions.items()),
        *(
            template.mask(turns).alias(f"{side}_mask")
            for side, turns in completions.items()
        ),
    )
    is_usable = (size("chosen_mask") > 0) & (size("rejected_mask") > 0)
    return formatted.withColumn("usable", is_usable)


def _segment_turns(df: DataFrame, turns_per_row: int) -> DataFrame:
    turn_number = coalesce(col("turn").cast("bigint"), lit(_MAX_TURN))
    message = struct(
        *(coalesce(name, lit("")).alias(name) for name in ("role", "text"))
    )
    turn = struct(turn_number.alias("number"), message.alias("said"))
    is_chosen = col("is_chosen")
    return df.select(
        "conv_id",
        call_function("div", turn_number, lit(turns_per_row)).alias("segment"),
        when(is_chosen.isNull() | is_chosen, turn).alias("chosen"),
        when(is_chosen.isNull() | ~is_chosen, turn).alias("rejected"),
    )


def _segments(turns: DataFrame) -> DataFrame:
    """Collect each side's (role, text) in turn order, per conversation and segment."""
    sorted_messages = [
        sort_array(collect_set(side))["said"].alias(side) for side in _PREFERENCE_SIDES
    ]
    return turns.groupBy("conv_id", "segment").agg(*sorted_messages)


def _find_divergent_segments(turns: DataFrame) -> DataFrame:
    """Find the first segment where the sides differ, for the few pairs that extend past segment 0."""
    long_conv_ids = materialize(
        turns.filter("segment != 0").select("conv_id").distinct()
    )
    segments = _segments(semi_join(turns, long_conv_ids, spread_by=["segment"]))
    divergent = segments.filter(col("chosen") != col("rejected"))
    return divergent.groupBy("conv_id").agg(F.min("segment").alias("fork"))
