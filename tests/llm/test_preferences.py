"""Tests for preference data formatting. All chat turns are synthetic."""

from collections import defaultdict
from random import Random

import pytest
from pyspark.sql.functions import lit

from recordflow.llm.preferences import (
    ChatTemplate,
    format_labelled_turns,
    format_preferences,
)
from recordflow.sources.literals import literal_rows

COMPACT_TEMPLATE = ChatTemplate(
    before_role="[", after_role="]", end_of_turn=".", between_turns=" "
)


def create_turns_df(spark, rows):
    df = literal_rows(
        spark, "conv_id bigint, turn bigint, role string, text string", rows
    )
    return df.withColumns(
        dict.fromkeys(["chosen", "segment", "fork", "prompt"], lit("mine"))
    )


def get_masked_spans(row, side):
    return [row[side][start:end] for start, end in row[f"{side}_mask"]]


def test_formats_prompt_completions_and_masks(spark):
    shared = [
        (1, 0, "user", "Hi 😀"),
        (1, 1, "assistant", "Hello"),
        (1, 2, "user", "2+2?"),
    ]
    chosen = [
        (1, 3, "assistant", "4 😀"),
        (1, 4, "user", "Sure?"),
        (1, 5, "assistant", "Yes"),
    ]
    rejected = [(1, 3, "assistant", "5"), (1, 4, "user", "Sure?")]
    formatted_df = format_preferences(
        create_turns_df(spark, chosen + shared),
        create_turns_df(spark, shared + rejected),
    )
    (row,) = formatted_df.collect()
    assert (row.segment, row.prompt_turns, row.usable) == (0, 3, True)
    assert row.prompt.endswith("Hello<|im_end|>\n<|im_start|>user\n2+2?<|im_end|>\n")
    assert (
        row.rejected
        == "<|im_start|>assistant\n5<|im_end|>\n<|im_start|>user\nSure?<|im_end|>\n"
    )
    assert get_masked_spans(row, "chosen") == ["4 😀<|im_end|>", "Yes<|im_end|>"]
    assert get_masked_spans(row, "rejected") == ["5<|im_end|>"]


def test_single_table_input_treats_unlabelled_turns_as_shared(spark):
    rows = [
        (1, 0, "system", "Be brief", None),
        (1, 1, "user", "2+2?", True),
        (1, 1, "user", "2+2?", False),
        (1, 2, "assistant", "4", True),
        (1, 2, "assistant", "5", False),
    ]
    schema = "conv_id bigint, turn int, role string, text string, is_chosen boolean"
    (row,) = format_labelled_turns(
        literal_rows(spark, schema, rows), COMPACT_TEMPLATE
    ).collect()
    assert row.prompt == "[system]Be brief. [user]2+2?. "
    assert (get_masked_spans(row, "chosen"), get_masked_spans(row, "rejected")) == (
        ["4."],
        ["5."],
    )


def test_query_plan_has_no_python_udfs(spark, capsys):
    turns_df = create_turns_df(spark, [(1, 0, "user", "Hi")])
    format_preferences(turns_df, turns_df).explain()
    assert "Python" not in capsys.readouterr().out


def test_handles_edge_case_rows(spark):
    long_text = "x" * 1_000_000
    shared = [
        (1, 0, None, None),
        (None, 0, "user", long_text),
        (3, 0, "user", "b"),
        (3, 0, "user", "a"),
    ]
    chosen = [
        *shared,
        (1, 0, "", ""),
        (2, 7, "assistant", "alone"),
        (3, None, "assistant", "late"),
    ]
    formatted_df = format_preferences(
        create_turns_df(spark, chosen),
        create_turns_df(spark, shared + shared),
        COMPACT_TEMPLATE,
    )
    result_df = formatted_df.orderBy("conv_id", "segment").select(
        "prompt", "chosen", "rejected", "usable"
    )
    assert result_df.collect() == [
        (f"[user]{long_text}. ", "", "", False),
        ("[]. ", "", "", False),
        ("", "[assistant]alone. ", "", False),
        ("[user]a. [user]b. ", "", "", False),
        ("", "[assistant]late. ", "", False),
    ]
    assert (
        format_preferences(
            create_turns_df(spark, []), create_turns_df(spark, [])
        ).collect()
        == []
    )


@pytest.mark.parametrize("turns_per_row", [3, 1024])
def test_concatenated_segments_match_reference_rendering(spark, turns_per_row):
    def generate_conversation(rng):
        texts = rng.choices("ab", [9, 1], k=rng.randint(1, 12))
        return [
            (("user", "assistant")[pos % 2], text) for pos, text in enumerate(texts)
        ]

    def render(turns):
        return "".join(f"[{role}]{text}. " for role, text in turns)

    rng, expected = Random(0), {}
    pairs = [
        (generate_conversation(rng), generate_conversation(rng)) for _ in range(80)
    ]
    for conv_id, pair in enumerate(pairs):
        prefix_length = max(
            n for n in range(min(map(len, pair)) + 1) if pair[0][:n] == pair[1][:n]
        )
        answers = [
            text + "." for role, text in pair[0][prefix_length:] if role == "assistant"
        ]
        completions = [render(side[prefix_length:]) for side in pair]
        expected[conv_id] = [
            render(pair[0][:prefix_length]),
            *completions,
            "".join(answers),
        ]

    sides = [
        [
            (n, pos, *turn)
            for n, pair in enumerate(pairs)
            for pos, turn in enumerate(pair[side])
        ]
        for side in (0, 1)
    ]
    formatted_df = format_preferences(
        *(create_turns_df(spark, side) for side in sides),
        COMPACT_TEMPLATE,
        turns_per_row,
    )
    actual = defaultdict(lambda: [""] * 4)
    for row in formatted_df.orderBy("segment").collect():
        parts = [
            row.prompt,
            row.chosen,
            row.rejected,
            "".join(get_masked_spans(row, "chosen")),
        ]
        actual[row.conv_id] = [
            a + b for a, b in zip(actual[row.conv_id], parts, strict=True)
        ]
    assert actual == expected
