"""Tests for word arrays and sliding windows against a pure Python reference."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from recordflow.llm import words as words_module
from recordflow.llm.words import find_first_equal_window, scramble, split_words
from tests.llm.corpus import sliding_windows, words_of

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("ab\u00e9\u00a0\x00\x1c \t\n\v\f\r", max_size=30), max_size=6
)


@settings(database=None, deadline=None)
@given(TEXTS_STRATEGY)
def test_split_and_join_preserves_words(texts):
    words = split_words(pa.array(texts, pa.string()))
    joined = words.joined(np.arange(len(words.codes)), words.lengths)
    assert joined.to_pylist() == [" ".join(words_of(text)) for text in texts]


@settings(database=None, deadline=None)
@given(TEXTS_STRATEGY, st.integers(1, 4))
def test_each_window_maps_to_first_occurrence(texts, width):
    words = split_words(pa.array(texts, pa.string()))
    windows = [
        window for text in texts for window in sliding_windows(words_of(text), width)
    ]
    first_indices = find_first_equal_window(words, words.windows(width)[0], width)
    assert first_indices.tolist() == [windows.index(window) for window in windows]


def test_hash_collisions_do_not_cause_false_matches(monkeypatch):
    def hash_with_collisions(values, seed=0):
        return scramble(values * seed, seed)

    monkeypatch.setattr(words_module, "scramble", hash_with_collisions)
    words = split_words(pa.array(["a b c a b"]))
    assert find_first_equal_window(words, words.windows(2)[0], 2).tolist() == [
        0,
        1,
        2,
        0,
    ]
