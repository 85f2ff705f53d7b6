"""Vectorized word splitting, hashing and sliding windows for batches of texts."""

from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from recordflow.llm import ragged

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _MIX_1, _MIX_2 = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts in order, dictionary-encoded with a per-batch vocabulary."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return each word's hash. Unlike dictionary codes, hashes are stable across batches."""
        return hash_strings(self.vocabulary)[self.codes]

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and text index of each `width`-word window within a text."""
        counts = np.maximum(self.lengths - width + 1, 0)
        return ragged.concat_ranges(self.bounds[:-1], counts), ragged.parent_indices(
            counts
        )

    def padded(self, lengths: np.ndarray) -> "Words":
        """Pad each text to the given length with the empty string, which is never a real word."""
        bounds = ragged.lengths_to_bounds(lengths)
        codes = np.full(bounds[-1], len(self.vocabulary), self.codes.dtype)
        codes[ragged.concat_ranges(bounds[:-1], self.lengths)] = self.codes
        pad_token = pa.array([""], self.vocabulary.type)
        return Words(pa.concat_arrays([self.vocabulary, pad_token]), codes, bounds)

    def joined(self, positions: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Join the words at `positions` into space-separated strings of `lengths` words."""
        selected_words = self.vocabulary.take(self.codes[positions])
        return pc.binary_join(
            ragged.to_list_array(selected_words, ragged.lengths_to_bounds(lengths)), " "
        )


def split_words(texts: pa.Array) -> Words:
    """Split texts on runs of space, tab, line feed, vertical tab, form feed and carriage return."""
    trimmed = pc.ascii_trim_whitespace(texts.cast(pa.string()))
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    encoded = word_lists.flatten().dictionary_encode()
    bounds = ragged.lengths_to_bounds(
        word_lists.value_lengths().fill_null(0).to_numpy()
    )
    return Words(encoded.dictionary, encoded.indices.to_numpy(), bounds)


def hash_strings(strings: pa.Array) -> np.ndarray:
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def scramble(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Map integers one-to-one to pseudorandom 64-bit values using SplitMix64."""
    mixed = (values.astype(np.uint64) + np.uint64(seed + 1)) * _GOLDEN
    for shift, factor in ((30, _MIX_1), (27, _MIX_2)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= factor
    return mixed ^ (mixed >> np.uint64(31))


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute a polynomial hash of every full window `hashes[i : i + width]`."""
    num_windows = max(len(hashes) - width + 1, 0)
    window_hashes = hashes[:num_windows].copy()
    for offset in range(1, width):
        window_hashes *= _GOLDEN
        window_hashes += hashes[offset : offset + num_windows]
    return window_hashes


def windows_equal(
    codes: np.ndarray,
    starts: np.ndarray,
    other_codes: np.ndarray,
    other_starts: np.ndarray,
    width: int,
) -> np.ndarray:
    """Compare windows of `codes` and `other_codes` pairwise for exact equality."""
    is_equal = np.ones(len(starts), bool)
    for offset in range(width):
        is_equal &= codes[offset:][starts] == other_codes[offset:][other_starts]
    return is_equal


def find_first_equal_window(words: Words, starts: np.ndarray, width: int) -> np.ndarray:
    """Return the index in `starts` of each window's first exact occurrence.

    Windows are sorted by hash, then verified word by word. A collision triggers a retry with a
    new seed.
    """
    for seed in count():
        word_hashes = scramble(np.arange(len(words.vocabulary)), seed)[words.codes]
        hashes = hash_windows(word_hashes, width)[starts]
        order = np.argsort(hashes)
        run_starts = ragged.run_starts(hashes[order])
        first_indices = np.empty_like(order)
        first_indices[order] = np.repeat(
            np.minimum.reduceat(order, run_starts),
            np.diff(run_starts, append=len(order)),
        )
        duplicates = np.flatnonzero(first_indices != np.arange(len(first_indices)))
        is_equal = windows_equal(
            words.codes,
            starts[duplicates],
            words.codes,
            starts[first_indices[duplicates]],
            width,
        )
        if is_equal.all():
            return first_indices
