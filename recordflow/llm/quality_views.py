"""Feature extraction for the two co-training views of a document: content and metadata."""

from string import ascii_lowercase, ascii_uppercase, digits, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from recordflow.llm import ragged
from recordflow.llm.words import Words, split_words, hash_strings, hash_windows

_CHARACTER_CLASSES = (ascii_lowercase, ascii_uppercase, digits, *punctuation)
_CLASS_OF_BYTE = np.array(
    [[chr(byte) in members for members in _CHARACTER_CLASSES] for byte in range(256)],
    np.float32,
)
_WORD_SLOTS = 64
_CATEGORY_SLOTS = 48
_LENGTH_SLOTS = 12

CONTENT_SIZE = len(_CHARACTER_CLASSES) + 4 + _WORD_SLOTS
METADATA_SIZE = _CATEGORY_SLOTS + _LENGTH_SLOTS + 3


def extract_content_features(texts: pa.Array) -> np.ndarray:
    """Extract character class, repetition and hashed bag-of-words features, all in [0, 1]."""
    encoded = texts.cast(pa.binary()).to_numpy(zero_copy_only=False)
    byte_counts = np.zeros((len(texts), 256), np.float32)
    for row, text in enumerate(encoded):
        byte_counts[row] = np.bincount(np.frombuffer(text, np.uint8), minlength=256)

    words = split_words(texts)
    doc_indices = ragged.parent_indices(words.lengths)
    hashes = words.hashes()
    slots = doc_indices * _WORD_SLOTS + (hashes % np.uint64(_WORD_SLOTS)).astype(int)
    word_counts = np.bincount(slots, minlength=len(texts) * _WORD_SLOTS).reshape(
        -1, _WORD_SLOTS
    )
    char_features = np.sqrt(_shares(byte_counts @ _CLASS_OF_BYTE))
    return np.hstack(
        [
            char_features,
            _compute_repetition_ratios(words, doc_indices, hashes),
            _shares(word_counts),
        ]
    )


def extract_metadata_features(batch: pa.RecordBatch) -> np.ndarray:
    """Extract source, language, reported length and line layout features, without using any words."""
    row_indices = np.arange(len(batch))
    categories = np.zeros((len(batch), _CATEGORY_SLOTS))
    for name in ("source", "lang"):
        hashes = hash_strings(pc.binary_join_element_wise(name, batch[name], "="))
        categories[row_indices, (hashes % np.uint64(_CATEGORY_SLOTS)).astype(int)] = 1

    log_length = np.log2(batch["n_chars"].to_numpy().clip(0) + 1.0)
    length_buckets = np.eye(_LENGTH_SLOTS)[
        (log_length / 2).astype(int).clip(0, _LENGTH_SLOTS - 1)
    ]
    log_lines = np.log2(pc.count_substring(batch["text"], "\n").to_numpy() + 1.0)
    layout = (
        np.column_stack([log_length, log_lines, log_length - log_lines]).clip(0, 24)
        / 24
    )
    return np.hstack([categories, length_buckets, layout])


def _compute_repetition_ratios(
    words: Words, doc_indices: np.ndarray, hashes: np.ndarray
) -> np.ndarray:
    """Compute per-word rates of consecutive repeated words and of duplicate 1-, 2- and 4-grams."""
    n_texts = len(words.lengths)
    repeats_previous = (words.codes[1:] == words.codes[:-1]) & (
        doc_indices[1:] == doc_indices[:-1]
    )
    repeat_counts = [np.bincount(doc_indices[1:][repeats_previous], minlength=n_texts)]
    for width in (1, 2, 4):
        starts, ngram_doc_indices = words.windows(width)
        ngram_hashes = (hash_windows(hashes, width)[starts] >> np.uint64(32)).astype(
            np.int64
        )
        keys = np.sort(ngram_doc_indices << 32 | ngram_hashes)
        repeat_counts.append(
            np.bincount(keys[1:][np.diff(keys) == 0] >> 32, minlength=n_texts)
        )
    return np.column_stack(repeat_counts) / np.maximum(words.lengths, 1)[:, None]


def _shares(counts: np.ndarray) -> np.ndarray:
    return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
