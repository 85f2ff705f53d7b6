"""Subword tokenization using a tokenizer file from the `tokenizers` library."""

import os
from dataclasses import dataclass
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from recordflow.llm import ragged
from recordflow.llm.words import Words, split_words

# Limit the word cache to about 60 MB per Python worker.
_REMEMBERED_WORDS = 2_000_000
_MAX_CACHE_BYTES = 32 << 20
_WORDS_PER_CALL = 256


def resolve_tokenizer_path(
    name: str = "word_bpe_49k.json", directory: str | None = None
) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to TOKENIZER_DIR."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            "Set TOKENIZER_DIR to the folder that holds the tokenizer files"
        )
    return os.path.join(directory, name)


@dataclass(frozen=True)
class Subwords:
    """A broadcast tokenizer for use in Spark tasks. Only the driver needs the tokenizer file."""

    shared: Broadcast
    size: int

    @staticmethod
    def from_file(spark: SparkSession, path: str) -> "Subwords":
        definition = Path(path).read_text(encoding="utf-8")
        vocab_size = Tokenizer.from_str(definition).get_vocab_size()
        return Subwords(spark.sparkContext.broadcast(Encoder(definition)), vocab_size)

    def encoder(self) -> "Encoder":
        """Return this Python worker's encoder, which Spark caches while its tasks keep using it."""
        return self.shared.value


def append_end_token(
    ids: np.ndarray, bounds: np.ndarray, end_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Append `end_id` to each text and return the updated token ids and bounds."""
    return np.insert(ids, bounds[1:], end_id), bounds + np.arange(len(bounds))


def gather_token_ids(
    words: Words, ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return token ids and per-text bounds, given each distinct word's range in `ids`."""
    lengths = (ends - starts)[words.codes]
    return (
        ids[ragged.concat_ranges(starts[words.codes], lengths)],
        ragged.lengths_to_bounds(lengths)[words.bounds],
    )


class Encoder:
    """Caches token ids per word if the tokenizer drops whitespace and encodes words independently.

    Encoding only a batch's few cache misses takes a tenth of the time of encoding all its words.
    """

    def __init__(self, definition: str):
        self._definition = definition
        self._words = pa.array([], pa.string())
        self._ids = np.zeros(0, np.int32)
        self._bounds = np.zeros(1, np.int64)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _is_wordwise(self) -> bool:
        probe = " It's  two\twords,\r\n12 more .\v\f"
        return np.array_equal(
            self._encode_whole(probe.split())[0], self._encode_whole([probe])[0]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and per-text bounds."""
        if not self._is_wordwise:
            return self._encode_whole(texts.to_pylist())
        words = split_words(texts)
        cache_indices = self._remember(words.vocabulary)
        return gather_token_ids(
            words,
            self._ids,
            self._bounds[cache_indices],
            self._bounds[cache_indices + 1],
        )

    def encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode each word independently, without caching. Return token ids and per-word bounds."""
        word_list = words.to_numpy(zero_copy_only=False).tolist()
        ids = [np.zeros(0, np.int32)]
        lengths = [np.zeros(0, np.int64)]
        for start in range(0, len(word_list), _WORDS_PER_CALL):
            chunk = word_list[start : start + _WORDS_PER_CALL]
            encoding = self._tokenizer.encode(
                chunk, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, np.int32))
            lengths.append(
                np.bincount(np.array(encoding.word_ids, int), minlength=len(chunk))
            )
        return np.concatenate(ids), ragged.lengths_to_bounds(np.concatenate(lengths))

    def _encode_whole(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.int32
        )
        return ids, ragged.lengths_to_bounds(np.fromiter(map(len, encodings), np.int64))

    def _remember(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct word, adding any that are missing."""
        if (
            len(self._words) > _REMEMBERED_WORDS
            or self._words.nbytes > _MAX_CACHE_BYTES
        ):
            self._forget_later_half()
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        self._add(words.take(misses))
        return cache_indices

    def _add(self, words: pa.Array) -> None:
        ids, bounds = self.encode_words(words)
        self._words = pa.concat_arrays([self._words, words])
        self._bounds = np.append(self._bounds, len(self._ids) + bounds[1:])
        self._ids = np.append(self._ids, ids)

    def _forget_later_half(self) -> None:
        """Evict the newer half of the cache, since frequent words tend to be cached early."""
        num_retained = len(self._words) // 2
        self._words, self._bounds = (
            self._words[:num_retained],
            self._bounds[: num_retained + 1],
        )
        self._ids = self._ids[: self._bounds[-1]]
