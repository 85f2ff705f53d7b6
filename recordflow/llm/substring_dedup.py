"""Exact substring deduplication across a corpus, using super-k-mer partitioning.

Adapts the k-mer counting approach (Deorowicz et al., "KMC 2", 2015) to words instead of bases. A
window's minimiser is the minimum hash of its word n-grams, so identical windows always share a
minimiser and adjacent windows usually do. Each run of windows with the same minimiser is shuffled
to that minimiser's bucket as one string, about a seventh of the size of the individual windows.
Each bucket expands the strings and sorts the windows to tell first occurrences from duplicates.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from recordflow.llm import ragged
from recordflow.llm.blocks import Blocks, ShuffleStep
from recordflow.llm.documents import select_texts
from recordflow.llm.words import (
    find_first_equal_window,
    scramble,
    split_words,
    hash_windows,
)

_RESULT_SCHEMA = (
    "doc_id bigint, n_words bigint, n_removed bigint, kept_text string, "
    "removed_spans array<struct<start: bigint, end: bigint>>"
)
_SUPER_K_MER_FIELDS = {"doc_id": pa.int64(), "place": pa.int32(), "words": pa.string()}

# These settings only affect bucket assignment, never which windows are counted.
_SAMPLE_FRACTION = 1 / 16
_MAX_HOT_MINIMISERS = 1 << 20
_BLOCK_BYTES_PER_HOT_RUN = 512


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, minimiser: int = 4
) -> DataFrame:
    """Remove every word covered by a window of `window` words that has an earlier occurrence.

    Occurrences are ordered by document id, then by position. Words are split on ASCII whitespace
    and compared exactly. Duplicates are detected on the original input, before any removal.
    `minimiser` is the n-gram length used to partition the windows; it doesn't affect the result.

    Returns one row per input row with `doc_id`, `n_words`, `n_removed`, `kept_text` (the remaining
    words, joined by spaces) and `removed_spans` (zero-based word offsets, end exclusive). Null
    text is treated as empty, and text shorter than a window is kept in full. Null ids sort last.
    Rows with the same id are ordered arbitrarily, so a duplicate row's windows count as
    duplicates. Other columns are ignored, and empty input produces empty output.
    """
    if window < 1 or minimiser < 1:
        raise ValueError("Windows and minimisers need at least one word")
    texts = select_texts(docs)
    blocks = Blocks(texts)
    deduplicator = _WindowDeduplicator(window, min(minimiser, window))
    hot_keys = _hot_minimisers(
        texts, deduplicator, blocks.block_bytes / _BLOCK_BYTES_PER_HOT_RUN
    )
    build_super_kmers = partial(
        deduplicator.fold,
        docs.sparkSession.sparkContext.broadcast(hot_keys),
        blocks.count,
    )
    partition_step = ShuffleStep(build_super_kmers, _SUPER_K_MER_FIELDS, zstd_level=6)
    dedup_step = ShuffleStep(
        deduplicator.find_novel, {"place": pa.int32(), "windows": pa.int32()}
    )
    return blocks.consult(
        partition_step, dedup_step, deduplicator.remove_others, _RESULT_SCHEMA
    )


@dataclass(frozen=True)
class _WindowDeduplicator:
    width: int
    minimiser_width: int

    def minimisers(self, word_hashes: np.ndarray) -> np.ndarray:
        """Compute each window's minimiser as a sliding minimum, doubling the span on each pass."""
        min_hashes = scramble(hash_windows(word_hashes, self.minimiser_width))
        span = 1
        target_span = self.width - self.minimiser_width + 1
        while span < target_span:
            step = min(span, target_span - span)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            span = span + step
        return min_hashes

    def fold(
        self, hot_keys: Broadcast, num_buckets: int, block: pa.RecordBatch
    ) -> tuple[np.ndarray, dict]:
        """Bucket a block's distinct super-k-mers. Later copies can't contain a first occurrence."""
        words = split_words(block["text"])
        hashes = words.hashes()
        starts, text_indices = words.windows(self.width)
        partition_keys = self.minimisers(hashes)[starts]
        is_hot = np.isin(partition_keys, hot_keys.value)
        if is_hot.any():
            partition_keys[is_hot] = hash_windows(hashes, self.width)[starts[is_hot]]

        run_starts = ragged.run_starts(partition_keys, text_indices)
        lengths = np.diff(run_starts, append=len(starts)) + self.width - 1
        super_kmers = words.joined(
            ragged.concat_ranges(starts[run_starts], lengths), lengths
        ).dictionary_encode()
        distinct_runs = run_starts[
            np.unique(super_kmers.indices.to_numpy(), return_index=True)[1]
        ]
        return scramble(partition_keys[distinct_runs]) % np.uint64(num_buckets), {
            "doc_id": block["doc_id"].take(text_indices[distinct_runs]),
            "place": starts[distinct_runs],
            "words": super_kmers.dictionary,
        }

    def find_novel(self, super_kmers: pa.RecordBatch) -> tuple[np.ndarray, dict]:
        """Return the ranges of first-occurrence windows, keyed by source block."""
        super_kmers = super_kmers.sort_by(
            [(name, "ascending") for name in ("doc_id", "sender", "place")]
        )
        words = split_words(super_kmers["words"])
        starts, row_indices = words.windows(self.width)
        is_first = find_first_equal_window(words, starts, self.width) == np.arange(
            len(starts)
        )
        run_starts = ragged.run_starts(row_indices, is_first)
        lengths = np.diff(run_starts, append=len(starts))[is_first[run_starts]]
        run_starts = run_starts[is_first[run_starts]]
        row_indices = row_indices[run_starts]
        positions = (
            super_kmers["place"].to_numpy()[row_indices]
            + starts[run_starts]
            - words.bounds[row_indices]
        )
        return super_kmers["sender"].to_numpy()[row_indices], {
            "place": positions,
            "windows": lengths,
        }

    def remove_others(
        self, block: pa.RecordBatch, first_occurrences: pa.RecordBatch
    ) -> pa.Table:
        words = split_words(block["text"])
        num_words = len(words.codes)
        positions = first_occurrences["place"].to_numpy()
        starts, _ = words.windows(self.width)
        is_first = ragged.coverage_mask(
            positions, positions + first_occurrences["windows"].to_numpy(), num_words
        )
        duplicate_starts = starts[~is_first[starts]]
        is_removed = ragged.coverage_mask(
            duplicate_starts, duplicate_starts + self.width, num_words
        )
        n_removed = ragged.segment_sums(is_removed, words.bounds)
        return pa.table(
            {
                "doc_id": block["doc_id"],
                "n_words": words.lengths,
                "n_removed": n_removed,
                "kept_text": words.joined(
                    np.flatnonzero(~is_removed), words.lengths - n_removed
                ),
                "removed_spans": _spans(is_removed, words.bounds),
            }
        )


def _spans(mask: np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    """Return each text's contiguous word spans where `mask` is true."""
    text_indices = ragged.parent_indices(np.diff(bounds))
    run_starts = ragged.run_starts(mask, text_indices)
    starts = run_starts[mask[run_starts]]
    ends = np.append(run_starts, len(mask))[1:][mask[run_starts]]
    text_offsets = bounds[text_indices[starts]]
    spans = pc.make_struct(
        starts - text_offsets, ends - text_offsets, field_names=["start", "end"]
    )
    return ragged.to_list_array(spans, np.searchsorted(starts, bounds))


def _hot_minimisers(
    texts: DataFrame, shape: _WindowDeduplicator, most_runs: float
) -> np.ndarray:
    """Find boilerplate minimisers that would cause skew, so their windows use the window hash."""

    def extract_run_minimisers(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = split_words(batch["text"])
            starts, text_indices = words.windows(shape.width)
            minimisers = shape.minimisers(words.hashes())[starts].view(np.int64)
            yield pa.record_batch(
                {"minimiser": minimisers[ragged.run_starts(minimisers, text_indices)]}
            )

    runs = texts.sample(_SAMPLE_FRACTION, seed=0).mapInArrow(
        extract_run_minimisers, "minimiser bigint"
    )
    hot_keys = (
        runs.groupBy("minimiser")
        .count()
        .filter(col("count") > most_runs * _SAMPLE_FRACTION)
    )
    top_keys = hot_keys.orderBy(desc("count")).limit(_MAX_HOT_MINIMISERS)
    return top_keys.toArrow()["minimiser"].to_numpy().view(np.uint64)
