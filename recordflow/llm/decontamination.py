"""Detect and remove benchmark contamination in training documents.

The benchmark's word windows (n-grams) are hashed into a broadcast set, so documents are scanned
without a shuffle. Every hash match is verified word by word.

Both sides use the same normalisation: A-Z are lower-cased, and every non-alphanumeric ASCII
character is a word separator. An item shorter than the window size is treated as a single window.
"""

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    concat,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from recordflow.llm import ragged
from recordflow.llm.documents import sanitize_text
from recordflow.llm.words import (
    Words,
    scramble,
    split_words,
    hash_windows,
    windows_equal,
)
from recordflow.llm.workers import configure_workers
from recordflow.session import broadcast_bytes
from recordflow.sources.scratch import save_scratch_table

_WORD = re.compile(r"[0-9A-Za-z\x80-\U0010ffff]+")
_BYTE_NORMALISATION_TABLE = bytes(
    byte if _WORD.match(chr(byte)) else ord(" ") for byte in range(256)
).lower()
_MATCH_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "hit_words": pa.list_(pa.int32()),
        "item_ids": pa.list_(pa.string()),
    }
)
# Each word takes at least 2 bytes of text, and its window takes 20 bytes in the set.
_SET_BYTES_PER_TEXT_BYTE = 10
_MIN_SET_BYTES = 4096


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, percent: int = 5
) -> DataFrame:
    """Report each document's n-gram overlap with `benchmark` (item_id, text).

    Returns one row per input row with `doc_id`, `n_words`, `hit_words` (zero-based word indices),
    `item_ids` (distinct, sorted strings) and `contaminated`, which is true if there is a match and
    at least `percent` percent of the words are matched.

    Null text is treated as empty on both sides. Items that share an id count as one, and a null
    item id becomes the empty string. Document ids are passed through, so they may be null or
    duplicated. Other columns are ignored. Empty `docs` yields no rows, and an empty `benchmark`
    yields no matches.
    """
    matches_df = _scan_for_matches(docs.select("doc_id", "text"), benchmark, window)
    return matches_df.select(
        "row.doc_id", "found.*", _is_contaminated(percent).alias("contaminated")
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, percent: int = 5
) -> DataFrame:
    """Drop the rows that `find_contamination` flags as contaminated, preserving all columns."""
    return (
        _scan_for_matches(docs, benchmark, window)
        .where(~_is_contaminated(percent))
        .select("row.*")
    )


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, window: int = 13
) -> DataFrame:
    """Remove matched spans from `text`, preserving all rows and columns. Null text stays null."""

    @arrow_udf("string")
    def remove_spans(texts: pa.Array, hit_words: pa.Array) -> pa.Array:
        return pa.array(
            map(_remove_words, texts.to_pylist(), hit_words.to_pylist()), pa.string()
        )

    hit_words = col("found.hit_words")
    matched_text = when(size(hit_words) > 0, sanitize_text("row.text"))
    row = col("row").withField(
        "text", coalesce(remove_spans(matched_text, hit_words), "row.text")
    )
    return (
        _scan_for_matches(docs, benchmark, window)
        .select(row.alias("row"))
        .select("row.*")
    )


class WindowSet:
    """An index of benchmark item windows, grouped by window width and sorted by hash."""

    def __init__(self, items: pa.Table, window: int):
        self._ids = items["item_id"].combine_chunks().cast(pa.string())
        self._words = words = _split_normalised_words(items["text"].combine_chunks())
        self._by_width: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        widths = np.minimum(words.lengths, window)
        for width in np.unique(widths[widths > 0]).tolist():
            starts, item_indices = words.windows(width)
            starts = starts[widths[item_indices] == width]
            hashes = hash_windows(scramble(words.codes), width)[starts]
            order = np.argsort(hashes, kind="stable")
            order = order[~self._repeats_previous(starts[order], width)]
            self._by_width[width] = hashes[order], starts[order].astype(np.int32)

    def search(self, texts: pa.Array) -> pa.StructArray:
        words = _split_normalised_words(texts)
        is_hit = np.zeros(len(words.codes), bool)
        doc_item_pairs = _BufferedIntSet()
        n_items = max(len(self._ids), 1)
        for starts, width, item_indices in self._occurrences(words):
            is_hit[starts[:, None] + np.arange(width)] = True
            doc_item_pairs.add(
                _get_document_indices(words, starts) * n_items + item_indices
            )

        hits = np.flatnonzero(is_hit)
        pairs = doc_item_pairs.members()
        word_indices = (hits - words.bounds[_get_document_indices(words, hits)]).astype(
            np.int32
        )
        item_bounds = np.searchsorted(pairs // n_items, np.arange(len(texts) + 1))
        columns = [
            words.lengths,
            ragged.to_list_array(word_indices, np.searchsorted(hits, words.bounds)),
            ragged.to_list_array(self._ids.take(pairs % n_items), item_bounds),
        ]
        return pa.StructArray.from_arrays(columns, fields=list(_MATCH_TYPE))

    def _occurrences(
        self, words: Words
    ) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
        """Yield verified matches as (starts, width, item indices), probing equal hashes in turn."""
        benchmark_codes = (
            pc.index_in(words.vocabulary, self._words.vocabulary)
            .fill_null(-1)
            .to_numpy()
        )
        codes = benchmark_codes[words.codes]
        word_hashes = scramble(benchmark_codes)[words.codes]
        oov_prefix_sums = ragged.lengths_to_bounds(codes < 0)
        for width, (hashes, item_starts) in self._by_width.items():
            starts, _ = words.windows(width)
            starts = starts[oov_prefix_sums[starts] == oov_prefix_sums[starts + width]]
            probe_hashes = hash_windows(word_hashes, width)[starts]
            slots = np.searchsorted(hashes, probe_hashes)
            while len(slots):
                is_candidate = (slots < len(hashes)) & (
                    hashes.take(slots, mode="clip") == probe_hashes
                )
                starts = starts[is_candidate]
                probe_hashes = probe_hashes[is_candidate]
                slots = slots[is_candidate]
                candidate_starts = item_starts[slots]
                is_match = windows_equal(
                    codes, starts, self._words.codes, candidate_starts, width
                )
                yield starts[is_match], width, _get_document_indices(
                    self._words, candidate_starts[is_match]
                )
                slots = slots + 1

    def _repeats_previous(self, starts: np.ndarray, width: int) -> np.ndarray:
        codes = self._words.codes
        item_indices = _get_document_indices(self._words, starts)
        is_equal = windows_equal(codes, starts[1:], codes, starts[:-1], width)
        return np.append(False, is_equal & (item_indices[1:] == item_indices[:-1]))


class _BufferedIntSet:
    """An integer set that buffers small arrays, and sorts and deduplicates as its size doubles."""

    def __init__(self):
        self._parts = [np.zeros(0, np.int64)]
        self._unsorted = 0

    def add(self, numbers: np.ndarray) -> None:
        self._parts.append(numbers)
        self._unsorted += len(numbers)
        if self._unsorted > len(self._parts[0]):
            self._parts, self._unsorted = [self.members()], 0

    def members(self) -> np.ndarray:
        """Return the distinct values in ascending order."""
        numbers = np.sort(np.concatenate(self._parts))
        return numbers[ragged.run_starts(numbers)]


def _scan_for_matches(docs: DataFrame, benchmark: DataFrame, window: int) -> DataFrame:
    """Return each document as a `row` struct, with its benchmark matches in `found`.

    If the window set is too large for one broadcast, the benchmark is split into shards and the
    documents are scanned once per shard.
    """
    if window < 1:
        raise ValueError("A window needs at least one word")
    spark = docs.sparkSession
    configure_workers(spark)
    items = benchmark.select(
        sanitize_text("item_id").alias("item_id"), sanitize_text().alias("text")
    )
    items = items.distinct()
    estimated_bytes = octet_length("text").cast("bigint") * _SET_BYTES_PER_TEXT_BYTE
    estimated_bytes = (
        items.agg(F.sum(estimated_bytes + octet_length("item_id"))).first()[0] or 1
    )
    n_shards = math.ceil(estimated_bytes / max(broadcast_bytes(spark), _MIN_SET_BYTES))

    def search_shard(shard: int) -> Column:
        shard_items = items.where(
            pmod(xxhash64("item_id", "text"), lit(n_shards)) == shard
        )
        broadcast_windows = spark.sparkContext.broadcast(
            WindowSet(shard_items.toArrow(), window)
        )

        @arrow_udf(from_arrow_type(_MATCH_TYPE))
        def search_windows(texts: pa.Array) -> pa.Array:
            return broadcast_windows.value.search(texts)

        return search_windows(sanitize_text("row.text"))

    matches_df = docs.select(struct("*").alias("row")).withColumn(
        "found", search_shard(0)
    )
    for shard in range(1, n_shards):
        matches_df = save_scratch_table(matches_df).withColumn(
            "more", search_shard(shard)
        )
        matches_df = matches_df.select("row", _merge_matches("found", "more"))
    return matches_df.select("row", _merge_matches("found"))


def _merge_matches(*match_columns: str) -> Column:
    def union_field(field: str) -> Column:
        values = concat(*(col(column)[field] for column in match_columns))
        return sort_array(array_distinct(values)).alias(field)

    n_words = col(match_columns[0])["n_words"].alias("n_words")
    return struct(n_words, union_field("hit_words"), union_field("item_ids")).alias(
        "found"
    )


def _is_contaminated(percent: int) -> Column:
    n_hits = size("found.hit_words").cast("bigint")
    return (n_hits > 0) & (100 * n_hits >= percent * col("found.n_words"))


def _split_normalised_words(texts: pa.Array) -> Words:
    encoded = texts.cast(pa.binary()).to_numpy(zero_copy_only=False)
    normalised = pa.array(
        [text.translate(_BYTE_NORMALISATION_TABLE) for text in encoded], pa.binary()
    )
    return split_words(normalised.view(pa.string()))


def _get_document_indices(words: Words, positions: np.ndarray) -> np.ndarray:
    return np.searchsorted(words.bounds, positions, side="right") - 1


def _remove_words(text: str | None, numbers: list[int]) -> str | None:
    if text is None:
        return None
    hit_indices = set(numbers)
    segments = []
    offset = 0
    for index, word in enumerate(_WORD.finditer(text)):
        if index in hit_indices:
            if index - 1 not in hit_indices:
                segments.append(text[offset : word.start()])
            offset = word.end()
    return "".join(segments) + text[offset:]
