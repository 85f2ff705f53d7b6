"""Sequence packing for training data using bulk-synchronous best-fit decreasing.

Ding et al., "Fewer truncations improve language modeling" (2024), place chunks one at a time,
longest first, in the smallest gap (a sequence's free space) that fits. This module parallelises
that over a few supersteps:

1. Range-partition the pending chunks by length, and route each gap to the range whose chunks it
   fits best. Ranges are split by rank, so a very common length spans many ranges.
2. Pack each range in its own task, assigning every chunk to the smallest gap that fits. When
   chunks compete for a gap, the one that sorts first gets it and the others try the next gap.
3. Update and write out the gaps. Unplaced chunks start new sequences if they are among the longest,
   and are otherwise deferred so they can use the gaps left by other ranges.

The length threshold for starting a sequence drops from half the capacity to a third, a quarter, and
then geometrically, so few supersteps are needed. The driver only collects a histogram of lengths.
"""

from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    floor,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from recordflow.llm import ragged
from recordflow.llm.documents import select_texts
from recordflow.llm.subwords import Subwords, append_end_token
from recordflow.llm.workers import configure_workers
from recordflow.sources.literals import literal_rows
from recordflow.sources.scratch import save_scratch_table

_CHUNK_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
# `size` is a chunk's length or a gap's free space. A sequence uses the ID of its first chunk.
_STATE_SCHEMA = "kind tinyint, id bigint, size int, sequence_id bigint, offset bigint"
_WAITING, _GAP, _PLACED = range(3)
# Rows of a given kind and size whose normalised hash is in [low, high) are distributed uniformly
# over `ranks` ranks, starting at `first`.
_ROUTE_SCHEMA = (
    "kind tinyint, size int, low double, high double, first double, ranks double"
)
_HASH_RANGE = 1 << 52


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize documents, append `end_id`, and split them into chunks of up to `capacity` tokens.

    Returns `doc_id`, `piece` (zero-based), `start`, `length` and `ids` (little-endian uint32).
    A null or empty text produces a single one-token chunk. Every row is a document, even if its ID
    is null or duplicated. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    subwords = Subwords.from_file(docs.sparkSession, tokenizer_path)

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, bounds = append_end_token(
                *subwords.encoder().encode(batch["text"]), end_id
            )
            counts = -(-np.diff(bounds) // capacity)
            doc_idx = ragged.parent_indices(counts)
            chunk_idx = ragged.concat_ranges(np.zeros_like(counts), counts)
            chunk_bounds = np.append(bounds[doc_idx] + chunk_idx * capacity, len(ids))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "piece": chunk_idx.astype(np.int32),
                    "start": chunk_idx * capacity,
                    "length": np.diff(chunk_bounds),
                    "ids": ragged.to_binary_array(ids.astype("<u4"), chunk_bounds),
                }
            )

    return select_texts(docs).mapInArrow(chunk_batches, _CHUNK_SCHEMA)


def pack_chunks(
    chunks: DataFrame, capacity: int, range_rows: int = 20_000
) -> DataFrame:
    """Assign each row a `sequence_id` and an `offset`, overwriting those columns if present.

    Sequences are filled contiguously from offset 0, up to `capacity`. Duplicate rows are placed
    separately, and empty input returns an empty DataFrame. Raises ValueError if a `length` is null
    or outside [1, `capacity`]. Each task packs about `range_rows` chunks; for smaller inputs, the
    result is identical to best-fit decreasing.
    """
    configure_workers(chunks.sparkSession)
    row = struct(
        *(chunks[f"`{name}`"] for name in chunks.drop("sequence_id", "offset").columns)
    )
    indexed_df = chunks.select(
        row.alias("row"), monotonically_increasing_id().alias("id")
    )
    indexed_df = save_scratch_table(indexed_df)

    placeholder = lit(0).cast("bigint")
    state = indexed_df.select(
        lit(_WAITING).cast("tinyint").alias("kind"),
        "id",
        col("row.length").try_cast("int").alias("size"),
    ).withColumns({"sequence_id": placeholder, "offset": placeholder})
    placed_dfs = [state.limit(0)]
    while (histogram := _compute_size_histogram(state, capacity))[_WAITING].any():
        result_df = save_scratch_table(_run_superstep(state, histogram, range_rows))
        placed_dfs.append(result_df.filter(col("kind") == _PLACED))
        state = result_df.filter(col("kind") != _PLACED)
    assignments = reduce(DataFrame.unionByName, placed_dfs)
    return indexed_df.join(assignments, "id").select("row.*", "sequence_id", "offset")


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence, with its token `ids` and chunk `lengths` for attention masks."""
    chunks = sort_array(collect_list(struct("offset", "length", "ids")))
    ids = aggregate(col("pieces.ids"), lit(b""), lambda acc, x: concat(acc, x))
    sequences = packed_df.groupBy("sequence_id").agg(chunks.alias("pieces"))
    return sequences.withColumns({"ids": ids, "lengths": col("pieces.length")}).drop(
        "pieces"
    )


def _compute_size_histogram(state: DataFrame, capacity: int) -> np.ndarray:
    """Count pending chunks and gaps by size."""
    size = when(col("size").between(1, capacity), col("size"))
    histogram = np.zeros((2, capacity + 1), np.int64)
    for kind, valid_size, count in state.groupBy("kind", size).count().collect():
        if valid_size is None:
            raise ValueError(f"Every length must be from 1 to {capacity}")
        histogram[kind, valid_size] = count
    return histogram


def _run_superstep(
    state: DataFrame, histogram: np.ndarray, range_rows: int
) -> DataFrame:
    capacity = histogram.shape[1] - 1
    max_length = int(np.flatnonzero(histogram[_WAITING])[-1])
    # Small enough to broadcast: at most three rows per possible size.
    routes = broadcast(
        literal_rows(
            state.sparkSession, _ROUTE_SCHEMA, _compute_range_bounds(histogram)
        )
    )
    hash_frac = (
        pmod(xxhash64(state["id"], lit(max_length)), lit(_HASH_RANGE)) / _HASH_RANGE
    )
    key_conditions = [state[name] == routes[name] for name in ("kind", "size")]
    routed_df = state.join(
        routes,
        [*key_conditions, hash_frac >= routes["low"], hash_frac < routes["high"]],
        "left",
    )
    rank = col("first") + col("ranks") * (hash_frac - col("low")) / (
        col("high") - col("low")
    )
    routed_df = routed_df.select(state["*"], floor(rank / range_rows).alias("range"))

    chunks_per_seq = capacity // max_length
    pack_fn = partial(
        _pack_range,
        capacity,
        capacity // max(chunks_per_seq + 1, 3 * chunks_per_seq // 2),
    )
    by_range = routed_df.filter("range is not null").groupBy("range")
    packed_df = by_range.applyInArrow(
        lambda key, rows: pack_fn(key[0].as_py() == 0, rows), _STATE_SCHEMA
    )
    return packed_df.unionByName(routed_df.filter("range is null").drop("range"))


def _compute_range_bounds(histogram: np.ndarray) -> Iterator[tuple]:
    """Yield range partition bounds: the ranks of each chunk length and the gaps routed to them."""
    available_gaps: list[list] = []
    rank = 0.0
    for size in range(histogram.shape[1] - 1, 0, -1):
        n_chunks, n_gaps = histogram[:, size].tolist()
        if n_gaps:
            available_gaps.append([size, n_gaps, 0.0])
        if n_chunks:
            yield _WAITING, size, 0.0, 1.0, rank, float(n_chunks)
        end_rank = rank + n_chunks
        while available_gaps and rank < end_rank:
            gap_size, n_gaps, low = available_gaps[-1]
            n_slots = n_gaps * (gap_size // size)
            high = min(low + (end_rank - rank) / n_slots, 1.0)
            yield _GAP, gap_size, low, high, rank, (high - low) * n_slots
            if high < 1.0:
                available_gaps[-1][2] = high
                break
            available_gaps.pop()
            rank += (high - low) * n_slots
        rank = end_rank


def _pack_range(
    capacity: int, may_wait: int, is_first: bool, rows: pa.Table
) -> pa.Table:
    """Pack one range using best-fit decreasing.

    The first range never defers chunks, since there is no preceding range to leave gaps for it.
    """
    rows = rows.sort_by([("size", "descending"), ("id", "ascending")])
    items = list(
        zip(*(rows[name].to_pylist() for name in ("kind", "size", "id")), strict=True)
    )
    gaps = sorted(
        (gap_size, sequence_id) for kind, gap_size, sequence_id in items if kind == _GAP
    )
    output_rows = []
    for size, chunk_id in (
        (size, chunk_id) for kind, size, chunk_id in items if kind == _WAITING
    ):
        best_fit_idx = bisect_left(gaps, (size,))
        if best_fit_idx < len(gaps):
            gap_size, sequence_id = gaps.pop(best_fit_idx)
        elif is_first or size > may_wait:
            gap_size, sequence_id = capacity, chunk_id
        else:
            output_rows.append((_WAITING, chunk_id, size, 0, 0))
            continue
        output_rows.append((_PLACED, chunk_id, size, sequence_id, capacity - gap_size))
        if gap_size > size:
            insort(gaps, (gap_size - size, sequence_id))
    output_rows += [
        (_GAP, sequence_id, gap_size, 0, 0) for gap_size, sequence_id in gaps
    ]
    columns = [list(column) for column in zip(*output_rows, strict=True)]
    return pa.table(columns, schema=rows.drop_columns("range").schema)
