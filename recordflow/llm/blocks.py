"""Skew-resistant, corpus-wide lookups for every word, shingle or window in a corpus.

Exploding to one row per word would multiply the data size, and joining on the word would send hot
keys like "the" to a single task. Instead, documents are hash-partitioned into blocks of a few
megabytes. Each block sends deduplicated requests to the hash buckets that own the keys, the buckets
respond, and the responses are joined back to the block's texts: two groupBys and a cogroup. A
bucket receives each key at most once per block, however frequent the key is. Entries are shuffled
as compressed Arrow batches, one row per batch.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, xxhash64

from recordflow.llm import ragged
from recordflow.operators.multisets import number_copies

BLOCK_BYTES = "spark.recordflow.llm.blockBytes"
FAN_OUT = "spark.recordflow.llm.fanOut"

_SHUFFLE_SCHEMA = "stop int, origin int, entries binary"
_ROW_OVERHEAD_BYTES = 32


@dataclass(frozen=True)
class ShuffleStep:
    """A function that maps a batch to shuffle entries, and the fields of those entries.

    `send` returns each entry's receiver id and one column per field. The receiver gets the fields
    plus a `sender` column, ordered by sender and then by send order. Use a higher `zstd_level` for
    large entries.
    """

    send: Callable[[pa.RecordBatch], tuple[np.ndarray, dict]]
    fields: dict[str, pa.DataType]
    zstd_level: int = 1

    @property
    def schema(self) -> pa.Schema:
        return pa.schema({"receiver": pa.int32(), "sender": pa.int32(), **self.fields})


class Blocks:
    """Rows with `doc_id` and `text`, hash-partitioned into `count` blocks, with `count` buckets.

    If duplicates of one row would fill a block, rows are salted with their copy number.
    """

    def __init__(self, texts: DataFrame):
        spark = texts.sparkSession
        row_hash = xxhash64("doc_id", "text")
        self.block_bytes = int(spark.conf.get(BLOCK_BYTES, str(4 << 20)))
        row_bytes = octet_length("text") + _ROW_OVERHEAD_BYTES
        bytes_per_hash = texts.groupBy(row_hash).agg(
            F.sum(row_bytes).alias("all"), F.max(row_bytes).alias("one")
        )
        size_stats = bytes_per_hash.agg(F.sum("all"), F.max(col("all") - col("one")))
        total_bytes, max_duplicate_bytes = (value or 0 for value in size_stats.first())

        self.count = max(
            math.ceil(total_bytes / self.block_bytes),
            spark.sparkContext.defaultParallelism,
        )
        self._route = _Route.among(self.count, int(spark.conf.get(FAN_OUT, "1024")))
        df = texts
        if max_duplicate_bytes > self.block_bytes:
            df = number_copies(texts, "copy")
            row_hash = xxhash64(row_hash, "copy")
        block = pmod(row_hash, lit(self.count)).cast("int").alias("block")
        self._blocks = df.select(*texts.columns, block).groupBy("block")

    def consult(
        self,
        request_step: ShuffleStep,
        response_step: ShuffleStep,
        finish: Callable[[pa.RecordBatch, pa.RecordBatch], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Run `request_step` per block, `response_step` per bucket, then `finish` per block.

        `finish` receives the block and its responses. A block's rows have the same order in both
        passes: by id (nulls last), then by text.
        """
        route = self._route

        def send_requests(key: tuple, rows: pa.Table) -> pa.Table:
            return route.post(request_step, _to_sorted_batch(rows), key[0].as_py())

        def send_responses(key: tuple, messages: pa.Table) -> pa.Table:
            return route.post(
                response_step,
                _deserialize_entries(messages, request_step.schema),
                key[0].as_py(),
            )

        def finish_block(rows: pa.Table, messages: pa.Table) -> pa.Table:
            return finish(
                _to_sorted_batch(rows),
                _deserialize_entries(messages, response_step.schema),
            )

        requests = route.relay(
            self._blocks.applyInArrow(send_requests, _SHUFFLE_SCHEMA), request_step
        )
        responses = requests.groupBy("stop").applyInArrow(
            send_responses, _SHUFFLE_SCHEMA
        )
        responses = route.relay(responses, response_step).groupBy("stop")
        return self._blocks.cogroup(responses).applyInArrow(finish_block, schema)

    def with_totals(
        self,
        tally: Callable[[pa.RecordBatch], "Tally"],
        key_type: pa.DataType,
        finish: Callable[[pa.RecordBatch, "Tally", "Totals"], pa.Table],
        schema: str,
        describe: Callable[[pa.Array], pa.BinaryArray] | None = None,
    ) -> DataFrame:
        """Sum per-block key counts, then run `finish` on each block with its keys' corpus totals.

        `describe` computes metadata for each key. It runs in the buckets, so once per distinct key.
        """
        request_step = ShuffleStep(
            partial(_emit_partial_counts, tally), {"key": key_type, "count": pa.int32()}
        )
        fields = {"total": pa.int64(), "is_first": pa.bool_()}
        fields["note"] = pa.binary() if describe else pa.null()
        response_step = ShuffleStep(partial(_sum_partial_counts, describe), fields)
        return self.consult(
            request_step,
            response_step,
            partial(_finish_with_totals, tally, finish),
            schema,
        )


@dataclass(frozen=True)
class Tally:
    """A block's distinct keys, their buckets and counts, and each document's encoded keys."""

    keys: pa.Array | np.ndarray
    buckets: np.ndarray
    counts: np.ndarray
    codes: np.ndarray
    bounds: np.ndarray


@dataclass(frozen=True)
class Totals:
    """Per `Tally` key: its corpus count, whether it first occurs in this block, and metadata."""

    counts: np.ndarray
    is_first: np.ndarray
    notes: pa.Array


def _emit_partial_counts(
    tally: Callable, block: pa.RecordBatch
) -> tuple[np.ndarray, dict]:
    block_counts = tally(block)
    return block_counts.buckets, {
        "key": block_counts.keys,
        "count": block_counts.counts,
    }


def _sum_partial_counts(
    describe: Callable | None, questions: pa.RecordBatch
) -> tuple[np.ndarray, dict]:
    # Dictionary codes are assigned in order of first appearance.
    keys = questions["key"].dictionary_encode()
    codes = keys.indices.to_numpy()
    return questions["sender"].to_numpy(), {
        "total": np.bincount(codes, questions["count"].to_numpy()).astype(np.int64)[
            codes
        ],
        "is_first": np.diff(np.maximum.accumulate(codes), prepend=-1) > 0,
        "note": (
            describe(keys.dictionary).take(codes) if describe else pa.nulls(len(codes))
        ),
    }


def _finish_with_totals(
    tally: Callable, finish: Callable, block: pa.RecordBatch, answers: pa.RecordBatch
) -> pa.Table:
    block_counts = tally(block)
    response_indices = np.empty(len(answers), np.int64)
    response_indices[_stable_argsort(block_counts.buckets)] = np.arange(len(answers))
    total, is_first, metadata = (
        answers.select(["total", "is_first", "note"]).take(response_indices).columns
    )
    totals = Totals(total.to_numpy(), is_first.to_numpy(zero_copy_only=False), metadata)
    return finish(block, block_counts, totals)


@dataclass(frozen=True)
class _Route:
    """Radix partitioning, with one shuffle per digit of the receiver id.

    With very many buckets, a single shuffle would produce batches too small to compress well.
    """

    base: int
    digits: int

    @staticmethod
    def among(n_partitions: int, fan_out: int) -> "_Route":
        digits = max(math.ceil(math.log(n_partitions, fan_out)), 1)
        return _Route(math.floor(n_partitions ** (1 / digits)) + 1, digits)

    def post(self, step: ShuffleStep, batch: pa.RecordBatch, sender: int) -> pa.Table:
        receivers, columns = step.send(batch)
        senders = np.full(len(receivers), sender, np.int32)
        entries = {"receiver": receivers.astype(np.int32), "sender": senders, **columns}
        return self._pack(
            step, pa.record_batch(entries, schema=step.schema), sender, digit=0
        )

    def relay(self, messages: DataFrame, step: ShuffleStep) -> DataFrame:
        def make_repartitioner(digit: int) -> Callable:
            def repartition_entries(key: tuple, rows: pa.Table) -> pa.Table:
                return self._pack(
                    step, _deserialize_entries(rows, step.schema), key[0].as_py(), digit
                )

            return repartition_entries

        for digit in range(1, self.digits):
            messages = messages.groupBy("stop").applyInArrow(
                make_repartitioner(digit), _SHUFFLE_SCHEMA
            )
        return messages

    def _pack(
        self, step: ShuffleStep, entries: pa.RecordBatch, origin: int, digit: int
    ) -> pa.Table:
        place_value = self.base**digit
        digits = entries["receiver"].to_numpy() // place_value % self.base
        entries = entries.take(_stable_argsort(digits))
        sizes = np.bincount(digits)
        used_digits = np.flatnonzero(sizes)
        bounds = ragged.lengths_to_bounds(sizes)
        compress = zstandard.ZstdCompressor(level=step.zstd_level).compress
        payloads = [
            compress(entries.slice(bounds[i], sizes[i]).serialize())
            for i in used_digits
        ]
        destinations = (
            origin + (used_digits - origin // place_value % self.base) * place_value
        )
        return pa.table(
            {
                "stop": pa.array(destinations, pa.int32()),
                "origin": np.full(len(used_digits), origin, np.int32),
                "entries": pa.array(payloads, pa.binary()),
            }
        )


def _deserialize_entries(messages: pa.Table, schema: pa.Schema) -> pa.RecordBatch:
    decompress = zstandard.ZstdDecompressor().decompress
    payloads = messages.sort_by("origin")["entries"].to_pylist()
    batches = [
        pa.ipc.read_record_batch(pa.py_buffer(decompress(payload)), schema)
        for payload in payloads
    ]
    return pa.concat_batches(batches or [pa.RecordBatch.from_pylist([], schema)])


def _to_sorted_batch(rows: pa.Table) -> pa.RecordBatch:
    sorted_rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    return pa.concat_batches(sorted_rows.to_batches())


def _stable_argsort(values: np.ndarray) -> np.ndarray:
    """Return stable sort indices, downcasting first so that numpy can use radix sort."""
    return np.argsort(
        values.astype(np.min_scalar_type(values.max(initial=0))), kind="stable"
    )
