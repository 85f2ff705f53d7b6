"""Exact deduplication using an extendible hash index on shared storage.

Based on Fagin et al., "Extendible hashing" (1979). The leading bits of a text's hash key select a
directory slot, which points to a bucket. An overflowing bucket is split on the next bit, and the
directory doubles if the split exceeds its global depth. Each bucket therefore covers one key range
and is stored as one Parquet partition. The task that processes a bucket resolves hash collisions
by chaining the entries of each key and comparing their bytes.

Texts are duplicates if they match after removing ASCII whitespace. Null is treated as empty.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    conv,
    length,
    lit,
    octet_length,
    replace,
    sha2,
    substring,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_schema

from recordflow.llm.documents import filter_documents, text_hash, select_texts
from recordflow.operators.skew import plan_lookup
from recordflow.sources.scratch import new_workspace, save_scratch_table

KEY_BITS = 40
# Buckets at this depth grow instead of splitting, which caps the directory at 4 MB.
MAX_DEPTH = 20

_WHITE_SPACE = " \t\n\v\f\r"
_ENTRY_OVERHEAD_BYTES = 80
_BATCH_BYTES = 4 << 20
_ENTRY_SCHEMA = pa.schema(
    {
        "key": pa.int64(),
        "digest": pa.binary(),
        "content": pa.binary(),
        "group_size": pa.int64(),
        "keep_chars": pa.int64(),
        "keep_id": pa.int64(),
        "keep_hash": pa.int64(),
    }
)
_BUCKETED_ENTRY_SCHEMA = _ENTRY_SCHEMA.append(pa.field("bucket", pa.int32()))


class Entry(NamedTuple):
    """An index entry holding a distinct text, its row count, and the row to keep."""

    key: int
    digest: bytes
    content: bytes
    group_size: int
    keep_chars: int
    keep_id: int | None
    keep_hash: int

    def claim(self) -> tuple:
        return (
            -self.keep_chars,
            math.inf if self.keep_id is None else self.keep_id,
            self.keep_hash,
        )


@dataclass(frozen=True)
class Directory:
    """A mapping of slots to bucket IDs. An ID is a 1 bit followed by the bucket's key prefix."""

    slots: np.ndarray

    @property
    def depth(self) -> int:
        return len(self.slots).bit_length() - 1

    def buckets_of(self, keys: np.ndarray) -> np.ndarray:
        return self.slots[keys >> (KEY_BITS - self.depth)]

    def grown(
        self, keys: np.ndarray, sizes: np.ndarray, capacity: int, depth: int
    ) -> "Directory":
        """Split overflowing buckets until each fits in `capacity` or uses at least `depth` bits."""
        directory = self
        while True:
            bucket_sizes = np.bincount(directory.buckets_of(keys), sizes)
            overflowing = np.flatnonzero(bucket_sizes[: 1 << depth] > capacity)
            if not len(overflowing):
                return directory
            directory = directory._split(overflowing)

    def _split(self, buckets: np.ndarray) -> "Directory":
        if buckets.max() >= len(self.slots):
            return Directory(np.repeat(self.slots, 2))._split(buckets)
        slots = self.slots.copy()
        affected = np.flatnonzero(np.isin(slots, buckets))
        new_depths = np.frexp(slots[affected])[1]
        slots[affected] = 2 * slots[affected] + (
            affected >> (self.depth - new_depths) & 1
        )
        return Directory(slots)


@dataclass(frozen=True)
class TextIndex:
    """A handle to an index written by `build_index`."""

    spark: SparkSession
    path: str

    def entries(self) -> DataFrame:
        """Read the index entries, with one column per `Entry` field plus `bucket`."""
        reader = self.spark.read.schema(from_arrow_schema(_BUCKETED_ENTRY_SCHEMA))
        return reader.parquet(f"{self.path}/buckets")

    def directory(self) -> Directory:
        slots = (
            self.spark.read.parquet(f"{self.path}/directory").toArrow().sort_by("slot")
        )
        return Directory(slots["bucket"].to_numpy())


def build_index(
    docs: DataFrame,
    path: str,
    base_index: TextIndex | None = None,
    bucket_bytes: int = 16 << 20,
) -> TextIndex:
    """Write a new index to `path` covering the documents and all entries of `base_index`."""
    entries = _build_entries(docs)
    return _write_index(
        entries, _save_fingerprints(entries), path, base_index, bucket_bytes
    )


def find_exact_duplicates(
    docs: DataFrame, base_index: TextIndex | None = None, bucket_bytes: int = 16 << 20
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept`, `digest` and `text_hash` for each row.

    Each duplicate group keeps the text with the most code points, breaking ties by smallest ID
    (nulls last). Groups include the documents in `base_index`. `digest` is the SHA-256 of the text
    with whitespace removed. Rows with the same ID and text each count toward `group_size` and get
    the same result. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    entries = _build_entries(docs)
    fingerprints = _save_fingerprints(entries)
    index = _write_index(
        entries,
        fingerprints,
        new_workspace(docs.sparkSession),
        base_index,
        bucket_bytes,
    )
    groups = index.entries().select("digest", "keep_id", "keep_hash", "group_size")
    df = fingerprints.select("doc_id", "text_hash", "digest")
    df = plan_lookup(df, ["digest"], ["doc_id", "text_hash"], small_table=False)(groups)
    is_kept = col("doc_id").eqNullSafe(col("keep_id")) & (
        col("text_hash") == col("keep_hash")
    )
    return df.select(
        "doc_id", "keep_id", "group_size", is_kept.alias("kept"), "digest", "text_hash"
    )


def drop_exact_duplicates(
    docs: DataFrame, base_index: TextIndex | None = None
) -> DataFrame:
    """Return one copy of each row kept by `find_exact_duplicates`, with all input columns."""
    return filter_documents(docs, find_exact_duplicates(docs, base_index), once=True)


def merge_duplicate_entries(entries: Iterable[Entry]) -> Iterator[Entry]:
    """Merge entries with identical content. Entries with the same key must be adjacent."""
    for _, key_entries in groupby(entries, attrgetter("key")):
        chain: list[Entry] = []
        for entry in key_entries:
            for i, existing in enumerate(chain):
                if existing.content == entry.content:
                    group_size = existing.group_size + entry.group_size
                    chain[i] = min(existing, entry, key=Entry.claim)._replace(
                        group_size=group_size
                    )
                    break
            else:
                chain.append(entry)
        yield from chain


def _build_entries(docs: DataFrame) -> DataFrame:
    """Build one index entry per input row."""
    content = col("text")
    for character in _WHITE_SPACE:
        content = replace(content, lit(character))
    df = select_texts(docs, text_hash()).withColumn("content", content.cast("binary"))
    df = df.withColumn("hex", sha2("content", 256))
    key = conv(substring("hex", 1, KEY_BITS // 4), 16, 10).cast("bigint")
    size_cols = [lit(1).cast("bigint"), length("text").cast("bigint")]
    entries = df.select(key, unhex("hex"), "content", *size_cols, "doc_id", "text_hash")
    return entries.toDF(*_ENTRY_SCHEMA.names)


def _load() -> Column:
    return (octet_length("content") + _ENTRY_OVERHEAD_BYTES).alias("load")


def _save_fingerprints(entries: DataFrame) -> DataFrame:
    id_cols = [col("keep_id").alias("doc_id"), col("keep_hash").alias("text_hash")]
    return save_scratch_table(entries.select(*id_cols, "key", "digest", _load()))


def _write_index(
    entries: DataFrame,
    fingerprints: DataFrame,
    path: str,
    base_index: TextIndex | None,
    capacity: int,
) -> TextIndex:
    spark = entries.sparkSession
    entry_sizes = fingerprints.select("key", "load")
    directory = Directory(np.ones(1, np.int32))
    if base_index:
        entry_sizes = entry_sizes.unionByName(
            base_index.entries().select("key", _load())
        )
        entries = entries.unionByName(base_index.entries().drop("bucket"))
        directory = base_index.directory()
    directory = _split_buckets(directory, entry_sizes, capacity)
    broadcast_directory = spark.sparkContext.broadcast(directory)

    def merge_and_assign_buckets(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _entries_to_batches(
            merge_duplicate_entries(_batches_to_entries(batches))
        ):
            buckets = broadcast_directory.value.buckets_of(batch["key"].to_numpy())
            yield batch.append_column("bucket", pa.array(buckets))

    def dedup_partitions(df: DataFrame) -> DataFrame:
        sorted_df = df.sortWithinPartitions("key")
        return sorted_df.mapInArrow(
            merge_and_assign_buckets, from_arrow_schema(_BUCKETED_ENTRY_SCHEMA)
        )

    # Also deduplicate map-side, so each task shuffles a given text at most once.
    # Bucket IDs are nearly consecutive, so they balance partitions better than their hashes would.
    partitioned_df = dedup_partitions(entries).repartitionById(
        len(np.unique(directory.slots)), "bucket"
    )
    dedup_partitions(partitioned_df).write.partitionBy("bucket").parquet(
        f"{path}/buckets", compression="zstd"
    )
    slots = pa.table(
        {"slot": np.arange(len(directory.slots)), "bucket": directory.slots}
    )
    spark.createDataFrame(slots).coalesce(1).write.parquet(f"{path}/directory")
    return TextIndex(spark, path)


def _split_buckets(
    directory: Directory, entry_sizes: DataFrame, capacity: int
) -> Directory:
    """Split buckets using a size histogram of the distinct texts.

    The histogram uses a few more key bits than uniformly filled buckets would need.
    """
    total_bytes = entry_sizes.agg(F.sum("load")).first()[0] or 0
    depth = min(
        max((total_bytes // capacity).bit_length() + 3, directory.depth), MAX_DEPTH
    )
    bin_start = col("key").bitwiseAND(-1 << (KEY_BITS - depth)).alias("key")
    key_sizes = entry_sizes.groupBy("key").agg(F.max("load").alias("load"))
    histogram = key_sizes.groupBy(bin_start).agg(F.sum("load")).toArrow()
    return directory.grown(
        *(column.to_numpy() for column in histogram.columns), capacity, depth
    )


def _batches_to_entries(batches: Iterable[pa.RecordBatch]) -> Iterator[Entry]:
    for batch in batches:
        yield from map(Entry, *(batch[name].to_pylist() for name in Entry._fields))


def _entries_to_batches(entries: Iterable[Entry]) -> Iterator[pa.RecordBatch]:
    total_bytes = 0

    def assign_batch(entry: Entry) -> int:
        nonlocal total_bytes
        total_bytes += len(entry.content) + _ENTRY_OVERHEAD_BYTES
        return total_bytes // _BATCH_BYTES

    for _, batch in groupby(entries, assign_batch):
        yield pa.record_batch(
            [list(column) for column in zip(*batch, strict=True)], schema=_ENTRY_SCHEMA
        )
