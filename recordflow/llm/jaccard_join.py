"""Near-duplicate clustering using an exact Jaccard self-join on word shingles.

1. Count shingle frequencies across the corpus. A document with too many unique shingles cannot
   match any other, which prunes most documents. The rest get signatures from `prefixes`.
2. Deduplicate documents with identical word sequences into a single node.
3. Verify the nodes of each signature against its most representative node, the hub. This connects
   a cluster of near duplicates in linear time.
4. Where a signature's nodes still span several components, verify the cross-component pairs. This
   preserves connectivity without generating pairs within a component.

Hashes are only used to generate candidate pairs. Verification compares the actual words.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    first,
    inline,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from recordflow.llm import ragged
from recordflow.llm.blocks import Blocks, Tally, Totals
from recordflow.llm.documents import filter_documents, text_hash, select_texts
from recordflow.llm.prefixes import PrefixScheme
from recordflow.llm.words import (
    Words,
    find_first_equal_window,
    scramble,
    split_words,
    hash_windows,
)
from recordflow.operators.components import connected_components
from recordflow.operators.skew import tiled_join, plan_lookup
from recordflow.sources.scratch import save_scratch_table

_EDGE_SCHEMA = "hub bigint, node bigint, oddness float"
_SIGNATURES_TYPE = pa.list_(pa.struct({"signature": pa.int64(), "reach": pa.int32()}))
# `oddness` is the mean inverse frequency of a document's shingles. `digest` and the fields after it
# are null for pruned documents, which cannot match any other.
_SHINGLE_SET_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text_hash": pa.int64(),
        "size": pa.int32(),
        "oddness": pa.float32(),
        "digest": pa.binary(),
        "words": pa.string(),
        "signatures": _SIGNATURES_TYPE,
    }
)


def cluster_near_duplicates(
    docs: DataFrame,
    shingle: int = 5,
    percent: int = 80,
    class_limits: tuple[int, ...] = PrefixScheme.class_limits,
) -> DataFrame:
    """Cluster documents transitively connected by a Jaccard similarity of at least `percent`.

    ASCII letters are lowercased and text is split on ASCII whitespace. Each document becomes a set
    of shingles of `shingle` words; a shorter text forms a single shingle. A null or blank text has
    an empty set and matches nothing. `class_limits` only affects performance.

    Returns `doc_id`, `n_shingles`, `component_id` (the cluster's smallest ID), `group_size`, `kept`
    (whether the row sorts first in its cluster) and `text_hash` for each row. Null IDs sort last.
    Rows that share an ID are clustered by their own text, and rows with the same ID and text get
    the same result. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    if shingle < 1:
        raise ValueError("A shingle needs at least one word")
    blocks = Blocks(select_texts(docs, text_hash()))
    join = _SimilarityJoin(shingle, PrefixScheme(percent, class_limits), blocks.count)
    shingle_sets = blocks.with_totals(
        join.tally, pa.uint32(), join.sign, from_arrow_schema(_SHINGLE_SET_SCHEMA)
    )
    shingle_sets = save_scratch_table(shingle_sets)
    nodes = _deduplicate_texts(shingle_sets)

    postings = _build_shared_postings(nodes)
    hub_pairs = postings.where(join.may_link("hub", "member")).select(
        "hub.node", "member.node"
    )
    components = _init_components(nodes, join.links(hub_pairs, nodes))
    cross_edges = join.links(
        _find_cross_component_pairs(postings, components, join), nodes
    )
    return _label_documents(
        shingle_sets, nodes, _merge_components(components, cross_edges)
    )


def drop_near_duplicates(
    docs: DataFrame, shingle: int = 5, percent: int = 80
) -> DataFrame:
    """Return one copy of each row kept by `cluster_near_duplicates`, with all input columns."""
    return filter_documents(
        docs, cluster_near_duplicates(docs, shingle, percent), once=True
    )


@dataclass(frozen=True)
class _SimilarityJoin:
    shingle: int
    scheme: PrefixScheme
    buckets: int

    def tally(self, block: pa.RecordBatch) -> Tally:
        """Count shingles by bucket and 32-bit hash key. Collisions only add candidates."""
        words, starts, text_indices = self._distinct_shingles(
            pc.ascii_lower(block["text"])
        )
        hashes = scramble(hash_windows(words.hashes(), self.shingle)[starts])
        keys = hashes % np.uint64(self.buckets << 32)
        keys, codes, counts = np.unique(keys, return_inverse=True, return_counts=True)
        bounds = np.searchsorted(text_indices, np.arange(len(block) + 1))
        return Tally(
            keys.astype(np.uint32), keys >> np.uint64(32), counts, codes, bounds
        )

    def sign(self, block: pa.RecordBatch, tally: Tally, totals: Totals) -> pa.Table:
        tokens = (tally.buckets << np.uint64(32) | tally.keys)[tally.codes]
        frequencies = totals.counts[tally.codes]
        sizes = np.diff(tally.bounds)
        shared_counts = ragged.segment_sums(frequencies > 1, tally.bounds)
        digests, words, signatures = ([None] * len(block) for _ in range(3))
        for row in np.flatnonzero(
            (sizes > 0) & (shared_counts >= self.scheme.least_overlap(sizes))
        ):
            span = slice(tally.bounds[row], tally.bounds[row + 1])
            text = b" ".join(
                block["text"][row].as_buffer().to_pybytes().lower().split()
            )
            digests[row], words[row] = hashlib.sha256(text).digest(), text
            signatures[row] = list(
                self.scheme.signatures(tokens[span], frequencies[span]).items()
            )
        mean_rarity = ragged.segment_sums(1 / frequencies, tally.bounds) / np.maximum(
            sizes, 1
        )
        columns = [
            block["doc_id"],
            block["text_hash"],
            sizes,
            mean_rarity,
            digests,
            words,
            signatures,
        ]
        return pa.table(columns, schema=_SHINGLE_SET_SCHEMA)

    def may_link(self, left: str, right: str) -> Column:
        """Check whether the overlap upper bound of two postings meets the similarity threshold."""
        max_overlap = least(f"{left}.reach", f"{right}.reach").cast("bigint")
        union_size = col(f"{left}.size") - max_overlap + col(f"{right}.size")
        return 100 * max_overlap >= self.scheme.percent * union_size

    def links(self, pairs: DataFrame, nodes: DataFrame) -> DataFrame:
        """Return verified pairs as `hub`, `node` and the hub's `oddness`. `hub` may be skewed."""
        pairs = save_scratch_table(pairs.toDF("hub", "node").distinct())
        hubs = nodes.select("node", "oddness", "words").toDF(
            "hub", "oddness", "hub_words"
        )
        text_pairs = _salted_join(pairs, hubs, "hub", "node").join(
            nodes.select("node", "words"), "node"
        )
        return save_scratch_table(text_pairs.mapInArrow(self._verify, _EDGE_SCHEMA))

    def _verify(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pairs in batches:
            texts = pa.concat_arrays([pairs["hub_words"], pairs["words"]])
            _, shingles, text_indices = self._distinct_shingles(texts)
            entries = np.sort(text_indices % len(pairs) << 32 | shingles)
            total_sizes = np.bincount(entries >> 32, minlength=len(pairs))
            union_sizes = np.bincount(
                entries[ragged.run_starts(entries)] >> 32, minlength=len(pairs)
            )
            is_similar = (
                100 * (total_sizes - union_sizes) >= self.scheme.percent * union_sizes
            )
            yield pairs.select(["hub", "node", "oddness"]).filter(is_similar)

    def _distinct_shingles(
        self, texts: pa.Array
    ) -> tuple[Words, np.ndarray, np.ndarray]:
        """Return the padded words, each text's distinct shingle IDs, and their text indices.

        A shingle's ID is the start offset of its first occurrence in the batch.
        """
        words = split_words(texts)
        words = words.padded(
            np.where(words.lengths > 0, words.lengths.clip(self.shingle), 0)
        )
        starts, text_indices = words.windows(self.shingle)
        entries = np.sort(
            text_indices << 32
            | starts[find_first_equal_window(words, starts, self.shingle)]
        )
        entries = entries[ragged.run_starts(entries)]
        return words, entries & 0xFFFFFFFF, entries >> 32


def _group_sort_key() -> Column:
    """Return the sort key for rows within a cluster."""
    return struct(isnull("doc_id").alias("last"), "doc_id", "text_hash")


def _deduplicate_texts(shingle_sets: DataFrame) -> DataFrame:
    first_values = [
        first(name).alias(name) for name in ("size", "oddness", "words", "signatures")
    ]
    by_digest = shingle_sets.where("digest is not null").groupBy("digest")
    nodes = by_digest.agg(
        F.min(_group_sort_key()).alias("first"),
        count("*").alias("copies"),
        *first_values,
    )
    return save_scratch_table(nodes.withColumn("node", monotonically_increasing_id()))


def _build_shared_postings(nodes: DataFrame) -> DataFrame:
    """Return each non-hub `member` of a shared signature, with its `hub` and node count `n`."""
    member = struct("oddness", "node", "size", "reach").alias("member")
    postings = nodes.select("*", inline("signatures")).select("signature", member)
    hubs = postings.groupBy("signature").agg(
        F.min("member").alias("hub"), count("*").alias("n")
    )
    shared_postings = _salted_join(postings, hubs.where("n > 1"), "signature", "member")
    return save_scratch_table(shared_postings.where("member.node != hub.node"))


def _init_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Assign each node a `component`, seeding it with its best hub to leave few edges to merge."""
    best_hubs = edges.groupBy("node").agg(
        F.min(struct("oddness", "hub"))["hub"].alias("hub")
    )
    seed_labels = nodes.join(best_hubs, "node", "left").select(
        "node", coalesce("hub", "node")
    )
    return _merge_components(
        save_scratch_table(seed_labels.toDF("node", "component")), edges
    )


def _merge_components(components: DataFrame, edges: DataFrame) -> DataFrame:
    """Relabel nodes so that the endpoints of each edge share a component."""
    labeled_edges = _with_components(edges, components)
    merged = connected_components(
        labeled_edges.select("hub_component", "node_component")
    )
    if merged.isEmpty():
        return components
    labels = components.join(merged.toDF("component", "merged"), "component", "left")
    component = coalesce("merged", "component").alias("component")
    return save_scratch_table(labels.select("node", component))


def _find_cross_component_pairs(
    postings: DataFrame, components: DataFrame, join: _SimilarityJoin
) -> DataFrame:
    """Per signature, pair members outside the hub's component with members of other components."""
    endpoints = [col("hub.node").alias("hub"), col("member.node").alias("node")]
    members = postings.where("n > 2").select("signature", "member", *endpoints)
    members = _with_components(members, components)
    is_unmatched = (col("node_component") != col("hub_component")).alias("is_stray")
    members = save_scratch_table(
        members.select("signature", "member", "node_component", is_unmatched)
    )
    unmatched_df = (
        members.where("is_stray")
        .drop("is_stray")
        .toDF("signature", "stray", "component")
    )

    is_cross_component = col("component") != col("node_component")
    is_canonical_pair = ~col("is_stray") | (col("stray.node") < col("member.node"))
    pairs = tiled_join(unmatched_df, members, ["signature"])
    pairs = pairs.where(
        is_cross_component & is_canonical_pair & join.may_link("stray", "member")
    )
    return pairs.select("stray.node", "member.node")


def _with_components(df: DataFrame, components: DataFrame) -> DataFrame:
    df = _salted_join(df, components.toDF("hub", "hub_component"), "hub", "node")
    return df.join(components.toDF("node", "node_component"), "node")


def _salted_join(
    df: DataFrame, lookup_df: DataFrame, join_key: str, salt_col: str
) -> DataFrame:
    """Left join with salting, so that a large duplicate cluster does not skew a single task."""
    return plan_lookup(df, [join_key], [salt_col], small_table=False)(lookup_df)


def _label_documents(
    shingle_sets: DataFrame, nodes: DataFrame, components: DataFrame
) -> DataFrame:
    members = nodes.select("node", "digest", "first", "copies").join(components, "node")
    aggs = F.min("first").alias("leader"), F.sum("copies").alias("group_size")
    clusters = _salted_join(
        members, members.groupBy("component").agg(*aggs), "component", "node"
    )
    clusters = clusters.select("digest", "leader", "group_size")

    docs = shingle_sets.select("doc_id", "text_hash", "size", "digest")
    clustered_docs = _salted_join(
        docs.where("digest is not null"), clusters, "digest", "doc_id"
    )
    singletons = docs.where("digest is null").withColumns(
        {"leader": _group_sort_key(), "group_size": lit(1)}
    )
    return clustered_docs.unionByName(singletons).select(
        "doc_id",
        col("size").cast("bigint").alias("n_shingles"),
        col("leader.doc_id").alias("component_id"),
        "group_size",
        (col("leader") == _group_sort_key()).alias("kept"),
        "text_hash",
    )
