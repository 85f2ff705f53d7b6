"""Connected components by randomised contraction.

Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020). Each step
merges every node into the node with the minimum hash among itself and its neighbours. The graph
shrinks by a constant factor on average, so even a long chain takes a logarithmic number of steps.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    least,
    lit,
    struct,
    xxhash64,
)

from recordflow.operators.skew import fits_broadcast, plan_lookup
from recordflow.sources.scratch import materialize, save_scratch_table


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each `node` of a two-column edge list with its `component`, a representative node.

    Self-loops are ignored. Nodes may be of any orderable type.
    """
    edge_list = edge_list.toDF("node", "other").filter(col("node") != col("other"))
    reversed_edge = struct(col("other").alias("node"), col("node").alias("other"))
    symmetric_edges = edge_list.select(
        inline(array(struct("node", "other"), reversed_edge))
    )
    edges = save_scratch_table(symmetric_edges.distinct())

    steps: list[tuple[DataFrame, bool]] = []
    can_broadcast = False
    while not edges.isEmpty():
        merges = save_scratch_table(_choose_merges(edges, seed=len(steps)))
        can_broadcast = can_broadcast or fits_broadcast(merges)
        steps.append((merges, can_broadcast))
        partly_relabeled = _relabel_and_reverse_edges(edges, merges, can_broadcast)
        contracted = _relabel_and_reverse_edges(
            partly_relabeled if can_broadcast else materialize(partly_relabeled),
            merges,
            can_broadcast,
        )
        edges = save_scratch_table(
            contracted.filter(col("node") != col("other")).distinct()
        )
    return _compose_merges(steps) if steps else edges.toDF("node", "component")


def _choose_merges(edges: DataFrame, seed: int) -> DataFrame:
    def hash_sort_key(endpoint: str) -> Column:
        return struct(
            xxhash64(lit(seed), endpoint).alias("hash"), col(endpoint).alias("node")
        )

    min_key = F.min(least(hash_sort_key("node"), hash_sort_key("other")))
    return edges.groupBy("node").agg(min_key["node"].alias("component"))


def _relabel_and_reverse_edges(
    edges: DataFrame, merges: DataFrame, can_broadcast: bool
) -> DataFrame:
    """Relabel one endpoint and reverse each edge, so a second call relabels the other endpoint."""
    relabeled = plan_lookup(edges, ["node"], ["other"], can_broadcast)(merges)
    return relabeled.select(col("other").alias("node"), col("component").alias("other"))


def _compose_merges(steps: list[tuple[DataFrame, bool]]) -> DataFrame:
    """Compose the merge mappings in reverse order, starting with the last (smallest) one."""
    labels, can_broadcast_labels = steps[-1]
    for merges, can_broadcast_merges in reversed(steps[:-1]):
        node_mapping = merges.toDF("origin", "node")
        joined = plan_lookup(node_mapping, ["node"], ["origin"], can_broadcast_labels)(
            labels
        )
        component = coalesce("component", "node").alias("component")
        labels = save_scratch_table(
            joined.select(col("origin").alias("node"), component)
        )
        can_broadcast_labels = can_broadcast_merges
    return labels
