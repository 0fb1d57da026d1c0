"""Connected components of a graph represented as an edge list.

Implements the alternating large-star/small-star algorithm from Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014). The number of iterations is logarithmic in the length of
the longest chain, and no step collects a node's adjacency list. Both sides of every join grow with
the graph, so sort-merge joins are used: broadcasting would send the graph through the driver twice
per iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayledger.algorithms.joins import skew_join, with_group_totals
from stayledger.algorithms.kernels import resolve_links
from stayledger.session import checkpointed


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` in `edges` to its `component`, identified by the component's smallest node.

    `edges` has two non-null columns of the same type. Edges are undirected and may be duplicated.
    Self-loops are ignored, so callers should treat a node missing from the result as its own
    component.
    """
    src, dst = edges.columns
    links = _resolve_within_partitions(
        edges.select(
            F.greatest(src, dst).alias("node"), F.least(src, dst).alias("parent")
        )
    )
    while not _is_star_forest(links):
        links = _resolve_within_partitions(
            _small_star(_large_star(links)).hint("rebalance", "parent")
        )
    members = F.explode(F.array("node", "parent")).alias("node")
    return links.select(members, F.col("parent").alias("component")).distinct()


def _resolve_within_partitions(links: DataFrame) -> DataFrame:
    """Resolve links within each partition, like a map-side combiner, and checkpoint the result."""
    non_self_links = links.filter(F.col("node") != F.col("parent"))
    return checkpointed(non_self_links.mapInArrow(resolve_links, non_self_links.schema))


def _large_star(links: DataFrame) -> DataFrame:
    """Replace each link's parent with that parent's smallest parent, if it has one."""
    grandparents = (
        links.groupBy("node").agg(F.min("parent")).toDF("parent", "grandparent")
    )
    return skew_join(links, grandparents.hint("merge"), ["parent"], "left").select(
        "node", F.coalesce("grandparent", "parent").alias("parent")
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its other parents to the node's smallest parent."""
    links = with_group_totals(
        links.hint("merge"), ["node"], F.min("parent").alias("lowest")
    )
    child = F.when(F.col("parent") == F.col("lowest"), F.col("node")).otherwise(
        F.col("parent")
    )
    return links.select(child.alias("node"), F.col("lowest").alias("parent"))


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node has exactly one parent, counting each parent as its own parent."""
    node_parents = links.select(
        F.explode(F.array("node", "parent")).alias("node"), "parent"
    )
    has_multiple_parents = (F.min("parent") != F.max("parent")).alias("is_torn")
    return (
        node_parents.groupBy("node")
        .agg(has_multiple_parents)
        .filter("is_torn")
        .isEmpty()
    )
