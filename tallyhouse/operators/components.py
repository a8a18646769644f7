"""Connected components using the alternating large-star/small-star algorithm.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never increases, and the
number of iterations is logarithmic rather than linear in path length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.skew import (
    HotKeys,
    aggregate_over_window,
    skew_aware_join,
    rows_per_part,
    with_group_aggregates,
)
from tallyhouse.sources.scratch import IterationCheckpointer, stage


def connected_components_by_group(
    memberships: DataFrame, node_col: str, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Return ``(node, root)`` for each node that shares a group with another. The other columns form the group key.

    Group members are never joined pairwise. Each group is represented by its smallest node, the leader. Only leaders
    are connected, via nodes that belong to multiple groups, and each leader's root is then propagated to its members.
    """
    group_cols = memberships.drop(node_col).columns
    with_leaders = with_group_aggregates(
        memberships,
        group_cols,
        {"leader": F.min(node_col), "last": F.max(node_col)},
        hot_keys,
    )
    node_leaders = (
        with_leaders.filter(F.col("leader") < F.col("last"))
        .select(node_col, "leader")
        .distinct()
    )
    with_anchors = stage(
        aggregate_over_window(node_leaders, [node_col], {"anchor": F.min("leader")})
    )
    roots = connected_components(with_anchors, "leader", "anchor").withColumnRenamed(
        "node", "anchor"
    )
    node_roots = skew_aware_join(
        with_anchors.filter(F.col("leader") == F.col("anchor")),
        roots,
        ["anchor"],
        "left",
    )
    return node_roots.select(node_col, F.coalesce("root", "anchor").alias("root"))


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return ``(node, root)`` for each connected non-root node, where the root is its component's smallest node."""
    oriented_edges = edges.filter(F.col(src_col) != F.col(dst_col)).select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("neighbour"),
    )
    checkpointer = IterationCheckpointer()
    current_edges = checkpointer.stage(oriented_edges.distinct())
    hub_threshold = rows_per_part(edges.sparkSession, 2 * current_edges.count())
    while True:
        unconverged_count, hubs = _check_convergence_and_hubs(
            current_edges, hub_threshold
        )
        if not unconverged_count:
            return current_edges.withColumnRenamed("neighbour", "root")
        current_edges = checkpointer.stage(
            _small_star(_large_star(current_edges, hubs), hubs)
        )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("neighbour", "node"))


def _check_convergence_and_hubs(
    edges: DataFrame, hub_threshold: float
) -> tuple[int, HotKeys]:
    """Return the number of nodes that are not yet a star's root or leaf, and the high-degree nodes (hubs)."""
    node_stats = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.count("*").alias("degree"), F.min("neighbour").alias("smallest"))
    )
    degree = F.col("degree")
    unconverged_count, hub_hashes = node_stats.agg(
        F.count_if((F.col("smallest") < F.col("node")) & (degree > 1)),
        F.collect_list(F.when(degree > hub_threshold, F.xxhash64("node"))),
    ).first()
    return unconverged_count, HotKeys(["node"], hub_hashes)


def _large_star(edges: DataFrame, hubs: HotKeys) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    with_min_neighbour = with_group_aggregates(
        _symmetrize_edges(edges), ["node"], {"smallest": F.min("neighbour")}, hubs
    )
    larger_neighbours = with_min_neighbour.filter(F.col("neighbour") > F.col("node"))
    return larger_neighbours.select("neighbour", F.least("node", "smallest")).toDF(
        "node", "neighbour"
    )


def _small_star(edges: DataFrame, hubs: HotKeys) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    with_min_neighbour = with_group_aggregates(
        edges, ["node"], {"smallest": F.min("neighbour")}, hubs
    )
    node_to_connect = F.when(
        F.col("neighbour") == F.col("smallest"), F.col("node")
    ).otherwise(F.col("neighbour"))
    return (
        with_min_neighbour.select(node_to_connect, "smallest")
        .toDF("node", "neighbour")
        .distinct()
    )
