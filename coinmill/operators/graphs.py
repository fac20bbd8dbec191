"""Graph algorithms over membership tables: nodes are adjacent if they share a ``group``.

Pairs within a group are never enumerated, so cost is linear in group size. Every iteration is
materialized, which truncates lineage and avoids a full recomputation after executor loss.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinmill.operators.joins import Lookup
from coinmill.runtime import materialize, materialize_as_parquet


def connected_components(members: DataFrame) -> DataFrame:
    """Assign a ``component`` label to every non-isolated node in ``(node, group)``.

    The label is an arbitrary node of the component. Each iteration contracts the graph by mapping
    every node to its leader: the node with the lowest hash among itself and its neighbours, under a
    new seed. This shrinks any graph by a constant factor in expectation, so even long chains take a
    logarithmic number of iterations (Bögeholz, Brand and Todor,
    "In-database connected component analysis", 2020).
    """
    members = materialize(members)
    bounds = members.groupBy("group").agg(
        F.min("node").alias("other"), F.max("node").alias("end")
    )
    representatives = Lookup(
        bounds.filter(F.col("other") != F.col("end")).drop("end"), ["group"]
    )
    edges = _symmetrize_edges(representatives.join_to(members, spread_by=["node"]))

    mappings: list[DataFrame] = []
    while not (
        leaders := Lookup(_select_leaders(edges, seed=len(mappings)), ["node"])
    ).is_empty:
        mappings.append(leaders.rows)
        edges = edges.filter(F.col("node") < F.col("other"))
        for _ in ("one end", "the other end"):
            with_leader = leaders.join_to(edges, spread_by=["other"])
            edges = with_leader.select(
                F.col("other").alias("node"), F.col("leader").alias("other")
            )
        edges = _symmetrize_edges(edges)

    labels = mappings.pop() if mappings else leaders.rows
    for mapping in reversed(mappings):
        leader_labels = Lookup(labels.toDF("leader", "label"), ["leader"])
        with_label = leader_labels.join_to(mapping, spread_by=["node"], how="left")
        labels = with_label.select("node", F.coalesce("label", "leader"))
    return labels.toDF("node", "component")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and duplicates, and return each edge in both directions."""
    endpoints = F.least("node", "other").alias("node"), F.greatest(
        "node", "other"
    ).alias("other")
    forward = materialize_as_parquet(
        edges.filter(F.col("node") != F.col("other")).select(*endpoints).distinct()
    )
    return forward.union(forward.select("other", "node"))


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    node_rank, other_rank = (
        F.struct(
            F.xxhash64(endpoint, F.lit(seed)).alias("draw"),
            F.col(endpoint).alias("name"),
        )
        for endpoint in ("node", "other")
    )
    return edges.groupBy("node").agg(
        F.min(F.least(node_rank, other_rank))["name"].alias("leader")
    )


def shortest_paths(members: DataFrame, sources: DataFrame) -> DataFrame:
    """Compute the ``hops`` from ``sources`` to each reachable node in ``(node, group)`` using BFS.

    ``via`` is the node's predecessor: its smallest neighbour that is one hop closer. A node may
    belong to any number of groups, but each group must fit in a single task.
    """
    members = materialize_as_parquet(members)
    null_node = F.lit(None).cast(members.schema["node"].dataType)
    frontier = Lookup(sources.select("node", null_node.alias("via")), ["node"])
    levels = [frontier.rows]
    while not frontier.is_empty:
        frontier_members = frontier.join_to(
            members, spread_by=["group"], how="left_semi"
        )
        groups = frontier_members.groupBy("group").agg(F.min("node").alias("via"))
        neighbours = (
            members.join(groups, "group").groupBy("node").agg(F.min("via").alias("via"))
        )
        # Any already visited neighbour of the frontier must be in one of the last two levels.
        visited = reduce(DataFrame.union, levels[-2:])
        frontier = Lookup(neighbours.join(visited, "node", "left_anti"), ["node"])
        levels.append(frontier.rows)
    levels_with_hops = [
        level.withColumn("hops", F.lit(hops)) for hops, level in enumerate(levels)
    ]
    return reduce(DataFrame.union, levels_with_hops)
