"""Connected components by iterative graph contraction.

Each node merges into its leader: the node with the lowest hash among itself and its neighbours.
Hash order is effectively random, so even a path graph shrinks by a constant fraction per iteration.
A merged node keeps the minimum hash of its members, so a large one absorbs nearly all its
neighbours. Each iteration processes less data than the last, and the number of iterations grows
only logarithmically.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    least,
    lit,
    min_by,
    stack,
    when,
    xxhash64,
)

from feedhouse.network.graph import BipartiteGraph, open_network
from feedhouse.operators.joins import lookup_join


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node in ``edges`` with the minimum repository name in its component."""
    with open_network(edges) as graph:
        nodes = graph.named(_find_component_roots(graph), "node")

    is_repo = col("node_kind") == "repo"
    components = nodes.groupBy("leader").agg(
        F.min(when(is_repo, col("node_name"))).alias("component"),
        count_if(~is_repo).alias("component_actors"),
        count_if(is_repo).alias("component_repos"),
    )
    return lookup_join(nodes, components, "leader").drop("leader")


def _find_component_roots(graph: BipartiteGraph) -> DataFrame:
    """Map each ``node`` to the root (``leader``) that uniquely identifies its component."""
    edges = graph.links.select(col("actor").alias("left"), col("repo").alias("right"))
    leader_maps: list[DataFrame] = []
    while not leader_maps or not edges.isEmpty():
        leader_maps.append(graph.keep(_select_neighbour_leaders(edges)))
        edges = graph.keep(_contract_edges(edges, leader_maps[-1]))

    # Compose the mappings in reverse so that each join is only as large as its iteration's data.
    roots = leader_maps.pop()
    for leader_map in reversed(leader_maps):
        root_lookup = roots.select(
            col("node").alias("leader"), col("leader").alias("final")
        )
        joined = lookup_join(leader_map, root_lookup, "leader", "left")
        roots = joined.select("node", coalesce("final", "leader").alias("leader"))
    return roots


def _select_neighbour_leaders(edges: DataFrame) -> DataFrame:
    both_directions = stack(lit(2), "left", "right", "right", "left").alias(
        "node", "neighbour"
    )
    node_hash = xxhash64("node")
    neighbour_hash = xxhash64("neighbour")
    leader = when(node_hash < F.min(neighbour_hash), col("node")).otherwise(
        min_by("neighbour", neighbour_hash)
    )
    return edges.select(both_directions).groupBy("node").agg(leader.alias("leader"))


def _contract_edges(edges: DataFrame, leader_map: DataFrame) -> DataFrame:
    for side in ("left", "right"):
        edges = lookup_join(edges, leader_map.toDF(side, f"{side}_leader"), side)
    leader_cols = ("left_leader", "right_leader")
    contracted = edges.select(
        least(*leader_cols).alias("left"), greatest(*leader_cols).alias("right")
    )
    return contracted.filter(col("left") != col("right")).distinct()
