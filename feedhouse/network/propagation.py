"""Iterative graph algorithms that propagate values between repositories and actors.

Each half-iteration is one join and one aggregation with a map-side combine, so a repository
with millions of edges is distributed across many tasks in both directions.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, stack

from feedhouse.network.graph import BipartiteGraph, open_network
from feedhouse.operators.joins import lookup_join
from feedhouse.operators.ranking import most_frequent
from feedhouse.sources.workspace import Materializer

# Iterations between materializations: query planning slows down as the plan grows.
_ITERATIONS_PER_QUERY = 3
# Below this fraction of removed nodes, rewriting the remaining edges is not worth the cost.
_SMALL_FRONTIER_FRACTION = 0.1


def compute_pagerank(
    edges: DataFrame, iterations: int = 15, damping: float = 0.85
) -> DataFrame:
    """Compute weighted PageRank for repositories, propagating scores via shared contributors."""
    with open_network(edges) as graph:
        num_repos = graph.nodes.filter(col("node_kind") == "repo").count()
        uniform_score = 1 / max(num_repos, 1)
        # A node's rate is the score it contributes per unit of edge weight.
        incoming_score = F.sum(col("rate") * col("weight"))
        total_weight = F.sum("weight")

        def aggregate_scores(edges: DataFrame, score: Column) -> DataFrame:
            aggregates = (score.alias("score"), total_weight.alias("total_weight"))
            return edges.groupBy("repo").agg(*aggregates)

        def update_scores(scores: DataFrame) -> DataFrame:
            rates = scores.select(
                "repo", (col("score") / col("total_weight")).alias("rate")
            )
            by_actor = graph.from_repos(rates).groupBy("actor")
            messages = graph.from_actors(
                by_actor.agg((incoming_score / total_weight).alias("rate"))
            )
            return aggregate_scores(
                messages, (1 - damping) * uniform_score + damping * incoming_score
            )

        initial_scores = aggregate_scores(graph.links, lit(uniform_score))
        scores = graph.named(
            _iterate(graph, initial_scores, update_scores, iterations), "repo"
        )
    return scores.select(col("node_name").alias("repo_name"), "score")


def detect_communities(edges: DataFrame, iterations: int = 5) -> DataFrame:
    """Run label propagation: each node adopts the neighbour label with the most edge weight."""

    def select_top_label(labelled_edges: DataFrame, node_col: str) -> DataFrame:
        weights = labelled_edges.groupBy(node_col, "label").agg(
            F.sum("weight").alias("weight")
        )
        return weights.groupBy(node_col).agg(
            most_frequent("label", "weight").alias("label")
        )

    with open_network(edges) as graph:

        def update_labels(labels: DataFrame) -> DataFrame:
            return select_top_label(
                graph.from_actors(select_top_label(graph.from_repos(labels), "actor")),
                "repo",
            )

        initial_labels = graph.links.select(
            "repo", col("repo").alias("label")
        ).distinct()
        labels = _iterate(graph, initial_labels, update_labels, iterations)
        sizes = graph.named(
            labels.groupBy("label").agg(
                col("label").alias("founder"), count("*").alias("community_repos")
            ),
            "founder",
        ).select("label", col("node_name").alias("community"), "community_repos")
        repos = graph.named(labels, "repo").withColumnRenamed("node_name", "repo_name")
    return lookup_join(repos, sizes, "label").select(
        "repo_name", "community", "community_repos"
    )


def compute_k_core(edges: DataFrame, min_degree: int = 3) -> DataFrame:
    """Return the nodes of the largest subgraph in which every degree is at least ``min_degree``.

    Each pass drops the edges of low-degree nodes, shrinking the input to the next. Once a pass
    removes only a few nodes, removals cascade to their neighbours without recomputing all degrees.
    """
    with open_network(edges) as graph:
        active_edges = graph.links.select("actor", "repo")
        while True:
            edge_counts = (
                _symmetrize_edges(active_edges)
                .groupBy("node")
                .agg(count("*").alias("core_links"))
            )
            degrees = graph.keep(edge_counts)
            is_low_degree = col("core_links") < min_degree
            num_nodes, num_low_degree = degrees.select(
                count("*"), count_if(is_low_degree)
            ).first()
            if not num_low_degree:
                return graph.named(degrees, "node").select(
                    "node_kind", "node_name", "core_links"
                )
            removed = degrees.filter(is_low_degree).select("node")
            if num_low_degree < _SMALL_FRONTIER_FRACTION * num_nodes:
                removed = _peel_low_degree_nodes(
                    active_edges,
                    degrees,
                    min_degree,
                    _SMALL_FRONTIER_FRACTION * num_nodes,
                    graph.keep,
                )
            for endpoint in ("actor", "repo"):
                active_edges = lookup_join(
                    active_edges, removed.toDF(endpoint), endpoint, "left_anti"
                )
            active_edges = graph.keep(active_edges)


def _peel_low_degree_nodes(
    edges: DataFrame,
    degrees: DataFrame,
    min_degree: int,
    limit: float,
    materialize: Materializer,
) -> DataFrame:
    """Return the nodes to remove, cascading until convergence or at least ``limit`` are found."""
    removed = materialize(degrees.filter(col("core_links") < min_degree).select("node"))
    sizes = [0]
    while sizes[-1] < (size := removed.count()) < limit:
        sizes.append(size)
        removed_edges = lookup_join(
            _symmetrize_edges(edges), removed.toDF("partner"), "partner", "left_semi"
        )
        decrements = lookup_join(
            degrees, materialize(removed_edges.groupBy("node").count()), "node"
        )
        frontier = decrements.filter(
            col("core_links") - col("count") < min_degree
        ).select("node")
        removed = materialize(removed.union(frontier).distinct())
    return removed


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    both_directions = stack(lit(2), "actor", "repo", "repo", "actor")
    return edges.select(both_directions.alias("node", "partner"))


def _iterate(
    graph: BipartiteGraph,
    state: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    iterations: int,
) -> DataFrame:
    for iteration in range(1, iterations + 1):
        state = step(state)
        if iteration % _ITERATIONS_PER_QUERY == 0 or iteration == iterations:
            state = graph.keep(state)
    return state
