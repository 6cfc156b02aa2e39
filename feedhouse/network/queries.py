"""Graph queries over the warehouse events in a data directory. App accounts are excluded."""

from pyspark.sql import DataFrame, SparkSession

from feedhouse.network import propagation
from feedhouse.network.components import connected_components
from feedhouse.network.graph import build_weighted_edges
from feedhouse.network.overlap import find_overlapping_repos
from feedhouse.sources.inputs import load


def related_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return repository pairs that share at least three contributors."""
    return find_overlapping_repos(_load_edges(spark, data_dir), min_shared=3)


def approx_similar_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely mirrors, renames and sibling projects (contributor Jaccard similarity >= 0.5)."""
    pairs = find_overlapping_repos(
        _load_edges(spark, data_dir), min_jaccard=0.5, min_actors=4
    )
    return pairs.drop("shared_actors")


def collaboration_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected components of the actor-repository graph."""
    return connected_components(_load_edges(spark, data_dir))


def collaboration_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 3-core, in which every actor and repository has at least three neighbours."""
    return propagation.compute_k_core(_load_edges(spark, data_dir))


def repo_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score repository influence using PageRank over shared contributors."""
    return propagation.compute_pagerank(_load_edges(spark, data_dir))


def repo_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of repositories that share contributors."""
    return propagation.detect_communities(_load_edges(spark, data_dir))


def _load_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_weighted_edges(load(spark, data_dir, "warehouse_events"))
