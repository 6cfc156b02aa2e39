"""The bipartite graph of accounts and repositories, prepared for iterative algorithms."""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, monotonically_increasing_id

from feedhouse.functions.names import dimension_keys, is_app_account
from feedhouse.operators.joins import SaltedRows, fits_broadcast, lookup_join
from feedhouse.session import setting
from feedhouse.sources.workspace import ScratchSpace, materialize


def filter_human_events(events: DataFrame) -> DataFrame:
    """Keep events with non-empty actor and repository names, excluding app accounts."""
    login = col("actor_login")
    return events.filter(
        (login != "") & (col("repo_name") != "") & ~is_app_account(login)
    )


def build_weighted_edges(events: DataFrame) -> DataFrame:
    """Build one edge per (``actor_login``, ``repo_name``), with its event count as ``weight``."""
    return (
        filter_human_events(events)
        .groupBy("actor_login", "repo_name")
        .agg(count("*").alias("weight"))
    )


class BipartiteGraph:
    """A weighted actor-repository graph with numeric node IDs.

    ``nodes`` has ``node``, ``node_kind`` and ``node_name``; the edge table ``links`` has ``actor``,
    ``repo`` and ``weight``. IDs are cheaper to shuffle than names and are assigned in name order,
    so the minimum ID corresponds to the minimum name. Large edge tables are partitioned once by
    actor and once by repository, so each iteration shuffles only the node values.
    """

    def __init__(self, named_links: DataFrame, resources: ExitStack) -> None:
        self._resources = resources
        self.keep = resources.enter_context(ScratchSpace(named_links.sparkSession)).keep
        edges = self.keep(named_links)
        self.nodes = self.keep(
            edges.select(dimension_keys(col("actor_login"), col("repo_name")))
            .toDF("node_kind", "node_name")
            .distinct()
            .orderBy("node_name", "node_kind")
            .withColumn("node", monotonically_increasing_id())
        )
        for kind, name_col in (("actor", "actor_login"), ("repo", "repo_name")):
            nodes = self.nodes.filter(col("node_kind") == kind)
            node_ids = nodes.select(
                col("node_name").alias(name_col), col("node").alias(kind)
            )
            edges = lookup_join(edges, node_ids, name_col)
        self.links = self.keep(edges.select("actor", "repo", "weight"))

    def from_repos(self, node_values: DataFrame) -> DataFrame:
        """Join the edges with ``node_values`` on ``repo``."""
        return self._by_repo.join(node_values)

    def from_actors(self, node_values: DataFrame) -> DataFrame:
        """Join the edges with ``node_values`` on ``actor``."""
        return self._by_actor.join(node_values)

    def named(self, node_values: DataFrame, id_col: str) -> DataFrame:
        """Replace the node ID column with ``node_kind`` and ``node_name``.

        The result is materialized, so it remains readable after the graph is closed.
        """
        node_names = self.nodes.withColumnRenamed("node", id_col)
        return materialize(lookup_join(node_values, node_names, id_col).drop(id_col))

    @cached_property
    def _by_repo(self) -> SaltedRows:
        return self._arranged_by("repo")

    @cached_property
    def _by_actor(self) -> SaltedRows:
        return self._arranged_by("actor")

    def _arranged_by(self, join_key: str) -> SaltedRows:
        salted_edges = SaltedRows(self.links, join_key)
        if fits_broadcast(self.links):
            return salted_edges
        return self._resources.enter_context(salted_edges.laid_out())


@contextmanager
def open_network(named_links: DataFrame) -> Iterator[BipartiteGraph]:
    """Yield a :class:`BipartiteGraph` and delete its intermediate tables on exit."""
    spark = named_links.sparkSession
    # Omit codegen stage IDs from class names so all iterations reuse the same compiled code.
    with ExitStack() as resources, setting(
        spark, "spark.sql.codegen.useIdInClassName", "false"
    ):
        yield BipartiteGraph(named_links, resources)
