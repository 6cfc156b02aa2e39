"""Union-find over an edge list, using only DataFrame operations.

Each iteration links every node to its smallest neighbour, applies pointer jumping until all nodes
point to roots, and contracts the edges onto those roots. A root that gained no child has a smaller
neighbour in the next iteration, so both the iteration and jump counts are logarithmic.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from feedhouse.operators.joins import lookup_join
from feedhouse.sources.workspace import Materializer

_LINKS_PER_TASK = 100_000


def find_roots(edges: DataFrame, keep: Materializer) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    ``edges`` has two columns of one orderable type. Self-loops, duplicates and nulls are ignored.
    """
    edges, forests = keep(_normalize_edges(edges)), []
    while num_edges := edges.count():
        # The edge count drops quickly, so coalesce each iteration to avoid small tasks and files.
        materialize_coalesced = partial(
            _coalesce_and_materialize, num_edges // _LINKS_PER_TASK + 1, keep
        )
        parents = materialize_coalesced(
            edges.groupBy("node").agg(F.min("root").alias("root"))
        )
        forest = _compress_paths(parents, materialize_coalesced)
        edges = materialize_coalesced(
            _normalize_edges(
                replace_with_roots(
                    replace_with_roots(edges, forest, "node"), forest, "root"
                )
            )
        )
        forests.append((forest, materialize_coalesced))

    roots = forests.pop()[0] if forests else edges
    for forest, materialize_coalesced in reversed(forests):
        roots = materialize_coalesced(
            replace_with_roots(forest, roots, "root").unionByName(roots)
        )
    return roots


def replace_with_roots(rows: DataFrame, roots: DataFrame, column: str) -> DataFrame:
    """Replace each node in ``column`` with its root, leaving unmatched nodes unchanged."""
    joined = lookup_join(rows, roots.toDF(column, "_root"), column, "left")
    return joined.withColumn(column, coalesce("_root", column)).select(rows.columns)


def _coalesce_and_materialize(
    tasks: int, keep: Materializer, rows: DataFrame
) -> DataFrame:
    return keep(rows.coalesce(tasks))


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = greatest(*edges.columns).alias("node"), least(*edges.columns).alias(
        "root"
    )
    return edges.select(*endpoints).filter(col("node") != col("root")).distinct()


def _compress_paths(forest: DataFrame, keep: Materializer) -> DataFrame:
    non_root_nodes = col("node").alias("root")
    while not lookup_join(
        forest, forest.select(non_root_nodes), "root", "left_semi"
    ).isEmpty():
        forest = keep(replace_with_roots(forest, forest, "root"))
    return forest
