"""Exact similarity clustering within groups, without enumerating all pairs.

Each task traverses a group and emits one edge per member, pointing to its component's root. Members
that are already connected are never compared. A group too large for one task is hash-partitioned
into cells, and its first member (the pivot) is replicated to each, which is enough to connect any
number of near-duplicates. Members not connected to the pivot are then compared against every cell,
in tiles of bounded size, so that no connection is missed.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import pairwise
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    floor,
    lit,
    octet_length,
    pmod,
    sequence,
    when,
    xxhash64,
)

from feedhouse.llm.batches import Batches, Columns, map_batches, iter_group_slices
from feedhouse.operators.joins import lookup_join
from feedhouse.sources.workspace import Materializer

# Maps a member index and an array of candidate indices to a boolean mask of the similar candidates.
SimilarityPredicate = Callable[[int, np.ndarray], np.ndarray]

_TILE_KEYS = ("group", "cell", "stray_cell")


class SimilarityMeasure(Protocol):
    """Interface for deciding whether two group members are similar."""

    def decode(self, payloads: pa.Array) -> Sequence:
        """Decode payloads into the representation used for comparison."""

    def among(self, members: Sequence) -> SimilarityPredicate:
        """Build a similarity predicate over the members of one group."""


def link_groups(
    members: DataFrame,
    likeness: SimilarityMeasure,
    cell_bytes: int,
    checkpoint: Materializer,
) -> DataFrame:
    """Return ``(row, root)`` edges with the same components as each group's full similarity graph.

    ``members`` is a materialized table of ``group``, ``row`` and a string or binary ``payload``.
    """
    num_cells = floor(F.sum(octet_length("payload")) / cell_bytes) + 1
    group_sizes = members.groupBy("group").agg(
        num_cells.alias("cells"), F.min("row").alias("pivot")
    )
    large_groups = checkpoint(group_sizes.filter(col("cells") > 1))
    small_group_rows = lookup_join(members, large_groups, "group", "left_anti")
    edges = _link_tiles(
        small_group_rows.withColumns({"cell": lit(0), "stray_cell": lit(0)}), likeness
    )
    if large_groups.isEmpty():
        return edges.drop("group")

    large_group_rows = checkpoint(lookup_join(members, large_groups, "group"))
    target_cells = when(col("row") != col("pivot"), _assigned_cell("cells")).otherwise(
        _all_cells("cells")
    )
    cell_rows = large_group_rows.select(
        "*", explode(target_cells).alias("cell"), lit(0).alias("stray_cell")
    )
    intra_cell_edges = checkpoint(_link_tiles(cell_rows, likeness))

    with_roots = large_group_rows.join(intra_cell_edges, ["group", "row"], "left")
    unmatched = checkpoint(
        with_roots.filter(coalesce("root", "row") != col("pivot")).drop("root")
    )
    unmatched_cell_counts = checkpoint(
        unmatched.groupBy("group").agg(num_cells.alias("stray_cells"))
    )

    def assign_tiles(
        df: DataFrame, cells: Column, unmatched_cells: Column
    ) -> DataFrame:
        with_cells = lookup_join(df, unmatched_cell_counts, "group").withColumn(
            "cell", explode(cells)
        )
        return with_cells.withColumn("stray_cell", explode(unmatched_cells))

    unmatched_tiles = assign_tiles(
        unmatched, _all_cells("cells"), _assigned_cell("stray_cells")
    )
    member_tiles = assign_tiles(
        large_group_rows, _assigned_cell("cells"), _all_cells("stray_cells")
    )
    cross_cell_edges = _link_tiles(unmatched_tiles.unionByName(member_tiles), likeness)
    return edges.union(intra_cell_edges).union(cross_cell_edges).drop("group")


def _assigned_cell(count_col: str) -> Column:
    return array(pmod(xxhash64(lit(count_col), "row"), count_col))


def _all_cells(count_col: str) -> Column:
    return sequence(lit(0), col(count_col) - 1)


def _link_tiles(tiles: DataFrame, likeness: SimilarityMeasure) -> DataFrame:
    partitioned_tiles = tiles.select(*_TILE_KEYS, "row", "payload").repartition(
        *_TILE_KEYS
    )
    sorted_tiles = partitioned_tiles.sortWithinPartitions(*_TILE_KEYS, "row")
    return map_batches(
        sorted_tiles,
        partial(_link_tile_batches, likeness),
        "group long, row long, root long",
    )


def _link_tile_batches(
    likeness: SimilarityMeasure, batches: Batches
) -> Iterator[Columns]:
    for batch, offsets in iter_group_slices(batches, _TILE_KEYS, "payload"):
        members = likeness.decode(batch["payload"])
        roots = np.arange(len(batch))
        for start, end in pairwise(offsets.tolist()):
            roots[start:end] = start + _find_component_roots(
                end - start, likeness.among(members[start:end])
            )
        row_ids = batch["row"].to_numpy()
        is_linked = row_ids != row_ids[roots]
        yield batch["group"].to_numpy()[is_linked], row_ids[is_linked], row_ids[roots][
            is_linked
        ]


def _find_component_roots(size: int, is_similar: SimilarityPredicate) -> np.ndarray:
    """Return the lowest index in each member's component, searching only unvisited members."""
    roots = np.arange(size)
    unvisited = np.arange(size)
    while len(unvisited) > 1:
        root, unvisited = unvisited[0], unvisited[1:]
        frontier = [root]
        while frontier and len(unvisited):
            is_neighbor = is_similar(frontier.pop(), unvisited)
            if neighbors := unvisited[is_neighbor].tolist():
                roots[neighbors], unvisited = root, unvisited[~is_neighbor]
                frontier += neighbors
    return roots
