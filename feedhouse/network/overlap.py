"""Exact set-similarity join that uses prefix filtering to find repositories sharing contributors.

If a repository must share ``n`` actors with another, its ``n - 1`` highest-degree actors (the
suffix) can be skipped: at least one of the rest (the prefix) must also be shared. Candidate pairs
are therefore generated from prefix actors only (Chaudhuri, Ganti and Kaushik, ICDE 2006). An
account active in a third of all repositories falls in their suffixes and generates no pairs; it is
only looked up when verifying candidates.

Under a Jaccard threshold, the smaller repository of a pair must share more of its actors than the
larger, so its prefix is shorter (Xiao, Wang, Lin and Yu, WWW 2008). A repository with too few
shareable actors to match one of its own size is never the smaller side of the join.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from feedhouse.operators.joins import lookup_join
from feedhouse.sources.workspace import ScratchSpace, materialize

# Skewed keys are split into blocks of about this many repositories or actors, spread across tasks.
_BLOCK_SIZE = 500
# Prevents floating-point error from rounding up a product that should be an exact integer.
_EPSILON = 1e-9

_ACTOR_BLOCK = ["actor_login", "block"]


def find_overlapping_repos(
    edges: DataFrame,
    *,
    min_shared: int = 1,
    min_jaccard: float = 0.0,
    min_actors: int = 1,
) -> DataFrame:
    """Find all repository pairs that meet the ``min_shared`` and ``min_jaccard`` thresholds.

    Each pair includes its exact shared actor count and Jaccard similarity. Only repositories with
    at least ``min_actors`` actors are considered.
    """

    def compute_min_overlap(size: Column, other_size: Column) -> Column:
        jaccard_bound = min_jaccard / (1 + min_jaccard) * (size + other_size)
        return greatest(lit(min_shared), ceil(jaccard_bound - _EPSILON))

    size = col("size")
    min_other_size = greatest(lit(min_actors), min_jaccard * size)
    min_overlaps = {
        "as_smaller": compute_min_overlap(size, size),
        "as_larger": compute_min_overlap(size, min_other_size),
    }
    memberships = _build_memberships(edges, min_overlaps, min_actors)
    candidates = _candidates(
        memberships, compute_min_overlap(col("size"), col("other_size"))
    )

    overlap = col("shared_actors")
    jaccard = overlap / (col("size") + col("other_size") - overlap)
    return (
        _count_shared_actors(candidates, memberships)
        .filter((overlap >= min_shared) & (jaccard >= min_jaccard))
        .select(
            least("repo_name", "other_name").alias("repo_a"),
            greatest("repo_name", "other_name").alias("repo_b"),
            overlap,
            jaccard.alias("jaccard"),
        )
    )


def _build_memberships(
    edges: DataFrame, min_overlaps: dict[str, Column], min_actors: int
) -> DataFrame:
    """Return the edges that can overlap, with actor degree (``reach``) and prefix metadata.

    A repository has ``size`` actors. For each role (smaller or larger side of a pair), its suffix
    holds the actors with a degree above ``cut``. The suffix length, ``spare``, is less than the
    minimum overlap for that role.
    """
    with ScratchSpace(edges.sparkSession) as scratch:
        edges = scratch.keep(edges.select("actor_login", "repo_name"))
        actor_degrees = edges.groupBy("actor_login").agg(count("*").alias("reach"))
        edges = scratch.keep(
            lookup_join(edges, scratch.keep(actor_degrees), "actor_login")
        )

        # Group actors by degree so that even the largest repository has few rows to sort.
        repo_window = Window.partitionBy("repo_name")
        running_count = F.sum("count").over(repo_window.orderBy(desc("reach")))
        suffix_size = (col("from_widest") - col("count")).alias("spare")
        prefix = struct(col("reach").alias("cut"), suffix_size)
        prefix_aggs = (
            F.max(when(col("from_widest") >= min_overlap, prefix)).alias(role)
            for role, min_overlap in min_overlaps.items()
        )
        repos = scratch.keep(
            edges.groupBy("repo_name", "reach")
            .count()
            .withColumns(
                {"size": F.sum("count").over(repo_window), "from_widest": running_count}
            )
            .filter(col("size") >= min_actors)
            .groupBy("repo_name", "size")
            .agg(*prefix_aggs)
            .filter(col("as_larger.cut") > 1)
        )
        return materialize(
            lookup_join(edges.filter(col("reach") > 1), repos, "repo_name")
        )


def _candidates(memberships: DataFrame, min_overlap: Column) -> DataFrame:
    """Generate pairs that can still reach ``min_overlap``, with their prefix overlap as ``rare``.

    The repository with the lower ``cut`` comes first. Every shared actor up to that cutoff is in
    both prefixes, so only the first repository's suffix remains to be checked.
    """

    def select_prefix_edges(role: str, block: Column) -> DataFrame:
        max_suffix_size = col("as_smaller.spare").alias("most_spare")
        repo = struct(
            "size", "repo_name", f"{role}.cut", f"{role}.spare", max_suffix_size
        )
        prefix_edges = memberships.filter(col("reach") <= col(f"{role}.cut"))
        return prefix_edges.select("actor_login", block, repo.alias(role))

    smaller = col("as_smaller")
    larger = col("as_larger")
    first = when(smaller["cut"] <= larger["cut"], smaller).otherwise(larger)
    other = when(smaller["cut"] <= larger["cut"], larger).otherwise(smaller)
    other_cols = other["repo_name"].alias("other_name"), other["size"].alias(
        "other_size"
    )
    # The join fans out, so force a shuffle even for small inputs to spread blocks across tasks.
    pairs = (
        select_prefix_edges("as_larger", _hash_block("repo_name", among="reach"))
        .join(
            select_prefix_edges("as_smaller", _explode_blocks(among="reach")).hint(
                "merge"
            ),
            _ACTOR_BLOCK,
        )
        .filter((smaller < larger) & (smaller["repo_name"] != larger["repo_name"]))
        .select(first.alias("first"), *other_cols)
        .select("first.*", "other_name", "other_size")
        .filter(least("size", "other_size") >= min_overlap)
    )
    prefix_overlaps = pairs.groupBy(*pairs.columns).agg(count("*").alias("rare"))
    return prefix_overlaps.filter(col("rare") + col("spare") >= min_overlap)


def _count_shared_actors(candidates: DataFrame, memberships: DataFrame) -> DataFrame:
    """Count shared actors by looking up the first repository's suffix in the other, in blocks."""
    suffix_edges = memberships.filter(col("reach") > col("as_smaller.cut")).select(
        "repo_name",
        _hash_block("actor_login", among="as_smaller.spare"),
        "actor_login",
        "reach",
    )
    other_edges = memberships.select(
        col("repo_name").alias("other_name"),
        "actor_login",
        lit(True).alias("is_shared"),
    )
    candidate_blocks = materialize(
        candidates.select("*", _explode_blocks(among="most_spare"))
    )
    probes = lookup_join(candidate_blocks, suffix_edges, ["repo_name", "block"], "left")
    suffix_overlap = count_if(col("is_shared") & (col("reach") > col("cut")))
    return (
        lookup_join(probes, other_edges, ["other_name", "actor_login"], "left")
        .groupBy(*candidates.columns)
        .agg((col("rare") + suffix_overlap).alias("shared_actors"))
    )


def _hash_block(key_col: str, among: str) -> Column:
    return pmod(xxhash64(key_col), _block_count(among)).alias("block")


def _explode_blocks(among: str) -> Column:
    return explode(sequence(lit(0), _block_count(among) - 1)).alias("block")


def _block_count(among: str) -> Column:
    return floor(col(among) / _BLOCK_SIZE) + 1
