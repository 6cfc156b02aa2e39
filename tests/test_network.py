"""Test network analyses against brute force on graphs with hubs, chains and edge-case names."""

import itertools
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import array, col, concat, explode, floor, least, lit

from feedhouse.network import propagation, queries
from feedhouse.network.graph import build_weighted_edges
from feedhouse.network.overlap import find_overlapping_repos
from tests.comparison import collect_row_counts
from tests.odd_tables import write_input_tables
from tests.samples import make_event, events


def generate_random_pairs(num_actors, num_repos, num_pairs):
    rng = random.Random(num_pairs)
    return [
        (f"n{rng.randrange(num_actors)}", f"n{rng.randrange(num_repos)}")
        for _ in range(num_pairs)
    ]


def make_events_from_pairs(pairs):
    ignored_pairs = [
        (None, "n1"),
        ("", "n1"),
        ("n1", ""),
        ("n1", None),
        ("ci[Bot]", "n1"),
    ]
    return [
        make_event("1", login=login, repo=repo) for login, repo in pairs + ignored_pairs
    ]


def build_weighted_links(spark, pairs):
    return build_weighted_edges(events(spark, *make_events_from_pairs(pairs)))


def build_adjacency_map(pairs):
    adjacency = defaultdict(set)
    for login, repo in pairs:
        adjacency["actor", login].add(("repo", repo))
        adjacency["repo", repo].add(("actor", login))
    return adjacency


def test_connected_components_match_breadth_first_search(spark, tmp_path, any_size):
    chain = [(f"c{i // 2}", f"c{(i + 1) // 2}") for i in range(200)]
    star = [(f"s{i}", "hub") for i in range(150)]
    pairs = chain + star + generate_random_pairs(90, 90, 100)

    adjacency = build_adjacency_map(pairs)
    expected = []
    while adjacency:
        component = [next(iter(adjacency))]
        for node in component:
            component.extend(adjacency.pop(node).difference(component))
        repos = [name for node_type, name in component if node_type == "repo"]
        node_counts = (len(component) - len(repos), len(repos))
        expected += [(*node, min(repos), *node_counts) for node in component]
    data_dir = write_input_tables(
        tmp_path, {"warehouse_events": make_events_from_pairs(pairs)}
    )
    assert collect_row_counts(
        queries.collaboration_components(spark, data_dir)
    ) == Counter(expected)


def test_k_core_matches_iterative_pruning(spark, tmp_path, any_size):
    # All but the outermost nodes of this band have degree 3, so pruning cascades from its ends.
    band = [(f"b{i}", f"b{i + offset}") for i in range(20) for offset in range(3)]
    pairs = band + generate_random_pairs(30, 30, 130)

    core = build_adjacency_map(pairs)
    while low_degree_nodes := {
        node for node, neighbours in core.items() if len(neighbours) < 3
    }:
        core = {
            node: neighbours - low_degree_nodes
            for node, neighbours in core.items()
            if node not in low_degree_nodes
        }
    assert core
    expected = Counter((*node, len(neighbours)) for node, neighbours in core.items())
    data_dir = write_input_tables(
        tmp_path, {"warehouse_events": make_events_from_pairs(pairs)}
    )
    assert collect_row_counts(queries.collaboration_core(spark, data_dir)) == expected


def test_k_core_write_volume_scales_with_nodes_left_to_prune(spark, written_rows):
    leaves = [(f"leaf{i}", "r0") for i in range(3000)]
    ring = [
        (f"r{i}", f"r{(i + offset) % 400}") for i in range(400) for offset in range(3)
    ]
    band = [(f"b{i}", f"b{i + offset}") for i in range(8) for offset in range(3)]
    assert (
        propagation.compute_k_core(
            build_weighted_links(spark, leaves + ring + band)
        ).count()
        == 800
    )
    row_counts = [count for _, count in written_rows]
    assert sum(count > 3000 for count in row_counts) == 4
    assert sum(count > 100 for count in row_counts) < 10 < len(row_counts)


def test_pagerank_sums_to_one_and_ranks_shared_repo_highest(spark, without_broadcast):
    pairs = [(f"a{i}", repo) for i in range(5) for repo in (f"own{i}", "shared")]
    scores = dict(
        propagation.compute_pagerank(
            build_weighted_links(spark, pairs), iterations=4
        ).collect()
    )
    assert sum(scores.values()) == pytest.approx(1)
    assert max(scores, key=scores.get) == "shared"


def test_low_weight_edge_does_not_merge_communities(spark, without_broadcast):
    pairs = [(team, team + repo) for team in "ab" for repo in "112233"] + [("a", "b3")]
    communities_df = propagation.detect_communities(build_weighted_links(spark, pairs))
    assert set(collect_row_counts(communities_df)) == {
        (team + repo, f"{team}1", 3) for team in "ab" for repo in "123"
    }


@pytest.mark.parametrize(
    ("min_shared", "min_jaccard", "min_actors"),
    [(1, 0.0, 1), (3, 0.0, 1), (1, 0.5, 4), (2, 0.3, 1)],
)
def test_overlapping_repos_match_brute_force(
    spark, min_shared, min_jaccard, min_actors
):
    pairs = generate_random_pairs(14, 60, 330) + [("hub", f"n{i}") for i in range(50)]
    actors_by_repo = {
        name: {login for login, repo in pairs if repo == name} for _, name in pairs
    }
    expected = []
    for (name_a, a), (name_b, b) in itertools.combinations(
        sorted(actors_by_repo.items()), 2
    ):
        shared = len(a & b)
        jaccard = len(a & b) / len(a | b)
        if (
            shared >= min_shared
            and jaccard >= min_jaccard
            and min(len(a), len(b)) >= min_actors
        ):
            expected.append((name_a, name_b, shared, jaccard))

    thresholds = {
        "min_shared": min_shared,
        "min_jaccard": min_jaccard,
        "min_actors": min_actors,
    }
    assert expected
    assert collect_row_counts(
        find_overlapping_repos(build_weighted_links(spark, pairs), **thresholds)
    ) == Counter(expected)


def test_large_repos_are_compared_in_blocks(spark, without_broadcast):
    def make_repo_edges(name, start, end):
        return spark.range(start, end).select(col("id").cast("string"), lit(name))

    # Repos "a" and "b" exclude the 1,200 actors they share with "c" from candidate generation.
    edges_df = (
        make_repo_edges("a", 0, 4000)
        .union(make_repo_edges("b", 1000, 5000))
        .union(make_repo_edges("c", 2000, 3200))
    )
    pairs_df = find_overlapping_repos(
        edges_df.toDF("actor_login", "repo_name"), min_jaccard=0.5
    )
    assert collect_row_counts(pairs_df) == {("a", "b", 3000, 0.6): 1}


def test_hub_actors_do_not_generate_all_repo_pairs(spark):
    """A self-join on either hub actor would produce five billion repository pairs."""
    repo_id = col("id")
    logins = array(lit("hub1"), lit("hub2"), floor(repo_id / 2).cast("string"))
    edges_df = spark.range(100_000).select(
        explode(logins).alias("actor_login"), repo_id.cast("string").alias("repo_name")
    )
    assert find_overlapping_repos(edges_df, min_shared=3).count() == 50_000


def test_jaccard_threshold_excludes_repos_sharing_only_automated_accounts(spark):
    """Only the last two repositories share actors other than the three automated accounts."""
    repo_id = col("id")
    human_logins = (concat(lit(prefix), least(repo_id, lit(99_998))) for prefix in "ab")
    logins = array(*(lit(f"script{i}") for i in range(3)), *human_logins)
    edges_df = spark.range(100_000).select(
        explode(logins).alias("actor_login"), repo_id.cast("string").alias("repo_name")
    )
    pairs_df = find_overlapping_repos(edges_df, min_jaccard=0.5, min_actors=4)
    assert collect_row_counts(pairs_df) == {("99998", "99999", 5, 1.0): 1}
