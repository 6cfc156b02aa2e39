"""Recommend repositories from account-repository interactions.

Accounts tend to move to other repositories of an owner they already contribute to, or otherwise to
popular ones. Repositories are therefore ranked by popularity both per owner and globally, with the
``chart`` column identifying the ranking. An account's score for a repository is the maximum, across
rankings, of its affinity to the ranking times the repository's share of its contributors.

Within a ranking, the score never increases with rank. If an account has contributed to ``v`` of a
ranking's repositories, its top ``k`` unseen ones are among the first ``k + v``. This gives exact
results without a cross join of accounts and repositories.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, desc, explode, lit, when

from feedhouse.functions.names import owner_of
from feedhouse.operators.joins import lookup_join
from feedhouse.operators.ranking import rank_by_count, top_n_per_group
from feedhouse.operators.repetition import repeat_rows
from feedhouse.sources.workspace import Materializer, ScratchSpace, materialize

# Owner names never contain a slash, so this key cannot collide with a per-owner ranking.
_GLOBAL_RANKING_KEY = "/"
_GLOBAL_AFFINITY = 0.5
# Number of events in an owner's repositories at which an account's affinity to that owner is 0.5.
_HALF_AFFINITY_EVENTS = 3

_INTERACTION_KEYS = ["actor_login", "repo_name"]


def recommend(interactions: DataFrame, top_k: int = 10) -> DataFrame:
    """Return the ``top_k`` unseen repositories for each account in ``interactions``."""
    ranking_keys = array(owner_of(col("repo_name")), lit(_GLOBAL_RANKING_KEY))
    keyed_interactions = interactions.withColumn("chart", explode(ranking_keys))
    with ScratchSpace(interactions.sparkSession) as scratch:
        rankings = _build_popularity_rankings(keyed_interactions, scratch.keep)
        scores = (
            lookup_join(
                _generate_candidate_ranks(keyed_interactions, top_k, scratch.keep),
                rankings,
                ["chart", "rank"],
            )
            .groupBy(*_INTERACTION_KEYS)
            .agg(F.max(col("affinity") * col("share")).alias("score"))
            .join(interactions, _INTERACTION_KEYS, "left_anti")
        )
        top_repos = top_n_per_group(
            scores, ["actor_login"], [desc("score"), "repo_name"], top_k
        )
        return materialize(
            top_repos.select("actor_login", "place", "repo_name", "score")
        )


def hit_rate(
    recommended: DataFrame, training: DataFrame, holdout: DataFrame
) -> float | None:
    """Compute the fraction of accounts that went on to contribute to a recommended repository.

    Only known accounts with a new holdout interaction with a known repository are evaluated.
    """
    with ScratchSpace(training.sparkSession) as scratch:
        new_interactions = scratch.keep(
            holdout.join(training, _INTERACTION_KEYS, "left_anti")
        )
        account_hits = (
            lookup_join(new_interactions, training, "repo_name", "left_semi")
            .join(recommended, _INTERACTION_KEYS, "left")
            .groupBy("actor_login")
            .agg((count("place") > 0).cast("int").alias("is_hit"))
            .join(training.select("actor_login").distinct(), "actor_login", "left_semi")
        )
        return account_hits.select(avg("is_hit")).first()[0]


def _build_popularity_rankings(
    keyed_interactions: DataFrame, materializer: Materializer
) -> DataFrame:
    """Compute each repository's ``rank`` and contributor ``share`` within each ranking."""
    actor_counts = materializer(
        keyed_interactions.groupBy("chart", "repo_name").agg(count("*").alias("actors"))
    )
    totals = actor_counts.groupBy("chart").agg(F.sum("actors").alias("total"))
    ranked = materializer(rank_by_count(actor_counts, "chart", "actors", "repo_name"))
    share = (col("actors") / col("total")).alias("share")
    return materializer(
        lookup_join(ranked, totals, "chart").select("chart", "rank", "repo_name", share)
    )


def _generate_candidate_ranks(
    keyed_interactions: DataFrame, top_k: int, materializer: Materializer
) -> DataFrame:
    """Return one row per account, ranking and candidate ``rank``, with the ``affinity``."""
    event_count = F.sum("weight")
    affinity = when(col("chart") == _GLOBAL_RANKING_KEY, _GLOBAL_AFFINITY).otherwise(
        event_count / (event_count + _HALF_AFFINITY_EVENTS)
    )
    affinities = keyed_interactions.groupBy("actor_login", "chart").agg(
        affinity.alias("affinity"), (count("*") + top_k).alias("last_rank")
    )
    return repeat_rows(materializer(affinities), "last_rank", number="rank").drop(
        "last_rank"
    )
