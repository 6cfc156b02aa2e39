"""Brute-force DuckDB reference queries that give the tests expected results for graph analytics."""

_LINKS_CTE = """links AS MATERIALIZED (
    SELECT actor_login, repo_name, count(*) AS weight,
        weight / sum(weight) OVER (PARTITION BY repo_name) AS share_of_repo,
        weight / sum(weight) OVER (PARTITION BY actor_login) AS share_of_actor,
        count(*) OVER (PARTITION BY repo_name) AS size
    FROM warehouse_events
    WHERE actor_login <> '' AND repo_name <> '' AND NOT ends_with(lower(actor_login), '[bot]')
    GROUP BY actor_login, repo_name)"""

_PAIRS_CTES = f"""{_LINKS_CTE},
pairs AS (
    SELECT a.repo_name AS repo_a, b.repo_name AS repo_b, count(*) AS shared_actors,
        count(*) / (a.size + b.size - count(*)) AS jaccard, least(a.size, b.size) AS smaller
    FROM links a JOIN links b ON a.actor_login = b.actor_login AND a.repo_name < b.repo_name
    GROUP BY a.repo_name, b.repo_name, a.size, b.size)"""

RELATED_REPOS = (
    f"WITH {_PAIRS_CTES} SELECT * EXCLUDE (smaller) FROM pairs WHERE shared_actors >= 3"
)

SIMILAR_REPOS = f"""
WITH {_PAIRS_CTES} SELECT repo_a, repo_b, jaccard FROM pairs WHERE jaccard >= 0.5 AND smaller >= 4"""

_PAGERANK_STEPS = ",".join(f"""
    scores_{step + 1} AS MATERIALIZED (
        SELECT repo_name,
            0.15 / (SELECT count(*) FROM scores_0) + 0.85 * sum(got * share_of_actor) AS score
        FROM links JOIN (
            SELECT actor_login, sum(score * share_of_repo) AS got
            FROM links JOIN scores_{step} USING (repo_name) GROUP BY actor_login
        ) USING (actor_login)
        GROUP BY repo_name)""" for step in range(15))

INFLUENCE = f"""
WITH {_LINKS_CTE},
scores_0 AS (SELECT repo_name, 1 / count(*) OVER () AS score FROM links GROUP BY repo_name),
{_PAGERANK_STEPS}
FROM scores_15"""

_LABEL_PROPAGATION_STEPS = ",".join(
    f"""
    labels_{step + 1} AS MATERIALIZED (
        SELECT {node_col}, label FROM links JOIN labels_{step} USING ({neighbour_col})
        GROUP BY {node_col}, label
        QUALIFY row_number() OVER (PARTITION BY {node_col} ORDER BY sum(weight) DESC, label) = 1)"""
    for step, (node_col, neighbour_col) in enumerate(
        5 * [("actor_login", "repo_name"), ("repo_name", "actor_login")]
    )
)

COMMUNITIES = f"""
WITH {_LINKS_CTE}, labels_0 AS (SELECT DISTINCT repo_name, repo_name AS label FROM links),
{_LABEL_PROPAGATION_STEPS}
SELECT repo_name, label AS community, count(*) OVER (PARTITION BY label) AS community_repos
FROM labels_10"""
