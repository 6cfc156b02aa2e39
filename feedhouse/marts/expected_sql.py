"""Independent DuckDB reference queries that give the tests expected results for the exact marts."""

from feedhouse.plans.expected_sql import BRONZE_RECORDS, FACT_COLUMNS, STAGED_SOURCE

_FACTS_CTE = f"{STAGED_SOURCE}, facts AS (SELECT {FACT_COLUMNS} FROM staged)"
_TIMED_CTE = """timed AS (
    SELECT *, created_at_ts::DATE AS day, date_trunc('week', created_at_ts)::DATE AS week
    FROM warehouse_events WHERE actor_login IS NOT NULL AND created_at_ts IS NOT NULL)"""

COMMITS = """
WITH pushes AS (
    SELECT id, repo.id AS repo_id, CASE WHEN json_valid(payload) THEN payload::JSON END AS doc
    FROM bronze_events WHERE type = 'PushEvent'),
listed AS (SELECT id, repo_id, doc ->> 'ref' AS ref, doc -> '$.commits[*]' AS commits FROM pushes),
unpacked AS (SELECT *, generate_subscripts(commits, 1) AS n, unnest(commits) AS c FROM listed)
SELECT DISTINCT id AS event_id, repo_id, ref, n::INT AS commit_no,
    c ->> 'sha' AS sha, c ->> 'message' AS message
FROM unpacked"""

ISSUE_RESPONSES = f"""
WITH {BRONZE_RECORDS},
parsed AS (SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS doc FROM records),
steps AS (
    SELECT repo_id, TRY_CAST(doc ->> '$.issue.number' AS BIGINT) AS issue_number, type,
        doc ->> 'action' AS action, created_at_ts AS t
    FROM parsed WHERE repo_id IS NOT NULL AND created_at_ts IS NOT NULL
        AND json_type(doc, '$.issue.number') IN ('BIGINT', 'UBIGINT')),
opened AS (
    SELECT repo_id, issue_number, min(t) AS opened_at
    FROM steps WHERE type = 'IssuesEvent' AND action = 'opened' GROUP BY ALL)
SELECT repo_id, issue_number, opened_at,
    min(t) FILTER (type = 'IssueCommentEvent') AS first_comment_at,
    min(t) FILTER (type = 'IssuesEvent' AND action = 'closed') AS closed_at,
    date_sub('second', opened_at, first_comment_at) AS seconds_to_comment,
    date_sub('second', opened_at, closed_at) AS seconds_to_close
FROM opened JOIN steps USING (repo_id, issue_number) WHERE t >= opened_at
GROUP BY repo_id, issue_number, opened_at"""

PULL_REQUEST_CYCLES = f"""
WITH {BRONZE_RECORDS},
parsed AS (SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS doc FROM records),
steps AS (
    SELECT repo_id, TRY_CAST(doc ->> '$.pull_request.number' AS BIGINT) AS pull_number,
        type = 'PullRequestReviewEvent' AS is_review, doc ->> '$.review.state' AS state,
        CASE WHEN type = 'PullRequestEvent' THEN doc ->> 'action' END AS action,
        (doc ->> '$.pull_request.merged') = 'true' AS is_merged, created_at_ts AS t
    FROM parsed WHERE repo_id IS NOT NULL AND created_at_ts IS NOT NULL
        AND json_type(doc, '$.pull_request.number') IN ('BIGINT', 'UBIGINT')),
opened AS (
    SELECT repo_id, pull_number, min(t) AS opened_at
    FROM steps WHERE action = 'opened' GROUP BY ALL)
SELECT repo_id, pull_number, opened_at,
    min(t) FILTER (is_review) AS first_review_at,
    min(t) FILTER (is_review AND state = 'approved') AS approved_at,
    min(t) FILTER (action = 'closed') AS closed_at,
    min(t) FILTER (action = 'closed' AND is_merged) AS merged_at,
    date_sub('second', opened_at, first_review_at) AS seconds_to_review,
    date_sub('second', opened_at, merged_at) AS seconds_to_merge
FROM opened JOIN steps USING (repo_id, pull_number) WHERE t >= opened_at
GROUP BY repo_id, pull_number, opened_at"""

NAME_HISTORY = f"""
WITH {BRONZE_RECORDS},
points AS (
    SELECT DISTINCT repo_id, created_at_ts, repo_name FROM records
    WHERE repo_id IS NOT NULL AND created_at_ts IS NOT NULL AND repo_name <> ''),
starts AS (
    FROM points QUALIFY repo_name IS DISTINCT FROM
        lag(repo_name) OVER (PARTITION BY repo_id ORDER BY created_at_ts, repo_name))
SELECT repo_id, (row_number() OVER w)::INT AS version_no, repo_name,
    created_at_ts AS valid_from, lead(created_at_ts) OVER w AS valid_to
FROM starts WINDOW w AS (PARTITION BY repo_id ORDER BY created_at_ts, repo_name)"""

HOURLY_BY_CATEGORY = f"""
WITH {_FACTS_CTE}
SELECT event_hour, event_category, count(*) AS events,
    count(DISTINCT actor_login) AS actors, count(DISTINCT repo_name) AS repos
FROM facts WHERE event_type IS NOT NULL AND event_hour IS NOT NULL GROUP BY ALL"""

DAILY_ACTIVITY = f"""
WITH {_FACTS_CTE}
SELECT repo_name, event_day,
    count(*) FILTER (event_category = 'Code') AS code_events,
    count(*) FILTER (event_category = 'PR') AS pr_events,
    count(*) FILTER (event_category = 'Issue') AS issue_events,
    count(*) FILTER (event_category = 'Other') AS other_events,
    count(DISTINCT actor_login) AS actors,
    (sum(count(*)) OVER (PARTITION BY repo_name ORDER BY event_day))::BIGINT AS events_to_date
FROM facts WHERE event_type IS NOT NULL AND repo_name IS NOT NULL AND event_day IS NOT NULL
GROUP BY repo_name, event_day"""

BUSIEST_REPOS = f"""
WITH {_FACTS_CTE}
SELECT event_day, event_category,
    (row_number() OVER (PARTITION BY event_day, event_category
        ORDER BY count(*) DESC, repo_name))::INT AS place,
    repo_name, count(*) AS events
FROM facts WHERE event_type IS NOT NULL AND repo_name IS NOT NULL AND event_day IS NOT NULL
GROUP BY event_day, event_category, repo_name QUALIFY place <= 10"""

ACTIVITY_BY_OWNER = """
SELECT
    CASE grouping(owner, repo_name) WHEN 0 THEN 'repo' WHEN 1 THEN 'owner' ELSE 'all' END AS level,
    owner, repo_name, count(*) AS events,
    count(DISTINCT repo_name) AS repos, count(DISTINCT actor_login) AS actors
FROM (SELECT *, split_part(repo_name, '/', 1) AS owner FROM warehouse_events)
WHERE repo_name IS NOT NULL GROUP BY ROLLUP (owner, repo_name)"""

TRENDING_REPOS = f"""
WITH {_TIMED_CTE},
weekly AS (
    SELECT week, repo_name, count(DISTINCT actor_login) AS actors
    FROM timed WHERE repo_name IS NOT NULL GROUP BY ALL),
gains AS (
    SELECT w.*, coalesce(p.actors, 0) AS previous_actors, w.actors - previous_actors AS gain
    FROM weekly w LEFT JOIN weekly p ON p.repo_name = w.repo_name AND p.week = w.week - 7)
SELECT week AS week_start,
    (row_number() OVER (PARTITION BY week ORDER BY gain DESC, repo_name))::INT AS place,
    repo_name, actors, previous_actors, gain
FROM gains WHERE gain > 0 QUALIFY place <= 20"""

CONCENTRATION = """
WITH shares AS (
    SELECT repo_name, actor_login, count(*) AS n,
        sum(count(*)) OVER (PARTITION BY repo_name) AS total,
        sum(count(*)) OVER w AS so_far, row_number() OVER w AS place
    FROM warehouse_events
    WHERE actor_login IS NOT NULL AND repo_name IS NOT NULL
        AND type IN ('PushEvent', 'CreateEvent', 'ReleaseEvent')
    GROUP BY repo_name, actor_login
    WINDOW w AS (PARTITION BY repo_name ORDER BY count(*) DESC, actor_login))
SELECT repo_name, sum(n)::BIGINT AS events, count(*) AS actors,
    arg_min(actor_login, place) AS top_actor, max(n) / sum(n) AS top_share,
    min(place) FILTER (2 * so_far >= total) AS core_actors
FROM shares GROUP BY repo_name"""

RELEASES = """
WITH releases AS (
    SELECT repo_name, created_at_ts AS released_at,
        lag(created_at_ts) OVER (PARTITION BY repo_name ORDER BY created_at_ts)
            AS previous_release_at
    FROM warehouse_events
    WHERE type = 'ReleaseEvent' AND repo_name IS NOT NULL AND created_at_ts IS NOT NULL
    GROUP BY repo_name, created_at_ts),
pushed AS (
    SELECT r.repo_name, released_at, count(*) AS pushes, count(DISTINCT actor_login) AS pushers
    FROM (FROM warehouse_events WHERE type = 'PushEvent' AND created_at_ts IS NOT NULL) p
    ASOF JOIN releases r ON p.repo_name = r.repo_name AND p.created_at_ts <= r.released_at
    GROUP BY ALL)
SELECT repo_name, released_at, previous_release_at,
    coalesce(pushes, 0) AS pushes, coalesce(pushers, 0) AS pushers
FROM releases LEFT JOIN pushed USING (repo_name, released_at)"""

PROFILES = f"""
WITH {_TIMED_CTE},
days AS (
    SELECT actor_login,
        day - (row_number() OVER (PARTITION BY actor_login ORDER BY day))::INT AS run
    FROM timed GROUP BY actor_login, day),
streaks AS (
    SELECT actor_login, max(n) AS longest_streak
    FROM (SELECT actor_login, run, count(*) AS n FROM days GROUP BY ALL) GROUP BY ALL),
mains AS (
    SELECT actor_login, repo_name AS main_repo FROM timed WHERE repo_name IS NOT NULL
    GROUP BY actor_login, repo_name
    QUALIFY row_number() OVER (PARTITION BY actor_login ORDER BY count(*) DESC, repo_name) = 1),
totals AS (
    SELECT actor_login, count(*) AS events, count(DISTINCT repo_name) AS repos,
        count(DISTINCT day) AS active_days,
        min(created_at_ts) AS first_seen, max(created_at_ts) AS last_seen
    FROM timed GROUP BY ALL)
FROM totals JOIN streaks USING (actor_login) LEFT JOIN mains USING (actor_login)"""

ROLLING_ACTIVE = f"""
WITH {_TIMED_CTE},
active AS (
    SELECT actor_login, day, min(day) OVER (PARTITION BY actor_login) AS first_day
    FROM timed GROUP BY actor_login, day)
SELECT event_day,
    count(DISTINCT actor_login) FILTER (day = event_day) AS actors_1d,
    count(DISTINCT actor_login) FILTER (day > event_day - 7) AS actors_7d,
    count(DISTINCT actor_login) AS actors_28d,
    count(DISTINCT actor_login) FILTER (first_day = event_day) AS new_actors
FROM (SELECT DISTINCT day AS event_day FROM timed)
JOIN active ON day BETWEEN event_day - 27 AND event_day GROUP BY event_day"""

WEEKLY_RETENTION = f"""
WITH {_TIMED_CTE},
cohorts AS (
    SELECT actor_login, min(week) AS cohort_week,
        count(*) OVER (PARTITION BY min(week)) AS cohort_size
    FROM timed GROUP BY actor_login)
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS weeks_since,
    count(DISTINCT actor_login) AS active_actors, cohort_size,
    active_actors / cohort_size AS retention
FROM timed JOIN cohorts USING (actor_login) GROUP BY cohort_week, weeks_since, cohort_size"""

SESSIONS = f"""
WITH {_TIMED_CTE},
flagged AS (
    SELECT *, created_at_ts > lag(created_at_ts) OVER (
        PARTITION BY actor_login ORDER BY created_at_ts) + INTERVAL 30 MINUTE AS starts
    FROM timed),
numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY actor_login ORDER BY created_at_ts) AS n
    FROM flagged)
SELECT actor_login, min(created_at_ts) AS session_start, max(created_at_ts) AS session_end,
    count(*) AS events, count(DISTINCT repo_name) AS repos
FROM numbered GROUP BY actor_login, n"""

BURSTS = f"""
WITH {_TIMED_CTE},
counted AS (
    SELECT *, count(*) OVER (PARTITION BY actor_login ORDER BY epoch_us(created_at_ts)
        RANGE BETWEEN 599999999 PRECEDING AND CURRENT ROW) AS n
    FROM timed)
SELECT actor_login, max(n) AS peak_events,
    first(created_at_ts ORDER BY n DESC, created_at_ts) AS peak_at, count(*) AS events
FROM counted GROUP BY actor_login"""
