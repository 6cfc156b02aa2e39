"""Expected results of the streaming jobs, expressed as batch DuckDB SQL for the tests."""

from feedhouse.plans.expected_sql import (
    CHECKED_LINES,
    FACT_COLUMNS,
    SILVER_EVENTS,
    STAGED_SOURCE,
    WAREHOUSE_TYPES,
)

STREAMED_SILVER = SILVER_EVENTS

LINES_BY_OUTCOME = f"""
WITH {CHECKED_LINES}
SELECT fetch_id, count(*) - count(bad_key) AS accepted_lines, count(bad_key) AS quarantined_lines
FROM checked GROUP BY fetch_id"""

LATEST_FACTS = f"""
WITH {STAGED_SOURCE}
SELECT {FACT_COLUMNS}, loaded_at FROM staged WHERE event_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY loaded_at DESC,
    created_at_ts DESC NULLS LAST, event_type DESC NULLS LAST,
    actor_login DESC NULLS LAST, repo_name DESC NULLS LAST) = 1"""

DIMENSION_KEYS = """
WITH seen AS (
    SELECT 'actor' AS dimension, actor_login AS key_value, created_at_ts FROM warehouse_events
    UNION ALL SELECT 'repo', repo_name, created_at_ts FROM warehouse_events),
known AS (
    SELECT 'actor' AS dimension, actor_login AS key_value, true AS is_stored FROM stored_actors
    UNION SELECT 'repo', repo_name, true FROM stored_repos)
SELECT dimension, key_value, count(is_stored) = 0 AS is_new,
    min(created_at_ts) AS first_seen, max(created_at_ts) AS last_seen
FROM seen FULL JOIN known USING (dimension, key_value) WHERE key_value IS NOT NULL GROUP BY ALL"""

HOURLY_EVENTS = f"""
WITH {STAGED_SOURCE}
SELECT event_hour, event_type, count(DISTINCT event_id) AS events FROM staged
WHERE event_id IS NOT NULL AND event_type IS NOT NULL AND event_hour IS NOT NULL GROUP BY ALL"""

REPO_SURGES = """
SELECT repo_name, window_start, count(DISTINCT actor_login) AS actors
FROM (SELECT *, time_bucket(INTERVAL 15 MINUTE, created_at_ts)
        - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM warehouse_events WHERE repo_name IS NOT NULL AND created_at_ts IS NOT NULL)
GROUP BY ALL HAVING actors >= 3"""

LOAD_COUNTERS = f"""
SELECT load_hour, count(*) AS loaded_rows,
    count(*) FILTER (id IS NULL OR type IS NULL OR actor_login IS NULL OR repo_name IS NULL
        OR created_at_ts IS NULL) AS incomplete_rows,
    count(*) FILTER (type NOT IN {WAREHOUSE_TYPES}) AS unaccepted_rows,
    count(*) FILTER (created_at_ts < load_hour - INTERVAL 1 HOUR) AS late_rows,
    count(*) FILTER (created_at_ts > loaded_at) AS future_rows,
    max(created_at_ts) AS newest_event
FROM (SELECT *, date_trunc('hour', loaded_at) AS load_hour FROM warehouse_events)
GROUP BY load_hour"""
