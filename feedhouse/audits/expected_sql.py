"""Independent DuckDB SQL reference queries that give the expected audit results for tests."""

from feedhouse.plans.expected_sql import (
    BRONZE_RECORDS,
    CATEGORY,
    CHECKED_LINES,
    SILVER_TYPES,
    VERDICTS,
)

COVERAGE_GAPS = f"""
WITH {VERDICTS},
every_hour AS (
    SELECT unnest(generate_series(min(archive_hour), max(archive_hour), INTERVAL 1 HOUR))
        AS archive_hour
    FROM archive_fetches),
uncovered AS (
    SELECT archive_hour, count(fetch_id) AS attempts,
        count(*) FILTER (verdict = 'rejected') AS rejected_files,
        archive_hour - to_hours(row_number() OVER (ORDER BY archive_hour)) AS stretch
    FROM every_hour LEFT JOIN verdicts USING (archive_hour)
    GROUP BY archive_hour HAVING count(*) FILTER (verdict = 'accepted') = 0)
SELECT min(archive_hour) AS first_hour, max(archive_hour) AS last_hour, count(*) AS hours,
    sum(attempts)::BIGINT AS attempts, sum(rejected_files)::BIGINT AS rejected_files
FROM uncovered GROUP BY stretch"""

REPLACED_FILE_DIFFS = f"""
WITH {VERDICTS},
files AS (
    SELECT archive_hour, fetched_at, fetch_id, list_distinct(list(id ->> '$')) AS ids
    FROM verdicts LEFT JOIN checked USING (fetch_id) WHERE verdict = 'accepted' GROUP BY ALL),
pairs AS (
    SELECT archive_hour, lag(fetch_id) OVER w AS old_fetch_id, fetch_id AS new_fetch_id,
        lag(ids) OVER w AS old_ids, ids AS new_ids
    FROM files WINDOW w AS (PARTITION BY archive_hour ORDER BY fetched_at, fetch_id))
SELECT archive_hour, old_fetch_id, new_fetch_id, len(list_intersect(old_ids, new_ids)) AS kept_ids,
    len(new_ids) - kept_ids AS added_ids, len(old_ids) - kept_ids AS dropped_ids
FROM pairs WHERE old_fetch_id IS NOT NULL"""

KEY_INVENTORY = f"""
WITH {CHECKED_LINES},
top_level AS (
    SELECT fetch_id, line_no, path, vals[list_position(names, path)] AS val
    FROM (SELECT *, unnest(list_distinct(names)) AS path FROM members)),
paths AS (
    SELECT fetch_id, line_no, path, json_type(val) AS kind FROM top_level
    UNION
    SELECT fetch_id, line_no, path || '.' || unnest(json_keys(val)), unnest(json_type(val, '$.*'))
    FROM top_level WHERE json_type(val) = 'OBJECT')
SELECT path,
    CASE WHEN kind = 'VARCHAR' THEN 'string'
        WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(kind) END AS json_type,
    count(*) AS line_count, min(archive_hour) AS first_hour, max(archive_hour) AS last_hour
FROM paths JOIN archive_fetches USING (fetch_id) GROUP BY ALL"""

CLEANING_FUNNEL = f"""
WITH {BRONZE_RECORDS},
judged AS (
    SELECT *, CASE
        WHEN actor_login IS NULL OR repo_name IS NULL OR created_at_ts IS NULL THEN 'incomplete'
        WHEN type NOT IN {SILVER_TYPES} THEN 'disallowed' ELSE 'passing' END AS fate
    FROM records),
dated AS (SELECT *, min(archive_hour) OVER (PARTITION BY id, fate) AS first_hour FROM judged)
SELECT archive_hour, count(*) AS records,
    count(*) FILTER (fate = 'incomplete') AS incomplete,
    count(*) FILTER (fate = 'disallowed') AS disallowed,
    count(*) FILTER (fate = 'passing') AS "passing",
    count(DISTINCT id) FILTER (fate = 'passing') AS passing_ids,
    count(DISTINCT id) FILTER (fate = 'passing' AND first_hour = archive_hour) AS new_ids,
    count(*) FILTER (fate = 'passing' AND created_at_ts < archive_hour) AS late
FROM dated GROUP BY archive_hour"""

DUPLICATE_IDS = """
SELECT id, count(*) AS copies,
    count(DISTINCT [type, actor.login, repo.name, created_at]) AS versions,
    versions > 1 AS conflicting, count(DISTINCT archive_hour) AS files,
    min(archive_hour) AS first_hour, max(archive_hour) AS last_hour
FROM bronze_events GROUP BY id HAVING count(*) > 1"""

NAME_COLLISIONS = """
SELECT dimension, lower(trim(spelling, ' ')) AS clean_name, count(DISTINCT spelling) AS spellings,
    count(DISTINCT numeric_id) AS numeric_ids, count(*) AS records
FROM (
    SELECT 'actor' AS dimension, actor.login AS spelling, actor.id AS numeric_id FROM bronze_events
    UNION ALL SELECT 'repo', repo.name, repo.id FROM bronze_events)
WHERE spelling IS NOT NULL GROUP BY ALL HAVING spellings > 1 OR numeric_ids > 1"""

VOLUME_ANOMALIES = """
WITH every_hour AS (
    SELECT unnest(generate_series(min(archive_hour), max(archive_hour), INTERVAL 1 HOUR))
        AS archive_hour
    FROM bronze_events),
counts AS (
    SELECT archive_hour, count(id) AS records
    FROM every_hour LEFT JOIN bronze_events USING (archive_hour) GROUP BY archive_hour),
compared AS (
    SELECT *, (
        SELECT CASE WHEN count(*) = 7 THEN median(b.records)::BIGINT END FROM counts b
        WHERE hour(b.archive_hour) = hour(a.archive_hour)
            AND a.archive_hour::DATE - b.archive_hour::DATE BETWEEN 1 AND 7) AS baseline
    FROM counts a)
SELECT *, CASE WHEN coalesce(baseline, 0) = 0 THEN 'unknown' WHEN 3 * records < baseline THEN 'drop'
    WHEN records > 3 * baseline THEN 'spike' ELSE 'normal' END AS status
FROM compared"""

_LAG_HOURS = "date_diff('hour', date_trunc('hour', created_at_ts), date_trunc('hour', loaded_at))"

MISSED_EVENTS = f"""
SELECT id AS event_id, min({_LAG_HOURS}) AS hours_needed,
    min(created_at_ts) AS first_created_at, min(loaded_at) AS first_loaded_at
FROM warehouse_events WHERE id IS NOT NULL AND created_at_ts IS NOT NULL
GROUP BY id HAVING hours_needed > 1"""

LOOKBACK_MISS_RATES = f"""
SELECT loaded_at::DATE AS load_day, lookback_hours, count(*) AS loaded_rows,
    count(*) FILTER ({_LAG_HOURS} > lookback_hours) AS missed_rows,
    missed_rows / loaded_rows AS missed_share
FROM (SELECT *, unnest([1, 2, 3, 6, 12, 24, 48, 96]) AS lookback_hours FROM warehouse_events)
WHERE created_at_ts IS NOT NULL GROUP BY load_day, lookback_hours"""

COLUMN_PROFILE = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, count(*) AS row_count, count(*) - count({name}) AS null_rows,
        count(*) FILTER ({name}::VARCHAR = '') AS empty_rows,
        count(DISTINCT {name}) AS distinct_values, max(copies) AS top_value_rows
    FROM (SELECT {name}, count({name}) OVER (PARTITION BY {name}) AS copies FROM warehouse_events)
    HAVING row_count > 0"""
    for name in ("id", "type", "actor_login", "repo_name", "created_at_ts", "loaded_at")
)

RECONCILIATION = """
WITH source AS (SELECT id AS event_id, * EXCLUDE (id, loaded_at) FROM warehouse_events),
staging AS (SELECT * EXCLUDE (event_day, event_hour) FROM stored_staging),
differing AS (
    SELECT event_id FROM (FROM source EXCEPT FROM staging)
    UNION SELECT event_id FROM (FROM staging EXCEPT FROM source)),
counted AS (
    SELECT event_id,
        (SELECT count(*) FROM source s WHERE s.event_id = d.event_id) AS source_rows,
        (SELECT count(*) FROM staging s WHERE s.event_id = d.event_id) AS staging_rows
    FROM differing d WHERE event_id IS NOT NULL)
SELECT event_id,
    CASE WHEN staging_rows = 0 THEN 'missing_in_staging'
        WHEN source_rows = 0 THEN 'missing_in_source' ELSE 'different' END AS status,
    source_rows, staging_rows
FROM counted"""

FACT_INTEGRITY = f"""
WITH looked_up AS (
    SELECT *,
        EXISTS (FROM stored_actors a WHERE a.actor_login = f.actor_login) AS has_actor,
        EXISTS (FROM stored_repos r WHERE r.repo_name = f.repo_name) AS has_repo,
        EXISTS (FROM stored_staging s WHERE s.event_id = f.event_id) AS is_staged
    FROM stored_facts f)
SELECT event_day, count(*) AS fact_rows,
    count(*) FILTER (actor_login IS NULL OR repo_name IS NULL) AS null_names,
    count(actor_login) FILTER (NOT has_actor) AS orphan_actors,
    count(repo_name) FILTER (NOT has_repo) AS orphan_repos,
    count(event_id) FILTER (NOT is_staged) AS not_staged,
    count(*) FILTER (event_category IS DISTINCT FROM {CATEGORY}) AS wrong_categories,
    count(*) FILTER (event_day IS DISTINCT FROM created_at_ts::DATE
        OR event_hour IS DISTINCT FROM date_trunc('hour', created_at_ts)) AS wrong_times
FROM looked_up GROUP BY event_day"""
