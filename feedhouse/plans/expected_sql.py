"""Independent DuckDB reference queries that define the expected results for batch job tests."""

SILVER_TYPES = """('PushEvent', 'CreateEvent', 'ReleaseEvent', 'IssuesEvent', 'IssueCommentEvent',
    'PullRequestReviewEvent', 'PullRequestReviewCommentEvent')"""
WAREHOUSE_TYPES = """('PushEvent', 'CreateEvent', 'ReleaseEvent', 'IssuesEvent',
    'IssueCommentEvent', 'PullRequestEvent', 'PullRequestReviewCommentEvent')"""

CATEGORY = """CASE
    WHEN event_type IN ('PushEvent', 'CreateEvent', 'ReleaseEvent') THEN 'Code'
    WHEN event_type IN ('PullRequestEvent', 'PullRequestReviewCommentEvent') THEN 'PR'
    WHEN event_type IN ('IssuesEvent', 'IssueCommentEvent') THEN 'Issue'
    WHEN event_type IS NOT NULL THEN 'Other' END"""

PARSED_TIME = r"""CASE WHEN regexp_full_match(created_at,
        '\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?')
    THEN timezone('UTC', TRY_CAST(
        created_at || if(regexp_matches(created_at, '(Z|[+-]\d\d:\d\d)$'), '', 'Z') AS TIMESTAMPTZ))
    END"""

# Non-blank raw lines with their required keys. Duplicate JSON keys resolve to the last value.
CHECKED_LINES = r"""
documents AS (
    SELECT *, CASE WHEN json_valid(raw_line) THEN raw_line::JSON END AS doc
    FROM archive_lines WHERE NOT regexp_full_match(raw_line, '[ \t\n\r\f\v]*')),
members AS (
    SELECT *, list_reverse(json_keys(doc)) AS names, list_reverse(json_extract(doc, '$.*')) AS vals
    FROM documents),
keyed AS (
    SELECT fetch_id, line_no, raw_line, doc,
        vals[list_position(names, 'id')] AS id,
        vals[list_position(names, 'type')] AS type,
        vals[list_position(names, 'actor')] AS actor,
        vals[list_position(names, 'repo')] AS repo,
        vals[list_position(names, 'created_at')] AS created_at
    FROM members),
checked AS (
    SELECT *, CASE
        WHEN json_type(id) IS DISTINCT FROM 'VARCHAR' THEN 'id'
        WHEN json_type(type) IS DISTINCT FROM 'VARCHAR' THEN 'type'
        WHEN json_type(actor) IS DISTINCT FROM 'OBJECT' THEN 'actor'
        WHEN json_type(repo) IS DISTINCT FROM 'OBJECT' THEN 'repo'
        WHEN json_type(created_at) IS DISTINCT FROM 'VARCHAR' THEN 'created_at' END AS bad_key
    FROM keyed)"""

VERDICTS = f"""{CHECKED_LINES},
verdicts AS (
    SELECT fetch_id, archive_hour, fetched_at,
        count(line_no) - count(bad_key) AS valid_lines,
        count(bad_key) AS invalid_lines,
        min(line_no) FILTER (bad_key IS NOT NULL) AS first_invalid_line_no,
        CASE WHEN http_status = 404 THEN 'not_available'
            WHEN http_status IS DISTINCT FROM 200 THEN 'failed'
            WHEN count(bad_key) > 0 THEN 'rejected' ELSE 'accepted' END AS verdict
    FROM archive_fetches LEFT JOIN checked USING (fetch_id)
    GROUP BY fetch_id, archive_hour, fetched_at, http_status)"""

BRONZE_RECORDS = f"""
records AS (
    SELECT id, type, lower(trim(actor.login, ' ')) AS actor_login,
        lower(trim(repo.name, ' ')) AS repo_name, {PARSED_TIME} AS created_at_ts,
        repo.id AS repo_id, payload, archive_hour
    FROM bronze_events)"""

STAGED_SOURCE = """
staged AS (
    SELECT id AS event_id, type AS event_type, actor_login, repo_name, created_at_ts,
        created_at_ts::DATE AS event_day, date_trunc('hour', created_at_ts) AS event_hour, loaded_at
    FROM warehouse_events)"""

FACT_COLUMNS = f"""event_id, actor_login, event_type, {CATEGORY} AS event_category, repo_name,
    created_at_ts, event_day, event_hour"""

_LOOKBACK_FILTER = "created_at_ts >= TIMESTAMP '2024-06-22 12:00:00'"


def _deduplicate_sql(records: str) -> str:
    return f"""
    SELECT id, type, actor_login, repo_name, created_at_ts, created_at_ts::DATE AS event_date
    FROM {records}
    WHERE actor_login IS NOT NULL AND repo_name IS NOT NULL AND created_at_ts IS NOT NULL
        AND type IN {SILVER_TYPES}
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY created_at_ts, type, actor_login, repo_name) = 1"""


def _landed_lines_sql(run_time: str = "infinity", order: str = "DESC") -> str:
    return f"""
    SELECT * FROM checked JOIN (
        SELECT fetch_id, archive_hour FROM verdicts
        WHERE verdict = 'accepted' AND fetched_at <= TIMESTAMP '{run_time}'
        QUALIFY row_number() OVER (
            PARTITION BY archive_hour ORDER BY fetched_at {order}, fetch_id {order}) = 1
    ) USING (fetch_id)"""


def _archive_facts_sql(run_time: str = "infinity", order: str = "DESC") -> str:
    records = f"""(
        SELECT *, {PARSED_TIME} AS created_at_ts FROM (
            SELECT id ->> '$' AS id, type ->> '$' AS type, created_at ->> '$' AS created_at,
                lower(trim(actor ->> 'login', ' ')) AS actor_login,
                lower(trim(repo ->> 'name', ' ')) AS repo_name
            FROM ({_landed_lines_sql(run_time, order)})))"""
    return f"""
    SELECT {FACT_COLUMNS} FROM (
        SELECT *, id AS event_id, type AS event_type, event_date AS event_day,
            date_trunc('hour', created_at_ts) AS event_hour
        FROM ({_deduplicate_sql(records)}))"""


def _merge_sql(target: str, batch: str, key: str) -> str:
    return f"""
    SELECT * FROM {target} ANTI JOIN {batch} USING ({key}) UNION ALL SELECT * FROM {batch}"""


def _merge_names_sql(target: str, staging: str, name_col: str) -> str:
    batch = f"""(SELECT DISTINCT {name_col} FROM {staging}
        WHERE {name_col} IS NOT NULL AND event_day >= DATE '2024-06-21')"""
    return _merge_sql(target, batch, name_col)


def _merge_facts_sql(staging: str, actors: str, repos: str) -> str:
    batch = f"""(
        SELECT event_id, a.actor_login, event_type, {CATEGORY} AS event_category, r.repo_name,
            created_at_ts, event_day, event_hour
        FROM {staging} s
        LEFT JOIN {actors} a ON s.actor_login = a.actor_login
        LEFT JOIN {repos} r ON s.repo_name = r.repo_name
        WHERE {_LOOKBACK_FILTER})"""
    return _merge_sql("stored_facts", batch, "event_id")


_MERGED_STAGING_CTES = f"""{STAGED_SOURCE},
batch AS (SELECT * EXCLUDE (loaded_at) FROM staged WHERE {_LOOKBACK_FILTER}),
merged AS ({_merge_sql("stored_staging", "batch", "event_id")})"""

LANDED_LINES = f"""
WITH {VERDICTS}
SELECT year(archive_hour)::INT AS year, month(archive_hour)::INT AS month,
    day(archive_hour)::INT AS day, strftime(archive_hour, '%Y-%m-%d-%H') AS hour_key, raw_line
FROM ({_landed_lines_sql()})"""

FETCH_VERDICTS = f"WITH {VERDICTS} SELECT * EXCLUDE (fetched_at) FROM verdicts"

QUARANTINED_LINES = f"""
WITH {CHECKED_LINES}
SELECT fetch_id, line_no,
    CASE WHEN doc IS NULL THEN 'invalid_json'
        WHEN json_type(doc) <> 'OBJECT' THEN 'not_object'
        WHEN list_contains(json_keys(doc), bad_key) THEN 'wrong_type'
        ELSE 'missing_key' END AS violation,
    CASE WHEN json_type(doc) = 'OBJECT' THEN bad_key END AS field, raw_line
FROM checked WHERE bad_key IS NOT NULL"""

VALID_RECORDS = f"""
WITH {CHECKED_LINES}
SELECT *, {PARSED_TIME} AS created_at_ts FROM (
    SELECT id ->> '$' AS id, type ->> '$' AS type,
        TRY_CAST(actor ->> 'id' AS BIGINT) AS actor_id, actor ->> 'login' AS actor_login,
        TRY_CAST(repo ->> 'id' AS BIGINT) AS repo_id, repo ->> 'name' AS repo_name,
        created_at ->> '$' AS created_at
    FROM checked WHERE bad_key IS NULL)"""

RECORDS_OF_DAYS = """
SELECT year(archive_hour)::INT AS year, month(archive_hour)::INT AS month,
    day(archive_hour)::INT AS day, id, type, actor.login AS actor_login, repo.name AS repo_name,
    created_at
FROM bronze_events WHERE archive_hour::DATE BETWEEN DATE '2024-05-30' AND DATE '2024-06-12'"""

BRONZE_GATE_OUTCOMES = f"WITH {CHECKED_LINES}" + " UNION ALL ".join(f"""
    SELECT '{key}' AS column_name, count(*) AS record_count,
        count(*) FILTER (coalesce(json_type({key}), 'NULL') = 'NULL') AS null_count,
        null_count = 0 AS passed
    FROM checked""" for key in ("id", "type", "actor", "repo", "created_at"))

SILVER_GATE_OUTCOMES = " UNION ALL ".join(
    f"""
    SELECT '{check}' AS check_name, '{column}' AS column_name, count(*) AS row_count,
        {failure_count_sql} AS failures, failures = 0 AS passed
    FROM (SELECT *, created_at_ts::DATE AS event_date FROM warehouse_events)"""
    for check, column, failure_count_sql in (
        *(
            ("not_null", column, f"count(*) - count({column})")
            for column in (
                "id",
                "type",
                "actor_login",
                "repo_name",
                "created_at_ts",
                "event_date",
            )
        ),
        ("allowed_values", "type", f"count(*) FILTER (type NOT IN {SILVER_TYPES})"),
        ("unique", "id", "count(*) - count(DISTINCT [id])"),
    )
)

FLAT_RECORDS = f"""
SELECT id, type, actor.login AS actor_login, repo.name AS repo_name,
    {PARSED_TIME} AS created_at_ts, created_at_ts::DATE AS event_date
FROM bronze_events"""

COMPLETE_RECORDS = f"FROM ({FLAT_RECORDS}) WHERE COLUMNS(*) IS NOT NULL"

ALLOWED_RECORDS = f"FROM ({FLAT_RECORDS}) WHERE type IN {SILVER_TYPES}"

RESPELLED_RECORDS = f"""
SELECT * REPLACE (
    lower(trim(actor_login, ' ')) AS actor_login, lower(trim(repo_name, ' ')) AS repo_name)
FROM ({FLAT_RECORDS})"""

SILVER_EVENTS = f"WITH {BRONZE_RECORDS} {_deduplicate_sql('records')}"

REJECTED_RECORDS = f"""
WITH {BRONZE_RECORDS},
judged AS (
    SELECT *, CASE WHEN actor_login IS NULL THEN 'null_actor'
        WHEN repo_name IS NULL THEN 'null_repo'
        WHEN created_at_ts IS NULL THEN 'bad_time'
        WHEN type NOT IN {SILVER_TYPES} THEN 'disallowed_type' ELSE 'duplicate' END AS reason
    FROM records)
SELECT id, type, actor_login, repo_name, created_at_ts, reason FROM judged
QUALIFY reason <> 'duplicate' OR row_number() OVER (
    PARTITION BY id, reason ORDER BY created_at_ts, type, actor_login, repo_name) > 1"""

SILVER_CHANGES = f"""
WITH {BRONZE_RECORDS},
earlier AS (SELECT * FROM records WHERE archive_hour < TIMESTAMP '2024-06-22 00:00:00'),
first_silver AS ({_deduplicate_sql("earlier")}),
changed AS (({_deduplicate_sql("records")}) EXCEPT SELECT * FROM first_silver)
SELECT changed.*, if(f.id IS NULL, 'inserted', 'replaced') AS change_kind,
    f.event_date AS previous_event_date
FROM changed LEFT JOIN first_silver f ON f.id = changed.id"""

LOADED_SOURCE = f"""
WITH {BRONZE_RECORDS},
batch AS (
    SELECT * EXCLUDE (event_date), TIMESTAMP '2024-06-22 13:10:00' AS loaded_at
    FROM ({_deduplicate_sql("records")})
    ANTI JOIN (FROM warehouse_events QUALIFY count(*) OVER (PARTITION BY id) = 1)
        USING (id, type, actor_login, repo_name, created_at_ts))
{_merge_sql("warehouse_events", "batch", "id")}"""

WHOLE_SOURCE = "SELECT * FROM warehouse_events"

FULL_STAGING = f"WITH {STAGED_SOURCE} SELECT * EXCLUDE (loaded_at) FROM staged"
MERGED_STAGING = f"WITH {_MERGED_STAGING_CTES} SELECT * FROM merged"

STAGING_WITH_LAST_LOADS = f"""
WITH {STAGED_SOURCE},
batch AS (
    SELECT * EXCLUDE (loaded_at) FROM staged
    WHERE loaded_at > TIMESTAMP '2024-06-22 12:10:00'
        AND loaded_at <= TIMESTAMP '2024-06-22 13:10:00'
    QUALIFY event_id IS NULL OR loaded_at = max(loaded_at) OVER (PARTITION BY event_id))
{_merge_sql("stored_staging", "batch", "event_id")}"""

FULL_ACTORS = (
    "SELECT DISTINCT actor_login FROM stored_staging WHERE actor_login IS NOT NULL"
)
MERGED_ACTORS = _merge_names_sql("stored_actors", "stored_staging", "actor_login")

FULL_REPOS = "SELECT DISTINCT repo_name FROM stored_staging WHERE repo_name IS NOT NULL"
MERGED_REPOS = _merge_names_sql("stored_repos", "stored_staging", "repo_name")

EVENT_TYPES = f"""
SELECT DISTINCT event_type, coalesce({CATEGORY}, 'Other') AS event_category FROM stored_staging"""

FACTS_WITH_LAGGING_DIMENSIONS = _merge_facts_sql(
    "stored_staging", "stored_actors", "stored_repos"
)

FULL_FACTS = f"WITH {STAGED_SOURCE} SELECT {FACT_COLUMNS} FROM staged"

FACTS_AFTER_HOURLY_RUN = f"""
WITH {_MERGED_STAGING_CTES},
actors AS ({_merge_names_sql("stored_actors", "merged", "actor_login")}),
repos AS ({_merge_names_sql("stored_repos", "merged", "repo_name")})
{_merge_facts_sql("merged", "actors", "repos")}"""

# A row is kept unless a later run's batch contains the same id.
CAUGHT_UP_STAGING = f"""
WITH {STAGED_SOURCE},
runs AS (
    SELECT unnest(generate_series(TIMESTAMP '2024-06-22 07:10:00', TIMESTAMP '2024-06-22 13:10:00',
        INTERVAL 1 HOUR)) AS inserted_at)
SELECT * EXCLUDE (loaded_at) FROM staged JOIN runs ON loaded_at <= inserted_at
WHERE inserted_at = TIMESTAMP '2024-06-22 07:10:00'
    OR created_at_ts >= date_trunc('hour', inserted_at) - INTERVAL 1 HOUR
QUALIFY event_id IS NULL OR inserted_at = max(inserted_at) OVER (PARTITION BY event_id)"""

BACKFILLED_FACTS = f"""
WITH {STAGED_SOURCE},
batch AS (
    SELECT {FACT_COLUMNS} FROM staged
    WHERE event_day BETWEEN DATE '2024-06-10' AND DATE '2024-06-22'),
other_days AS (
    SELECT * FROM stored_facts
    WHERE event_day IS NULL OR event_day NOT BETWEEN DATE '2024-06-10' AND DATE '2024-06-22')
{_merge_sql("other_days", "batch", "event_id")}"""

REPAIRED_FACTS = f"""
WITH names AS (
    SELECT event_id,
        if(count(DISTINCT actor_login) = 1, min(actor_login), NULL) AS staged_actor,
        if(count(DISTINCT repo_name) = 1, min(repo_name), NULL) AS staged_repo
    FROM stored_staging GROUP BY event_id)
SELECT event_id, coalesce(actor_login, staged_actor) AS actor_login, event_type,
    {CATEGORY} AS event_category, coalesce(repo_name, staged_repo) AS repo_name, created_at_ts,
    created_at_ts::DATE AS event_day, date_trunc('hour', created_at_ts) AS event_hour
FROM stored_facts LEFT JOIN names USING (event_id)"""

CHANGED_HOURLY_COUNTS = f"""
WITH {_MERGED_STAGING_CTES}
SELECT event_hour, event_type,
    count(*) FILTER (NOT is_new) AS old_events, count(*) FILTER (is_new) AS new_events
FROM (SELECT *, false AS is_new FROM stored_staging UNION ALL SELECT *, true FROM merged)
WHERE event_hour IS NOT NULL AND event_type IS NOT NULL
GROUP BY ALL HAVING old_events <> new_events"""

# Maps each relation to (table, unique key, other non-nullable columns).
_TESTED_RELATIONS = {
    "source": ("warehouse_events", "id", "type actor_login repo_name created_at_ts"),
    "staging": (
        "stored_staging",
        "event_id",
        "event_type actor_login repo_name created_at_ts event_day",
    ),
    "dim_actors": ("stored_actors", "actor_login", ""),
    "dim_repos": ("stored_repos", "repo_name", ""),
    "dim_event_types": (
        "(SELECT DISTINCT event_type FROM stored_staging)",
        "event_type",
        "",
    ),
    "fact": ("stored_facts", "event_id", ""),
}

REPEATED_KEYS = " UNION ALL ".join(
    f"""
    SELECT '{relation}' AS relation, {key} AS key_value, count(*) AS occurrences
    FROM {table} WHERE {key} IS NOT NULL GROUP BY {key} HAVING count(*) > 1"""
    for relation, (table, key, _) in _TESTED_RELATIONS.items()
)

UNACCEPTED_TYPES = f"""
SELECT relation, event_type, count(*) AS row_count
FROM (SELECT 'source' AS relation, type AS event_type FROM warehouse_events
    UNION ALL SELECT 'staging', event_type FROM stored_staging)
WHERE event_type NOT IN {WAREHOUSE_TYPES} GROUP BY ALL"""

ROWS_WITH_NULLS = " UNION ALL ".join(
    f"""
    SELECT '{relation}' AS relation, '{column}' AS column_name, {key} AS event_id,
        {required_cols.split()[0]} AS event_type, actor_login, repo_name, created_at_ts
    FROM {table} WHERE {column} IS NULL"""
    for relation, (table, key, required_cols) in _TESTED_RELATIONS.items()
    if required_cols
    for column in (key, *required_cols.split())
)

_TEST_FAILURES = [
    *(
        f"SELECT '{relation}', '{column}', 'not_null', count(*) - count({column}) FROM {table}"
        for relation, (table, key, required_cols) in _TESTED_RELATIONS.items()
        for column in (key, *required_cols.split())
    ),
    *(
        f"SELECT '{relation}', '{key}', 'unique', count(*) FROM repeated "
        f"WHERE relation = '{relation}'"
        for relation, (_, key, _) in _TESTED_RELATIONS.items()
    ),
    *(
        f"SELECT '{relation}', '{column}', 'accepted_values', count(*) FROM unaccepted "
        f"WHERE relation = '{relation}'"
        for relation, column in (("source", "type"), ("staging", "event_type"))
    ),
]

DATA_TEST_OUTCOMES = f"""
WITH repeated AS ({REPEATED_KEYS}), unaccepted AS ({UNACCEPTED_TYPES}),
outcomes (relation, column_name, test_name, failures) AS ({" UNION ALL ".join(_TEST_FAILURES)})
SELECT *, failures = 0 AS passed FROM outcomes"""

FACTS_OF_ARCHIVES = f"WITH {VERDICTS} {_archive_facts_sql()}"

FACTS_OF_TWO_RUNS = f"""
WITH {VERDICTS},
first_run AS ({_archive_facts_sql("2024-06-22 12:10:00")}),
batch AS (SELECT * FROM ({_archive_facts_sql("2024-06-22 13:10:00")}) WHERE {_LOOKBACK_FILTER})
{_merge_sql("first_run", "batch", "event_id")}"""

FACTS_AFTER_COPY_AND_RUN = f"""
WITH {VERDICTS}, {STAGED_SOURCE},
copied AS (SELECT * EXCLUDE (event_category) FROM ({_archive_facts_sql("2024-06-22 13:10:00")})),
source AS (
    SELECT * EXCLUDE (loaded_at) FROM staged ANTI JOIN copied USING (event_id)
    UNION ALL BY NAME FROM copied),
batch AS (FROM source WHERE {_LOOKBACK_FILTER}),
merged AS ({_merge_sql("stored_staging", "batch", "event_id")}),
actors AS ({_merge_names_sql("stored_actors", "merged", "actor_login")}),
repos AS ({_merge_names_sql("stored_repos", "merged", "repo_name")})
{_merge_facts_sql("merged", "actors", "repos")}"""

FACTS_CHANGED_BY_LATER_FILES = f"""
WITH {VERDICTS}, old AS ({_archive_facts_sql(order="ASC")}), new AS ({_archive_facts_sql()})
SELECT event_id, if(old.event_day IS NULL, 'inserted', 'replaced') AS change_kind, c.event_type,
    c.actor_login, c.repo_name, c.created_at_ts, old.event_day AS previous_event_day
FROM (FROM new EXCEPT FROM old) c LEFT JOIN old USING (event_id)
UNION ALL
SELECT event_id, 'deleted', event_type, actor_login, repo_name, created_at_ts, event_day
FROM old ANTI JOIN new USING (event_id)"""

LAYER_SIZES = f"""
WITH {VERDICTS}, facts AS ({_archive_facts_sql()})
SELECT 'bronze' AS layer, count(*) AS row_count FROM ({_landed_lines_sql()})
UNION ALL SELECT 'silver', count(*) FROM facts
UNION ALL SELECT 'staging', count(*) FROM facts
UNION ALL SELECT 'dim_actors', count(DISTINCT actor_login) FROM facts
UNION ALL SELECT 'dim_repos', count(DISTINCT repo_name) FROM facts
UNION ALL SELECT 'dim_event_types', count(DISTINCT event_type) FROM facts
UNION ALL SELECT 'fact', count(*) FROM facts"""
