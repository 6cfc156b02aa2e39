"""Every query with an exact result, compared with the SQL that states that result."""

import pytest

from feedhouse.audits import expected_sql as audits_sql
from feedhouse.audits import queries as audits
from feedhouse.marts import expected_sql as marts_sql
from feedhouse.marts import queries as marts
from feedhouse.network import expected_sql as network_sql
from feedhouse.network import queries as network
from feedhouse.plans import expected_sql as plans_sql
from feedhouse.plans import queries as plans
from feedhouse.session import run_concurrently
from feedhouse.streaming import expected_sql as streaming_sql
from feedhouse.streaming import queries as streaming
from tests.comparison import assert_matches_sql

EXPECTED_SQL = {
    plans.land_archives: plans_sql.LANDED_LINES,
    plans.contract_report: plans_sql.FETCH_VERDICTS,
    plans.contract_quarantine: plans_sql.QUARANTINED_LINES,
    plans.bronze_scan: plans_sql.VALID_RECORDS,
    plans.bronze_partition_scan: plans_sql.RECORDS_OF_DAYS,
    plans.bronze_gate_report: plans_sql.BRONZE_GATE_OUTCOMES,
    plans.silver_gate_report: plans_sql.SILVER_GATE_OUTCOMES,
    plans.flatten_events: plans_sql.FLAT_RECORDS,
    plans.drop_incomplete: plans_sql.COMPLETE_RECORDS,
    plans.allowed_event_types: plans_sql.ALLOWED_RECORDS,
    plans.normalize_names: plans_sql.RESPELLED_RECORDS,
    plans.dedup_events: plans_sql.SILVER_EVENTS,
    plans.silver_refresh: plans_sql.SILVER_EVENTS,
    plans.silver_rejects: plans_sql.REJECTED_RECORDS,
    plans.silver_incremental_merge: plans_sql.SILVER_CHANGES,
    plans.warehouse_copy: plans_sql.LOADED_SOURCE,
    plans.table_overwrite_roundtrip: plans_sql.WHOLE_SOURCE,
    plans.staging_build: plans_sql.FULL_STAGING,
    plans.staging_upsert: plans_sql.MERGED_STAGING,
    plans.staging_load_merge: plans_sql.STAGING_WITH_LAST_LOADS,
    plans.dim_actors_build: plans_sql.FULL_ACTORS,
    plans.dim_actors_upsert: plans_sql.MERGED_ACTORS,
    plans.dim_repos_build: plans_sql.FULL_REPOS,
    plans.dim_repos_upsert: plans_sql.MERGED_REPOS,
    plans.dim_event_types_rebuild: plans_sql.EVENT_TYPES,
    plans.fact_upsert: plans_sql.FACTS_WITH_LAGGING_DIMENSIONS,
    plans.gold_full_build: plans_sql.FULL_FACTS,
    plans.gold_incremental_run: plans_sql.FACTS_AFTER_HOURLY_RUN,
    plans.hourly_runs_catch_up: plans_sql.CAUGHT_UP_STAGING,
    plans.fact_day_backfill: plans_sql.BACKFILLED_FACTS,
    plans.fact_repair: plans_sql.REPAIRED_FACTS,
    plans.hourly_rollup_refresh: plans_sql.CHANGED_HOURLY_COUNTS,
    plans.declared_tests_report: plans_sql.DATA_TEST_OUTCOMES,
    plans.unique_violations: plans_sql.REPEATED_KEYS,
    plans.unaccepted_values: plans_sql.UNACCEPTED_TYPES,
    plans.not_null_failures: plans_sql.ROWS_WITH_NULLS,
    plans.archive_to_gold: plans_sql.FACTS_OF_ARCHIVES,
    plans.archive_to_gold_next_hour: plans_sql.FACTS_OF_TWO_RUNS,
    plans.archive_to_gold_restart: plans_sql.LAYER_SIZES,
    plans.scheduled_warehouse_run: plans_sql.FACTS_AFTER_COPY_AND_RUN,
    plans.replaced_hours_reload: plans_sql.FACTS_CHANGED_BY_LATER_FILES,
    audits.archive_gaps: audits_sql.COVERAGE_GAPS,
    audits.archive_replacement_changes: audits_sql.REPLACED_FILE_DIFFS,
    audits.feed_schema_drift: audits_sql.KEY_INVENTORY,
    audits.silver_funnel: audits_sql.CLEANING_FUNNEL,
    audits.duplicate_id_conflicts: audits_sql.DUPLICATE_IDS,
    audits.name_collisions: audits_sql.NAME_COLLISIONS,
    audits.hourly_volume_anomalies: audits_sql.VOLUME_ANOMALIES,
    audits.late_events_lost: audits_sql.MISSED_EVENTS,
    audits.lookback_coverage: audits_sql.LOOKBACK_MISS_RATES,
    audits.quality_profile: audits_sql.COLUMN_PROFILE,
    audits.source_staging_reconciliation: audits_sql.RECONCILIATION,
    audits.fact_integrity_audit: audits_sql.FACT_INTEGRITY,
    marts.push_commits: marts_sql.COMMITS,
    marts.issue_response_times: marts_sql.ISSUE_RESPONSES,
    marts.pull_request_cycle_times: marts_sql.PULL_REQUEST_CYCLES,
    marts.repo_name_history: marts_sql.NAME_HISTORY,
    marts.hourly_category_activity: marts_sql.HOURLY_BY_CATEGORY,
    marts.daily_repo_activity: marts_sql.DAILY_ACTIVITY,
    marts.top_repos_daily: marts_sql.BUSIEST_REPOS,
    marts.owner_rollup: marts_sql.ACTIVITY_BY_OWNER,
    marts.trending_repos: marts_sql.TRENDING_REPOS,
    marts.contributor_concentration: marts_sql.CONCENTRATION,
    marts.release_cadence: marts_sql.RELEASES,
    marts.actor_profiles: marts_sql.PROFILES,
    marts.active_actors_rolling: marts_sql.ROLLING_ACTIVE,
    marts.actor_retention: marts_sql.WEEKLY_RETENTION,
    marts.actor_sessions: marts_sql.SESSIONS,
    marts.actor_bursts: marts_sql.BURSTS,
    streaming.stream_bronze_to_silver: streaming_sql.STREAMED_SILVER,
    streaming.stream_contract_split: streaming_sql.LINES_BY_OUTCOME,
    streaming.stream_fact_upsert: streaming_sql.LATEST_FACTS,
    streaming.stream_dimension_keys: streaming_sql.DIMENSION_KEYS,
    streaming.stream_hourly_counts: streaming_sql.HOURLY_EVENTS,
    streaming.stream_repo_surges: streaming_sql.REPO_SURGES,
    streaming.stream_load_monitor: streaming_sql.LOAD_COUNTERS,
    network.related_repos: network_sql.RELATED_REPOS,
    network.approx_similar_repos: network_sql.SIMILAR_REPOS,
    network.repo_influence_rank: network_sql.INFLUENCE,
    network.repo_communities: network_sql.COMMUNITIES,
}


@pytest.mark.parametrize("query", EXPECTED_SQL, ids=lambda query: query.__name__)
def test_query_returns_what_its_sql_states(
    spark, data_dir, odd_data_dir, empty_data_dir, query
):
    def compare_on(folder):
        return lambda: assert_matches_sql(
            query(spark, folder), EXPECTED_SQL[query], folder
        )

    run_concurrently(spark, *map(compare_on, (data_dir, odd_data_dir, empty_data_dir)))
