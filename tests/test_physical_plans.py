"""Test physical plans for scan pruning, minimal shuffles, and no broadcasts of large tables."""

import re

import pytest
from pyspark.sql.functions import col, lit, when

from feedhouse.functions.evaluation import repartition_if_small
from feedhouse.marts.queries import actor_sessions
from feedhouse.network.graph import open_network
from feedhouse.operators import cleaning, contract, star
from feedhouse.operators.joins import fits_broadcast
from feedhouse.operators.key_ranges import filter_by_key_ranges
from feedhouse.plans.checks import BRONZE_GATE
from feedhouse.plans.gold import Lookback
from feedhouse.plans.lakehouse import silver_table
from feedhouse.plans.queries import declared_tests_report
from feedhouse.session import setting
from feedhouse.sources.inputs import load, load_all
from feedhouse.sources.workspace import materialize
from tests.samples import at, make_dataframe, make_bronze_record, records


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df):
        with setting(spark, "spark.sql.maxMetadataStringLength", "2000"):
            df.explain()
        return capsys.readouterr().out

    return explain


def count_shuffles(plan):
    return len(re.findall(r"\bExchange\b", plan))


def test_cleaning_prunes_payload_column_and_shuffles_once(spark, data_dir, plan_of):
    plan = plan_of(cleaning.clean_events(load(spark, data_dir, "bronze_events")))
    assert "payload" not in plan
    assert "In(type, [" in plan
    assert "partial_min" in plan
    assert re.findall(r"(\w+) .*regexp_extract", plan) == ["Project"]
    assert count_shuffles(plan) == 1


def test_contract_parses_each_line_once_without_shuffle(spark, data_dir, plan_of):
    plan = plan_of(contract.parse_valid_records(load(spark, data_dir, "archive_lines")))
    assert plan.count("parseJson") == 1
    assert count_shuffles(plan) == 0


@pytest.mark.parametrize(("rows", "expected"), [(10, 0), (100_000, 1), (10**12, 0)])
def test_repartitions_only_inputs_that_underutilize_cores(
    spark, plan_of, rows, expected
):
    assert count_shuffles(plan_of(repartition_if_small(spark.range(rows)))) == expected


def test_all_row_checks_share_one_scan(spark, data_dir, plan_of):
    plan = plan_of(BRONZE_GATE.report(load(spark, data_dir, "bronze_events")))
    assert plan.count("FileScan") == 1


def test_lookback_prunes_silver_date_partitions(spark, tmp_path, plan_of):
    silver = silver_table(spark, f"{tmp_path}/silver")
    silver.overwrite(cleaning.clean_events(records(spark, make_bronze_record("1"))))
    plan = plan_of(Lookback(at("22 00:10")).recent_events(silver.read(), by_day=True))
    assert re.search(r"PartitionFilters: \[[^]]*event_date#\d+ >= 2024-06-21", plan)


def test_batch_key_ranges_are_pushed_down_to_scan(
    spark, data_dir, plan_of, without_broadcast
):
    batch_df = make_dataframe(spark, "event_id string", [("5",), ("7",), (None,)])
    plan = plan_of(
        filter_by_key_ranges(
            load(spark, data_dir, "stored_staging"), batch_df, "event_id"
        )
    )
    range_filters = (
        f"And(GreaterThanOrEqual(event_id,{n}),LessThanOrEqual(event_id,{n}))"
        for n in "57"
    )
    assert f"PushedFilters: [Or({','.join(range_filters)})]" in plan


def test_join_does_not_propagate_key_range_filters_to_batch(
    spark, plan_of, without_broadcast
):
    target_df = materialize(spark.range(1000))
    batch_df = materialize(spark.range(0, 1000, 7))
    matched_df = filter_by_key_ranges(target_df, batch_df, "id").join(
        batch_df, "id", "left_semi"
    )
    assert (
        len(re.findall(r"PushedFilters: \[.*GreaterThanOrEqual", plan_of(matched_df)))
        == 1
    )
    assert sorted(matched_df.collect()) == sorted(batch_df.collect())


def test_data_tests_scan_each_relation_twice(spark, data_dir, plan_of):
    assert plan_of(declared_tests_report(spark, data_dir)).count("FileScan") == 12


def test_sessionization_shuffles_non_hot_accounts_once(
    spark, data_dir, plan_of, without_broadcast
):
    plan = plan_of(actor_sessions(spark, data_dir))
    _, non_hot_plan = re.split(r"(?m)^   \+- ", plan)
    assert plan.count("warehouse_events") == non_hot_plan.count("warehouse_events") == 1
    assert count_shuffles(non_hot_plan) == 1


def test_graph_iteration_shuffles_node_values_but_not_edges(spark, without_broadcast):
    repo = when(col("id") % 3 == 0, -1).otherwise(col("id") % 500)
    edges_df = spark.range(6000).select(
        col("id").cast("string"), repo.cast("string"), lit(1)
    )
    with open_network(edges_df.toDF("actor_login", "repo_name", "weight")) as network:
        for join_key, propagate in (
            ("repo", network.from_repos),
            ("actor", network.from_actors),
        ):
            joined_df = propagate(network.nodes.select(col("node").alias(join_key)))
            assert len(joined_df.collect()) == 6000
            plan = joined_df._jdf.queryExecution().executedPlan().toString()
            plan_above_edge_scan = plan[
                plan.index("Join") : plan.index("InMemoryTableScan")
            ]
            assert count_shuffles(plan_above_edge_scan) == 0


def test_fact_build_avoids_shuffle_when_dimensions_exceed_broadcast_threshold(
    spark, large_data_dir, plan_of
):
    staging_df = load(spark, large_data_dir, "stored_staging")
    name_dims = [
        materialize(star.build_name_dimension(staging_df, key))
        for key in ("actor_login", "repo_name")
    ]
    event_type_dim = materialize(star.build_event_type_dimension(staging_df))
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "5k"):
        assert not any(map(fits_broadcast, name_dims))
        plan = plan_of(star.build_fact_rows(staging_df, *name_dims, event_type_dim))
    assert count_shuffles(plan) == 0


def test_fact_build_does_not_broadcast_above_threshold(
    spark, data_dir, plan_of, without_broadcast
):
    staging_df, *name_dims = load_all(
        spark, data_dir, "stored_staging", "stored_actors", "stored_repos"
    )
    plan = plan_of(
        star.build_fact_rows(
            staging_df, *name_dims, star.build_event_type_dimension(staging_df)
        )
    )
    assert "Broadcast" not in plan
