"""Tests that results stay correct when shuffle files are lost mid-job, as on executor failure."""

import pytest

from feedhouse.network import expected_sql as network_sql
from feedhouse.network.queries import repo_communities
from feedhouse.plans import expected_sql as plans_sql
from feedhouse.plans.queries import gold_incremental_run
from tests.comparison import assert_matches_sql

EXPECTED_SQL = {
    gold_incremental_run: plans_sql.FACTS_AFTER_HOURLY_RUN,
    repo_communities: network_sql.COMMUNITIES,
}


@pytest.mark.parametrize("query", EXPECTED_SQL, ids=lambda query: query.__name__)
def test_shuffle_file_loss_does_not_change_results(
    spark, odd_data_dir, without_broadcast, losing_shuffle_files, query
):
    assert_matches_sql(query(spark, odd_data_dir), EXPECTED_SQL[query], odd_data_dir)
