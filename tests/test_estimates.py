"""Tests that approximate queries stay within their error bounds of the exact results."""

import math
from collections import defaultdict
from datetime import timedelta

import pytest

from feedhouse.audits.queries import approx_load_lag_quantiles
from feedhouse.marts import queries as marts
from tests.comparison import connect_duckdb


@pytest.fixture(params=["odd_data_dir", "large_data_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def source(folder):
    """Return the warehouse events as a pandas DataFrame with an added ``day`` column."""
    with connect_duckdb(folder) as connection:
        events_pdf = connection.execute("FROM warehouse_events").df()
    return events_pdf.assign(day=events_pdf.created_at_ts.dt.date)


def test_daily_distinct_counts_are_within_error_bounds(spark, folder, source):
    events_by_day = source.groupby("day")
    exact = events_by_day[["id", "actor_login", "repo_name"]].nunique()
    approx_rows = marts.approx_daily_distincts(spark, folder).collect()
    assert {
        row.event_day: row.row_count for row in approx_rows
    } == events_by_day.size().to_dict()
    for day, _, *estimates in approx_rows:
        assert estimates == pytest.approx(list(exact.loc[day]), rel=0.05, abs=2)


def test_rolling_actor_counts_are_within_error_bounds(spark, folder, source):
    valid_pdf = source.dropna(subset=["actor_login", "repo_name", "day"])
    actors_by_repo_day = defaultdict(set)
    for repo, day, login in zip(
        valid_pdf.repo_name, valid_pdf.day, valid_pdf.actor_login
    ):
        actors_by_repo_day[repo, day].add(login)

    approx_rows = marts.approx_rolling_repo_actors(spark, folder).collect()
    assert sorted(row[:2] for row in approx_rows) == sorted(actors_by_repo_day)
    for repo, day, estimate in approx_rows:
        daily_actors = [
            actors_by_repo_day.get((repo, day - timedelta(offset)), ())
            for offset in range(7)
        ]
        exact = len(set().union(*daily_actors))
        assert abs(estimate - exact) <= max(0.05 * exact, 1)


@pytest.mark.parametrize(
    ("dimension", "column"), [("actor", "actor_login"), ("repo", "repo_name")]
)
def test_heavy_hitters_are_within_error_bounds(
    spark, folder, source, dimension, column
):
    exact = source[column].value_counts()
    total = exact.sum()
    heavy_hitters = marts.approx_heavy_keys(spark, folder).collect()
    reported = {
        row.key_value: row.approx_events
        for row in heavy_hitters
        if row.dimension == dimension
    }
    assert set(exact[exact >= 0.005 * total].index) <= set(reported)
    for key, estimate in reported.items():
        assert exact[key] >= 0.004 * total
        assert abs(estimate - exact[key]) <= 0.001 * total


def test_load_lag_quantiles_are_within_error_bounds(spark, folder, source):
    valid_pdf = source.dropna(subset="created_at_ts")
    lag_seconds = (valid_pdf.loaded_at - valid_pdf.created_at_ts) // timedelta(
        seconds=1
    )
    lags_by_day = lag_seconds.groupby(valid_pdf.loaded_at.dt.date).agg(sorted).to_dict()

    approx_rows = approx_load_lag_quantiles(spark, folder).collect()
    assert {row[:2] for row in approx_rows} == {
        (day, len(lags)) for day, lags in lags_by_day.items()
    }
    for day, count, *quantiles in approx_rows:
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = math.floor((probability - 0.002) * count)
            max_rank = math.ceil((probability + 0.002) * count) + 1
            assert estimate in lags_by_day[day][max(min_rank - 1, 0) : max_rank]
