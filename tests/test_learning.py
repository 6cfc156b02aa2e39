"""Tests for the ML models: holdout accuracy, data leakage and edge cases."""

from collections import Counter
from datetime import date
from itertools import islice

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, reverse

from feedhouse import schemas
from feedhouse.functions.event_types import CATEGORY_TYPES
from feedhouse.learning import automation, forecast, queries, returning, segments
from feedhouse.learning.scoring import area_under_roc
from feedhouse.sources.inputs import load, load_all
from tests.comparison import collect_row_counts
from tests.samples import make_event, events, make_dataframe

HOLDOUT_START_DATE = date(2024, 6, 15)
TRAINING_FILTER = "created_at_ts < '2024-06-15'"


def read(folder, table_name="warehouse_events"):
    return pd.read_parquet(f"{folder}/{table_name}.parquet")


def compute_exact_auc(scores, labels):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def approx_reported_metric(result_df, metric):
    return pytest.approx(result_df.schema["score"].metadata[metric], abs=0.005)


def get_repos_by_actor(events_pdf):
    """Return the set of repositories for each actor, excluding bot accounts."""
    non_null_pdf = events_pdf.dropna(
        subset=["actor_login", "repo_name", "created_at_ts"]
    )
    non_bot_pdf = non_null_pdf[
        ~non_null_pdf.actor_login.str.lower().str.endswith("[bot]")
    ]
    interactions_pdf = non_bot_pdf.query("actor_login != '' and repo_name != ''")
    return interactions_pdf.groupby("actor_login").repo_name.agg(set).to_dict()


def test_auc_gives_ties_half_credit(spark):
    rows = [(0.9, True), (0.5, True), (0.5, False), (0.1, False)]
    scored_df = make_dataframe(spark, "score double, truth boolean", rows)
    assert area_under_roc(scored_df, "truth") == pytest.approx(0.875)
    assert area_under_roc(scored_df.where("truth"), "truth") is None


def test_automation_classifier_meets_holdout_auc_threshold(spark, large_data_dir):
    result_df = queries.automation_classifier(spark, large_data_dir)
    scored_pdf = result_df.toPandas()
    holdout_pdf = scored_pdf.query("label_use == 'test'").merge(
        read(large_data_dir, "account_labels")
    )
    assert (holdout_pdf.reviewed_on >= HOLDOUT_START_DATE).all()
    assert (
        approx_reported_metric(result_df, "area_under_roc")
        == compute_exact_auc(holdout_pdf.score, holdout_pdf.is_automated)
        >= 0.8
    )


def test_all_accounts_are_scored_independently_of_holdout_labels_and_login_text(
    spark, odd_data_dir
):
    source_df, labels_df = load_all(
        spark, odd_data_dir, "warehouse_events", "account_labels"
    )
    scored_rows = automation.score_accounts(
        source_df, labels_df, HOLDOUT_START_DATE
    ).collect()
    event_counts = read(odd_data_dir).actor_login.value_counts().to_dict()
    assert {row.actor_login: row.events for row in scored_rows} == event_counts
    assert all(0 <= row.score <= 1 for row in scored_rows)

    flipped_label = col("is_automated") != (col("reviewed_on") >= HOLDOUT_START_DATE)
    perturbed_dfs = [
        df.withColumn("actor_login", reverse("actor_login"))
        for df in (source_df, labels_df.withColumn("is_automated", flipped_label))
    ]
    rescored_rows = automation.score_accounts(
        *perturbed_dfs, HOLDOUT_START_DATE
    ).collect()
    scores = {row.actor_login: row.score for row in scored_rows}
    assert {row.actor_login[::-1]: row.score for row in rescored_rows} == scores


def test_automation_score_is_neutral_without_labels(spark):
    labels_df = make_dataframe(spark, schemas.ACCOUNT_LABELS, [])
    scored_df = automation.score_accounts(
        events(spark, make_event("1", None)), labels_df, HOLDOUT_START_DATE
    )
    assert collect_row_counts(scored_df, "label_use", "score") == {
        ("unlabelled", 0.5): 1
    }


def test_return_prediction_meets_holdout_auc_threshold(spark, large_data_dir):
    result_df = queries.actor_return_prediction(spark, large_data_dir)
    scored_pdf = result_df.toPandas()
    assert (
        approx_reported_metric(result_df, "area_under_roc")
        == compute_exact_auc(scored_pdf.score, scored_pdf.returned)
        >= 0.75
    )


def test_return_scores_have_no_holdout_leakage(spark, odd_data_dir):
    source_df = load(spark, odd_data_dir, "warehouse_events")
    source_pdf = read(odd_data_dir)
    scored_df = returning.predict_returning_accounts(source_df, HOLDOUT_START_DATE)
    returned_logins = set(
        source_pdf.query("'2024-06-15' <= created_at_ts < '2024-06-22'").actor_login
    )
    train_counts = source_pdf.query(TRAINING_FILTER).actor_login.value_counts()
    expected = Counter(
        (login, count, login in returned_logins)
        for login, count in train_counts.items()
    )
    assert collect_row_counts(scored_df.drop("score")) == expected

    train_only_scored_df = returning.predict_returning_accounts(
        source_df.where(TRAINING_FILTER), HOLDOUT_START_DATE
    )
    assert collect_row_counts(
        train_only_scored_df, "actor_login", "score"
    ) == collect_row_counts(scored_df, "actor_login", "score")


@pytest.mark.parametrize("folder", ["data_dir", "large_data_dir"])
def test_segments_have_low_inertia_and_assign_accounts_to_nearest_centroid(
    spark, request, folder
):
    accounts_pdf = queries.actor_segments(
        spark, request.getfixturevalue(folder)
    ).toPandas()
    features = accounts_pdf.filter(like="_share")
    centroids = features.groupby(accounts_pdf.segment).mean()
    assert list(centroids.index) == [0, 1, 2, 3]

    sq_distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assigned_sq_distances = sq_distances[np.arange(len(features)), accounts_pdf.segment]
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.95
    assert (
        assigned_sq_distances.sum()
        <= 0.4 * ((features - features.mean()) ** 2).to_numpy().sum()
    )


def test_identical_features_share_segment_with_fewer_distinct_points_than_segments(
    spark,
):
    rows = [
        make_event("1"),
        make_event("1"),
        make_event("2", login=""),
        make_event("3", login="bo", type="Odd"),
    ]
    rows += [make_event("4", login=None), make_event("5", login="cy", type=None)]
    segmented_df = segments.segment_accounts(events(spark, *rows))
    rows_by_login = {row.actor_login: row for row in segmented_df.collect()}
    assert {login: row.code_share for login, row in rows_by_login.items()} == {
        "ann": 1,
        "": 1,
        "bo": 0,
    }
    assert (
        rows_by_login["ann"].segment
        == rows_by_login[""].segment
        != rows_by_login["bo"].segment
    )


def test_recommendations_outperform_popularity_baseline(spark, large_data_dir):
    source_pdf = read(large_data_dir)
    train_repos = get_repos_by_actor(source_pdf.query(TRAINING_FILTER))
    holdout_repos = get_repos_by_actor(source_pdf.query(f"not {TRAINING_FILTER}"))
    popularity = Counter(repo for repos in train_repos.values() for repo in repos)
    ranked_repos = sorted(popularity, key=lambda repo: (-popularity[repo], repo))
    baseline = {
        login: set(
            islice((repo for repo in ranked_repos if repo not in seen_repos), 10)
        )
        for login, seen_repos in train_repos.items()
    }
    result_df = queries.repo_recommendations(spark, large_data_dir)
    recommended = (
        result_df.toPandas().groupby("actor_login").repo_name.agg(set).to_dict()
    )

    def count_hits(recommendations):
        return sum(
            bool(recommendations[login] & holdout_repos.get(login, set()))
            for login in train_repos
        )

    assert all(
        len(recommended[login] - seen_repos) == 10
        for login, seen_repos in train_repos.items()
    )
    assert count_hits(recommended) > count_hits(baseline)
    relevant_repos = (
        (holdout_repos.get(login, set()) - train_repos[login]) & popularity.keys()
        for login in train_repos
    )
    assert approx_reported_metric(result_df, "hit_rate") == count_hits(
        recommended
    ) / sum(map(bool, relevant_repos))


def test_all_unseen_repos_are_recommended_when_candidates_are_few(spark, odd_data_dir):
    train_repos = get_repos_by_actor(
        read(odd_data_dir).query("created_at_ts < '2024-06-01'")
    )
    all_repos = set().union(*train_repos.values())
    recommendations_pdf = queries.repo_recommendations(
        spark, odd_data_dir, date(2024, 6, 1)
    ).toPandas()
    assert set(recommendations_pdf.actor_login) <= set(train_repos)
    for login, seen_repos in train_repos.items():
        actor_pdf = recommendations_pdf[
            recommendations_pdf.actor_login == login
        ].sort_values("place")
        assert sorted(actor_pdf.repo_name) == sorted(all_repos - seen_repos)
        assert list(actor_pdf.place) == list(range(1, len(actor_pdf) + 1))
        assert actor_pdf.score.is_monotonic_decreasing


def test_forecast_outperforms_mean_baseline(spark, large_data_dir):
    category_by_type = {
        event_type: category
        for category, types in CATEGORY_TYPES.items()
        for event_type in types
    }
    train_event_types = (
        read(large_data_dir).query(f"'2024-06-01' <= {TRAINING_FILTER}").type.dropna()
    )
    hourly_means = (
        train_event_types.map(category_by_type).fillna("Other").value_counts() / 336
    )

    forecast_pdf = queries.hourly_volume_forecast(spark, large_data_dir).toPandas()
    baseline_error = (
        (forecast_pdf.event_category.map(hourly_means) - forecast_pdf.actual_events)
        .abs()
        .sum()
    )
    assert (
        forecast_pdf.forecast_events - forecast_pdf.actual_events
    ).abs().sum() <= 0.7 * baseline_error


def test_forecast_covers_every_hour_without_holdout_leakage(spark, odd_data_dir):
    source_df = load(spark, odd_data_dir, "warehouse_events")
    forecast_df = forecast.forecast_volume(source_df, HOLDOUT_START_DATE)
    holdout_event_count = (
        read(odd_data_dir)
        .query("'2024-06-15' <= created_at_ts < '2024-06-22'")
        .type.count()
    )
    totals_df = forecast_df.select(
        F.count("*"), F.sum("actual_events"), F.min("forecast_events") >= 0
    )
    assert tuple(totals_df.first()) == (672, holdout_event_count, True)

    train_only_forecast_df = forecast.forecast_volume(
        source_df.where(TRAINING_FILTER), HOLDOUT_START_DATE
    )
    assert collect_row_counts(
        train_only_forecast_df.drop("actual_events")
    ) == collect_row_counts(forecast_df.drop("actual_events"))


def test_forecast_uses_history_of_any_age(spark):
    def forecast_at_9am(*rows):
        forecast_df = forecast.forecast_volume(events(spark, *rows), date(2024, 8, 5))
        predicate = "event_category = 'Code' AND event_hour = '2024-08-05 09:00'"
        return forecast_df.where(predicate).first().forecast_events

    assert forecast_at_9am(make_event("1", "28 12:00")) == 0
    assert (
        0
        < forecast_at_9am(make_event("1", "28 12:00"), make_event("2", "03 09:00"))
        < 0.5
    )
