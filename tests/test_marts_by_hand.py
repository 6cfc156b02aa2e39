"""Test mart queries on small sample datasets against hand-computed results."""

from collections import Counter
from datetime import date

from feedhouse.marts import queries
from tests.samples import at, make_event, make_landed_record

ACTIVITY_EVENTS = [
    *[make_event("1", "20 12:10")] * 2,
    make_event("2", "20 12:59", "bo", type="ReleaseEvent"),
    make_event("3", "20 12:00", None, "ann/doc", "PullRequestReviewEvent"),
    make_event("4", "22 09:00", type="IssuesEvent"),
    make_event("5", "22 09:00", "bo", "solo", None),
]


def june_date(day):
    return date(2024, 6, day)


def make_funnel_event(event_type, minute, **payload):
    return make_landed_record(
        "1", f"2024-06-22T12:{minute}:00Z", type=event_type, payload=payload
    )


def test_push_commits_returns_one_row_per_commit(result_of):
    push = {
        "ref": "main",
        "commits": [{"sha": "a1", "message": 'Fix\n"é"'}, {"sha": "b2"}],
    }
    records = [
        *[make_landed_record("1", payload=push)] * 2,
        make_landed_record("2"),
        make_landed_record("3", type="Odd", payload=push),
    ]
    assert result_of(queries.push_commits, bronze_events=records) == Counter(
        [("1", 2, "main", 1, "a1", 'Fix\n"é"'), ("1", 2, "main", 2, "b2", None)]
    )


def test_issue_response_times_are_measured_from_first_opened_event(result_of):
    issue_events = [
        ("IssueCommentEvent", "05", "created", 7),
        ("IssuesEvent", "10", "opened", 7),
        ("IssueCommentEvent", "12", "created", 7),
        ("IssuesEvent", "20", "opened", 7),
        ("IssuesEvent", "30", "closed", 7),
        ("IssuesEvent", "40", "opened", 8),
        ("IssuesEvent", "50", "closed", 9),
    ]
    records = [
        make_funnel_event(*event_args, action=action, issue={"number": number})
        for *event_args, action, number in issue_events
    ]
    assert result_of(queries.issue_response_times, bronze_events=records) == Counter(
        [
            (2, 7, at("22 12:10"), at("22 12:12"), at("22 12:30"), 120, 1200),
            (2, 8, at("22 12:40"), None, None, None, None),
        ]
    )


def test_pull_request_cycle_times_reports_milestones_and_durations(result_of):
    pr = {"number": 4}
    records = [
        make_funnel_event("PullRequestEvent", "10", action="opened", pull_request=pr),
        make_funnel_event(
            "PullRequestReviewEvent",
            "11",
            review={"state": "commented"},
            pull_request=pr,
        ),
        make_funnel_event(
            "PullRequestReviewEvent",
            "12",
            review={"state": "approved"},
            pull_request=pr,
        ),
        make_funnel_event(
            "PullRequestEvent",
            "13",
            action="closed",
            pull_request={**pr, "merged": False},
        ),
        make_funnel_event(
            "PullRequestEvent",
            "14",
            action="closed",
            pull_request={**pr, "merged": True},
        ),
    ]
    assert result_of(
        queries.pull_request_cycle_times, bronze_events=records
    ) == Counter(
        [(2, 4, *(at(f"22 12:{minute}") for minute in range(10, 15)), 60, 240)]
    )


def test_activity_by_hour_and_category(result_of):
    assert result_of(
        queries.hourly_category_activity, warehouse_events=ACTIVITY_EVENTS
    ) == Counter(
        [
            (at("20 12:00"), "Code", 3, 2, 1),
            (at("20 12:00"), "Other", 1, 0, 1),
            (at("22 09:00"), "Issue", 1, 1, 1),
        ]
    )


def test_daily_activity_includes_running_total(result_of):
    assert result_of(
        queries.daily_repo_activity, warehouse_events=ACTIVITY_EVENTS
    ) == Counter(
        [
            ("ann/app", june_date(20), 3, 0, 0, 0, 2, 3),
            ("ann/app", june_date(22), 0, 0, 1, 0, 1, 4),
            ("ann/doc", june_date(20), 0, 0, 0, 1, 0, 1),
        ]
    )


def test_owner_rollup_sums_events_and_counts_distinct_actors(result_of):
    assert result_of(queries.owner_rollup, warehouse_events=ACTIVITY_EVENTS) == Counter(
        [
            ("repo", "ann", "ann/app", 4, 1, 2),
            ("repo", "ann", "ann/doc", 1, 1, 0),
            ("repo", "solo", "solo", 1, 1, 1),
            ("owner", "ann", None, 5, 2, 2),
            ("owner", "solo", None, 1, 1, 1),
            ("all", None, None, 6, 3, 2),
        ]
    )


def test_top_repos_breaks_ties_by_name(result_of):
    events = [make_event("1", repo=name) for name in "abcdefghijZzz"]
    assert result_of(queries.top_repos_daily, warehouse_events=events) == Counter(
        (june_date(22), "Code", rank, name, 2 if name == "z" else 1)
        for rank, name in enumerate("zZabcdefgh", start=1)
    )


def test_trending_repos_compares_with_previous_calendar_week(result_of):
    activity = [("09", "a", "xy"), ("09", "b", "xyz"), ("10", "a", "xxyz")]
    activity += [("17", "a", "x"), ("17", "b", "x")]
    events = [
        make_event("1", f"{day} 12:00", login, repo)
        for day, repo, logins in activity
        for login in logins
    ]
    assert result_of(queries.trending_repos, warehouse_events=events) == Counter(
        [
            (june_date(3), 1, "b", 3, 0, 3),
            (june_date(3), 2, "a", 2, 0, 2),
            (june_date(10), 1, "a", 3, 2, 1),
            (june_date(17), 1, "b", 1, 0, 1),
        ]
    )


def test_core_contributors_account_for_at_least_half_of_code_events(result_of):
    events = [make_event("1", login=login) for login in "ccbbadef"] + [
        make_event("2", login="a", type="Odd")
    ]
    assert result_of(
        queries.contributor_concentration, warehouse_events=events
    ) == Counter([("ann/app", 8, 6, "b", 0.25, 2)])


def test_actor_profiles_include_longest_streak(result_of):
    activity = [("01", "b"), ("03", "b"), ("04", "a"), ("04", "a"), ("05", None)]
    events = [make_event("1", f"{day} 12:00", repo=repo) for day, repo in activity]
    events.append(make_event("2", "09 12:00", "bo", None))
    assert result_of(queries.actor_profiles, warehouse_events=events) == Counter(
        [
            ("ann", 5, 2, 4, at("01 12:00"), at("05 12:00"), 3, "a"),
            ("bo", 1, 0, 1, at("09 12:00"), at("09 12:00"), 1, None),
        ]
    )


def test_active_actors_seven_day_window_includes_current_day(result_of):
    events = [
        make_event("1", "01 23:00"),
        make_event("2", "07 12:00", "bo"),
        make_event("3", "08 00:00", "bo"),
    ]
    assert result_of(queries.active_actors_rolling, warehouse_events=events) == Counter(
        [
            (june_date(1), 1, 1, 1, 1),
            (june_date(7), 1, 2, 2, 1),
            (june_date(8), 1, 1, 2, 0),
        ]
    )


def test_retention_by_calendar_week(result_of):
    activity = [("03", "ann"), ("09", "bo"), ("10", "cy"), ("17", "bo"), ("18", "bo")]
    events = [make_event("1", f"{day} 12:00", login) for day, login in activity]
    assert result_of(queries.actor_retention, warehouse_events=events) == Counter(
        [
            (june_date(3), 0, 2, 2, 1.0),
            (june_date(3), 2, 1, 2, 0.5),
            (june_date(10), 0, 1, 1, 1.0),
        ]
    )
