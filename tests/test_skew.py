"""Test that skew-handling operators match brute-force results and balance work across tasks."""

import itertools
import random
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, spark_partition_id, when

from feedhouse.marts import accounts
from feedhouse.marts.expected_sql import SESSIONS
from feedhouse.marts.queries import actor_sessions
from feedhouse.operators import sequences
from feedhouse.operators.joins import (
    HOT_KEY_MIN_ROWS,
    fits_broadcast,
    find_hot_keys,
    lookup_join,
)
from feedhouse.operators.ranking import rank_by_count
from feedhouse.operators.repetition import repeat_rows
from feedhouse.operators.sliding import SlidingWindows
from feedhouse.session import setting
from tests.comparison import assert_matches_sql, collect_row_counts
from tests.odd_tables import write_input_tables
from tests.samples import at, make_dataframe

MINUTE = timedelta(minutes=1)
START = at("21 20:00")


@pytest.fixture
def many_tasks(spark, without_broadcast):
    with (
        setting(spark, "spark.sql.shuffle.partitions", "16"),
        setting(spark, "spark.sql.adaptive.enabled", "false"),
    ):
        yield


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with key 0 in one third of the rows and a null key in another third."""
    key = when(col("id") % 3 == 0, 0).when(col("id") % 3 == 1, col("id"))
    return spark.range(9000).withColumn("key", key)


@pytest.fixture(params=[1, 2])
def points(request):
    """Return (key, time, value) tuples skewed toward one key, with many duplicate timestamps."""
    rng = random.Random(request.param)
    return [
        (
            rng.choice("aaaaaaaabbc"),
            START
            + 5 * MINUTE * rng.randrange(120)
            + timedelta(microseconds=rng.randint(-1, 1)),
            rng.choice("xxxxyz"),
        )
        for _ in range(400)
    ]


@pytest.fixture
def rows(spark, points):
    return make_dataframe(spark, "key string, time timestamp_ntz, value string", points)


def largest_task_share(df):
    partition_sizes = collect_row_counts(df.select(spark_partition_id()))
    return max(partition_sizes.values()) / sum(partition_sizes.values())


def get_sorted_timestamps(points, key, value=None):
    return sorted(time for k, time, v in points if k == key and value in (None, v))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join_and_distributes_hot_keys(
    spark, skewed, many_tasks, how
):
    keys = [0, 0, None, *range(1, 9000, 6)]
    lookup_df = make_dataframe(
        spark, "key long, payload int", [(key, i) for i, key in enumerate(keys)]
    )
    joined_df = lookup_join(skewed, lookup_df, "key", how)
    assert collect_row_counts(joined_df) == collect_row_counts(
        skewed.join(lookup_df, "key", how)
    )
    assert largest_task_share(joined_df) < 0.15


def test_salted_join_distributes_identical_rows(spark, many_tasks):
    duplicates_df = spark.range(0, 6400, 1, 64).select((col("id") * 0).alias("key"))
    joined_df = lookup_join(duplicates_df, spark.range(5).toDF("key"), "key")
    assert joined_df.count() == 6400
    assert largest_task_share(joined_df) < 0.2


def test_detects_hot_keys(skewed):
    assert find_hot_keys(skewed.dropna(), col("key")) == pytest.approx(
        {0: 0.5}, abs=0.005
    )


@pytest.mark.parametrize("how", ["inner", "left_semi", "left_anti"])
def test_key_with_half_percent_of_rows_is_salted_if_it_fills_a_partition(
    spark, without_broadcast, how
):
    """AQE is enabled, but does not split a skewed join whose other side is an aggregate."""
    key = when(col("id") % 200 == 0, -1).otherwise(col("id")).alias("key")
    df = spark.range(0, 400_000, 1, 2).select("id", key)
    keys_df = spark.range(0 if how == "left_anti" else -1, 100, 1, 1).toDF("key")
    lookup_df = keys_df.groupBy("key").count()
    with (
        setting(spark, "spark.sql.shuffle.partitions", "256"),
        setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"),
    ):
        joined_df = lookup_join(df, lookup_df, "key", how).select(
            "key", spark_partition_id()
        )
        hot_rows_per_partition = joined_df.toPandas().query("key == -1").value_counts()
    assert hot_rows_per_partition.sum() == 2000
    assert hot_rows_per_partition.max() < 400_000 / 256 / 2


def test_fits_broadcast_respects_session_threshold(spark):
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "8000"):
        assert fits_broadcast(spark.range(1000))
        assert not fits_broadcast(spark.range(1001))


def test_repeat_rows_distributes_copies_across_tasks(spark, many_tasks):
    repeat_counts_df = make_dataframe(
        spark, "key string, times long", [("a", 300_001), ("b", 1), ("c", 0)]
    )
    repeated_df = repeat_rows(repeat_counts_df, "times")
    stats_df = repeated_df.groupBy("key").agg(
        F.count("*"), count_distinct("copy_no"), F.max("copy_no")
    )
    assert set(collect_row_counts(stats_df)) == {
        ("a", 300_001, 300_001, 300_001),
        ("b", 1, 1, 1),
    }
    assert largest_task_share(repeated_df) < 0.25


def test_ranks_are_consecutive_and_ordered_by_descending_count(spark):
    entries = [(i % 2, i % 7, f"name{i}") for i in range(1200)]
    counts_df = make_dataframe(spark, "chart int, n int, name string", entries)
    ranked_df = rank_by_count(counts_df, "chart", "n", "name")
    for _, group in itertools.groupby(
        ranked_df.orderBy("chart", "rank").collect(), lambda r: r.chart
    ):
        ranks, counts = zip(*((row.rank, row.n) for row in group))
        assert list(ranks) == list(range(1, 601))
        assert list(counts) == sorted(counts, reverse=True)


@pytest.mark.parametrize("has_hot_keys", [True, False])
def test_session_starts(points, rows, has_hot_keys):
    gap, session_starts = 10 * MINUTE, {}
    for key in "abc":
        times = get_sorted_timestamps(points, key)
        session_starts[key, times[0]] = times[0]
        for prev_time, time in itertools.pairwise(times):
            session_starts[key, time] = (
                time if time - prev_time > gap else session_starts[key, prev_time]
            )
    expected = Counter((*point, session_starts[point[:2]]) for point in points)
    sessionized_df = sequences.with_session_start(
        rows, "key", "time", gap, has_hot_keys=has_hot_keys
    )
    assert collect_row_counts(sessionized_df) == expected


def test_sessionization_is_consistent_for_hot_and_non_hot_accounts(
    spark, tmp_path, any_size
):
    """Cover tied timestamps, duplicates, nulls, empty names, and gaps at the 30-minute boundary."""
    rng, events = random.Random(0), []
    for login, count in (
        ("busy", 2 * HOT_KEY_MIN_ROWS),
        ("ann", 200),
        ("", 200),
        (None, 200),
    ):
        time = START
        for _ in range(count):
            time += rng.choice(
                [0 * MINUTE, 30 * MINUTE, 30 * MINUTE + timedelta(microseconds=1)]
            )
            repo = rng.choice([None, None, "", "a/b", "A/b"])
            row = (
                "1",
                "PushEvent",
                login,
                repo,
                rng.choice([None, *[time] * 9]),
                START,
            )
            events += [row] * rng.randint(1, 2)
    data_dir = write_input_tables(tmp_path, {"warehouse_events": events})
    assert_matches_sql(actor_sessions(spark, data_dir), SESSIONS, data_dir)


def test_hot_account_is_not_sorted_in_a_single_task(spark, many_tasks, monkeypatch):
    login = when(col("id") % 5 == 0, "busy").otherwise(col("id").cast("string"))
    skewed_df = spark.range(10_000).select(
        login, lit(START).cast("timestamp_ntz"), lit("a/b")
    )
    compute_totals = accounts._totals_within_tasks
    task_shares = []

    def spy_on_totals(df):
        task_shares.append(largest_task_share(df))
        return compute_totals(df)

    monkeypatch.setattr(accounts, "_totals_within_tasks", spy_on_totals)
    sessions_df = accounts.sessionize(
        skewed_df.toDF("actor_login", "created_at_ts", "repo_name")
    )
    assert collect_row_counts(sessions_df, "events") == {(2000,): 1, (1,): 8000}
    assert max(task_shares) < 0.05


def test_trailing_counts(points, rows):
    window_length, expected = 10 * MINUTE, set()
    for key, time, _ in points:
        times = get_sorted_timestamps(points, key)
        expected.add(
            (
                key,
                time,
                times.count(time),
                sum(time - window_length < t <= time for t in times),
            )
        )
    assert collect_row_counts(
        sequences.compute_trailing_counts(rows, "key", "time", window_length)
    ) == Counter(expected)


def test_nearest_markers(points, rows):
    expected = Counter()
    for key, time, value in points:
        marker_times = get_sorted_timestamps(points, key, "z")
        prev_marker = max((t for t in marker_times if t < time), default=None)
        next_marker = min((t for t in marker_times if t >= time), default=None)
        expected[key, time, value, prev_marker, next_marker] += 1
    result_df = sequences.with_nearest_markers(rows, "key", "time", col("value") == "z")
    assert collect_row_counts(result_df) == expected


def test_value_runs(points, rows):
    expected = []
    for key, sorted_points in itertools.groupby(sorted(points), lambda point: point[0]):
        run_starts = [
            next(run)
            for _, run in itertools.groupby(sorted_points, lambda point: point[2])
        ]
        end_times = [time for _, time, _ in run_starts[1:]] + [None]
        for run_number, ((_, start, value), end) in enumerate(
            zip(run_starts, end_times), start=1
        ):
            expected.append((key, run_number, value, start, end))
    assert collect_row_counts(
        sequences.find_value_runs(rows, "key", "time", "value")
    ) == Counter(expected)


@pytest.mark.parametrize(("length", "slide"), [(60, 60), (60, 15), (125, 5)])
def test_distinct_counts_in_sliding_windows(points, rows, length, slide):
    values_by_window = defaultdict(set)
    for minutes, (key, time, value) in itertools.product(
        range(-180, 660, slide), points
    ):
        start = START + minutes * MINUTE
        if start <= time < start + length * MINUTE:
            values_by_window[key, start].add(value)
    expected = [
        (*window, len(values))
        for window, values in values_by_window.items()
        if len(values) >= 2
    ]

    windows = SlidingWindows(length * MINUTE, slide * MINUTE)
    counts_df = windows.count(windows.mark(rows, "time"), ["key"], "value", at_least=2)
    assert collect_row_counts(counts_df) == Counter(expected)


@pytest.mark.parametrize("slide", [7, 1, 120])
def test_sliding_windows_reject_invalid_slide_duration(slide):
    with pytest.raises(ValueError, match="whole slides"):
        SlidingWindows(60 * MINUTE, slide * MINUTE)
