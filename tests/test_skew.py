"""Test that hot keys are split across tasks and that results match a brute-force computation."""

import random

import pytest
from pyspark.sql import functions as F

from matchframe.operators.history import SkewAwareWindow, with_row_number
from matchframe.operators.skew import MIN_ROWS_SETTING, find_hot_keys, join_lookup
from matchframe.operators.versions import get_latest_records
from tests.builders import make_df, get_physical_plan, settings
from tests.compare import assert_rows_equal

SCHEMA = "team bigint, day int, id bigint, season string, goals bigint, tally bigint"


@pytest.fixture(scope="module")
def games() -> list[tuple]:
    """Generate skewed games: team 1 and null are hot keys, and about half of the games fall on one day."""
    choice = random.Random(1).choice
    return [
        (
            choice([1, 1, 1, None, choice(range(2, 200))]),
            choice([5, choice([None, *range(40)])]),
            game_id,
            choice("aab"),
            choice([None, 1, 4]),
            choice(range(9)),
        )
        for game_id in range(1500)
    ]


def get_largest_task_share(df) -> float:
    with settings(
        df.sparkSession,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "64"},
    ):
        partition_ids = [
            row.task for row in df.withColumn("task", F.spark_partition_id()).collect()
        ]
    return max(map(partition_ids.count, set(partition_ids))) / len(partition_ids)


def test_keys_below_row_threshold_are_not_hot(spark, games):
    assert find_hot_keys(make_df(spark, SCHEMA, games), ["team"], ["id"]) is None


def test_hot_key_is_detected_by_sampling(spark):
    df = spark.range(300_000).withColumn(
        "team", F.when(F.col("id") < 100_000, -1).otherwise(F.col("id"))
    )
    hot_keys = find_hot_keys(df, ["team"], ["id"])
    assert len(hot_keys.hashes) == 1 and hot_keys.largest == pytest.approx(
        100_000, rel=0.2
    )


@pytest.mark.parametrize("lookback", [0, 9, 40])
def test_skew_aware_windows_match_brute_force(spark, as_if_huge, games, lookback):
    window = SkewAwareWindow(
        make_df(spark, SCHEMA, games), ["team"], ["day", "id"], lookback
    )
    trailing = window.trailing(["goals"])
    running = window.running(["tally"], per=["season"], include_current=False)
    result_df = window.with_columns(
        {"mean": F.avg("goals").over(trailing), "total": F.sum("tally").over(running)}
    )

    expected, history_by_team = [], {}
    for team, _, game_id, season, goals, tally in sorted(
        games, key=lambda row: (row[1] is not None, row[1], row[2])
    ):
        team_history = history_by_team.setdefault(team, [])
        prior_tallies = [
            row_tally
            for row_season, _, row_tally in team_history
            if row_season == season
        ]
        team_history.append((season, goals, tally))
        recent_goals = [
            row_goals
            for _, row_goals, _ in team_history[-lookback - 1 :]
            if row_goals is not None
        ]
        expected.append(
            (
                game_id,
                sum(recent_goals) / len(recent_goals) if recent_goals else None,
                sum(prior_tallies) if prior_tallies else None,
            )
        )
    assert_rows_equal(result_df.select("id", "mean", "total"), expected)
    assert get_largest_task_share(result_df) < 0.2


def test_hot_key_row_numbers_are_consecutive(spark, as_if_huge, games):
    game_ids = sorted(game_id for team, _, game_id, *_ in games if team == 1)
    numbered_df = with_row_number(
        make_df(spark, SCHEMA, games), ["team"], ["id"], "position"
    ).filter("team = 1")
    assert_rows_equal(
        numbered_df.select("position", "id"), enumerate(game_ids, start=1)
    )


def test_lookup_salts_hot_keys_even_if_key_types_differ(spark, as_if_huge, games):
    lookup_df = make_df(
        spark, "team int, name string", [(team, f"team {team}") for team in range(100)]
    )
    joined_df = join_lookup(make_df(spark, SCHEMA, games), lookup_df, ["team"], ["id"])
    expected = [
        (game_id, f"team {team}" if team is not None and team < 100 else None)
        for team, _, game_id, *_ in games
    ]
    assert_rows_equal(joined_df.select("id", "name"), expected)
    assert "Broadcast" not in get_physical_plan(joined_df)
    assert get_largest_task_share(joined_df) < 0.1


def test_lookup_broadcasts_table_within_size_limit(spark, games):
    with settings(spark, {MIN_ROWS_SETTING: "8"}):
        plan = get_physical_plan(
            join_lookup(
                make_df(spark, SCHEMA, games),
                make_df(spark, "team bigint, name string", [(1, "a")]),
                ["team"],
                ["id"],
            )
        )
    assert "BroadcastHashJoin" in plan and "_salt" not in plan


def test_get_latest_records_drops_older_rows_before_shuffle(spark, games):
    plan = get_physical_plan(
        get_latest_records(make_df(spark, SCHEMA, games), ["team"], ["id"])
    )
    assert plan.index("Exchange") < plan.index("Partial")
