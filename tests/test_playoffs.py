from pathlib import Path

import pytest
from pyspark.sql import functions as F

from matchframe.operators import brackets, odds, standings
from matchframe.plans import playoffs
from tests.builders import SEASON, SimulatedJobFailure, make_df, timestamp_at_hour
from tests.compare import assert_rows_equal

# Points for teams 1-8 (East) and 9-16 (West). Teams 3 and 7 are tied.
POINTS = [60, 52, 47, 44, 58, 55, 47, 41, 63, 50, 53, 40, 57, 49, 43, 46]


def make_league_df(spark, season: str = SEASON, teams: int = 16):
    rows = [
        (1, season, team, "Eastern" if team <= 8 else "WEST", pts)
        for team, pts in enumerate(POINTS[:teams], start=1)
    ]
    return make_df(
        spark,
        "league_id bigint, season string, team_id bigint, conference string, pts bigint",
        rows,
    )


@pytest.fixture
def no_quotes(spark):
    return odds.get_pair_probabilities(make_df(spark, "matchup_odds"))


@pytest.mark.parametrize(
    "hosts, edge_to, expected",
    [
        ((0.45, 0.55), "seed", (0.5, 5.8125, 2, 2, 4)),
        ((0.5, 0.5), "seed", (0.6082878, 5.7832684, 1, 4, 2)),
        ((0.5, 0.5), "host", (0.5157197, 5.8193941, 1, 4, 3)),
        ((1.0, 0.0), "seed", (0.9998064, 4.2101934, 1, 4, 0)),
    ],
)
def test_series_odds(spark, hosts, edge_to, expected):
    matchup_df = make_df(
        spark,
        "home_team_id int, away_team_id int, p_home_hosts double, p_away_hosts double",
        [(1, 2, *hosts)],
    )
    row = odds.with_series_odds(matchup_df, edge_to).first()
    assert (
        row.home_win_probability,
        row.avg_series_length,
        row.winner_id,
        row.home_wins,
        row.away_wins,
    ) == pytest.approx(expected)


def test_draw_brackets_pairs_seeds_and_overwrites_only_requested_season(
    spark, workspace
):
    standings_df = (
        make_league_df(spark)
        .union(make_league_df(spark, "20232024"))
        .union(make_league_df(spark, "20222023", teams=15))
    )
    playoffs.draw_brackets(workspace, standings_df)
    assert_rows_equal(
        spark.read.parquet(workspace.path("reports/short_conferences")).select(
            "season", "seeded_west"
        ),
        [("20222023", 7)],
    )

    brackets_df = playoffs.draw_brackets(workspace, standings_df, SEASON)
    assert_rows_equal(
        brackets_df.filter("round_no = 1").select(
            "series_id", "home_team_id", "away_team_id"
        ),
        [
            ("E1", 1, 8),
            ("E2", 5, 4),
            ("E3", 6, 7),
            ("E4", 2, 3),
            ("W1", 9, 12),
            ("W2", 13, 15),
            ("W3", 11, 16),
            ("W4", 10, 14),
        ],
    )
    assert_rows_equal(
        workspace.table("playoffs/brackets").read().groupBy("season").count(),
        [(SEASON, 15), ("20232024", 15)],
    )


def test_redraw_with_too_few_teams_deletes_saved_bracket(spark, workspace):
    playoffs.draw_brackets(workspace, make_league_df(spark))
    playoffs.draw_brackets(workspace, make_league_df(spark, teams=15))
    assert workspace.table("playoffs/brackets").read().isEmpty()


def test_play_round_completes_previous_round_and_is_idempotent(
    spark, workspace, no_quotes
):
    playoffs.draw_brackets(workspace, make_league_df(spark))
    decided_df = playoffs.play_round(workspace, 2, make_league_df(spark), no_quotes)
    assert decided_df.count() == 12
    assert spark.read.parquet(workspace.path("reports/unfinished_rounds")).count() == 1
    assert_rows_equal(
        decided_df.filter("round_no = 2").select(
            "series_id", "home_team_id", "away_team_id"
        ),
        [("E1", 1, 2), ("E2", 5, 6), ("W1", 9, 10), ("W2", 13, 11)],
    )
    saved_rows = workspace.table("playoffs/brackets").read().collect()
    assert (
        playoffs.play_round(workspace, 2, make_league_df(spark), no_quotes).count() == 0
    )
    assert_rows_equal(workspace.table("playoffs/brackets").read(), saved_rows)
    with pytest.raises(ValueError):
        playoffs.play_round(workspace, 5, make_league_df(spark), no_quotes)


def test_failed_projection_resumes_from_last_completed_round(
    spark, workspace, no_quotes, monkeypatch
):
    seeds_df = standings.compute_conference_seeds(make_league_df(spark))
    original_next_pairings = brackets.next_pairings
    calls = []

    def fail_before_third_round(*args):
        calls.append(args)
        if len(calls) == 2:
            raise SimulatedJobFailure
        return original_next_pairings(*args)

    monkeypatch.setattr(brackets, "next_pairings", fail_before_third_round)
    with pytest.raises(SimulatedJobFailure):
        playoffs.project_brackets(workspace, seeds_df, no_quotes)
    assert_rows_equal(
        workspace.table("playoffs/projection").read().groupBy("completed").count(),
        [(True, 12), (False, 3)],
    )

    projected_df = playoffs.project_brackets(
        workspace, seeds_df, no_quotes, run_ts=timestamp_at_hour(0)
    )
    assert len(calls) == 4
    assert_rows_equal(
        projected_df.filter("round_no = 4").select(
            "home_team_id", "away_team_id", "winner_id"
        ),
        [(9, 1, 9)],
    )
    assert Path(
        workspace.path("playoffs/from_quotes/snapshot=20250101_000000")
    ).is_dir()


def test_title_odds_sum_to_series_count_per_round(spark, no_quotes):
    odds_df = brackets.compute_title_odds(
        standings.compute_conference_seeds(make_league_df(spark)), no_quotes
    )
    assert_rows_equal(
        odds_df.agg(*map(F.sum, brackets.TITLE_ODDS_COLUMNS)), [(8.0, 4.0, 2.0, 1.0)]
    )
    assert odds_df.filter("team_id = 9").first().win_title == pytest.approx(
        0.6082878**4
    )
