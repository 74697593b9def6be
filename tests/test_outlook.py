"""Test projected standings and feature drift against hand-calculated results."""

from matchframe.operators import drift, projection
from tests.builders import SEASON, make_df
from tests.compare import assert_rows_equal

GAMES_SCHEMA = "home_team_id bigint, away_team_id bigint, win_probability double"
RATES_SCHEMA = "team_id bigint, season string, pts bigint"
TEAMS_SCHEMA = "team_id bigint, league_id bigint, conference string"


def test_expected_points_can_reorder_standings(spark):
    games_df = make_df(spark, GAMES_SCHEMA, [(1, 2, 0.25), (2, 1, 1.0), (2, 99, 0.5)])
    rates_df = make_df(
        spark,
        RATES_SCHEMA,
        [
            (1, SEASON, 12),
            (2, SEASON, 10),
            (3, SEASON, 30),
            (4, SEASON, 2),
            (5, "old", 50),
        ],
    )
    teams_df = make_df(
        spark,
        TEAMS_SCHEMA,
        [
            (1, 7, "East"),
            (2, 7, "EASTERN"),
            (3, 7, "North"),
            (4, 7, "West"),
            (5, 7, "West"),
        ],
    )
    assert_rows_equal(
        projection.project_standings(
            projection.compute_expected_points(games_df, rates_df, SEASON), teams_df
        ),
        [
            (1, 7, SEASON, 12, 2, 0.25, 12.5, "E", 2),
            (2, 7, SEASON, 10, 3, 2.25, 14.5, "E", 1),
            (3, 7, SEASON, 30, 0, 0.0, 30.0, None, None),
            (4, 7, SEASON, 2, 0, 0.0, 2.0, "W", 1),
            (99, None, SEASON, 0, 1, 0.5, 1.0, None, None),
        ],
    )


def test_seeding_breaks_ties_by_team_id_and_excludes_ninth_team(spark):
    # The floating-point sum of these probabilities depends on the order of addition.
    orderings = [(0.3, 0.2, 0.1), (0.1, 0.2, 0.3)]
    games_df = make_df(
        spark,
        GAMES_SCHEMA,
        [
            (team, 99, probability)
            for team in range(9)
            for probability in orderings[team % 2]
        ],
    ).coalesce(1)
    teams_df = make_df(spark, TEAMS_SCHEMA, [(team, 1, "west") for team in range(9)])
    standings_df = projection.project_standings(
        projection.compute_expected_points(
            games_df, make_df(spark, RATES_SCHEMA), None
        ),
        teams_df,
    )
    seeded_rows = [(team, "W", team + 1) for team in range(8)]
    assert_rows_equal(
        standings_df["team_id", "conference_code", "projected_seed"],
        [*seeded_rows, (8, None, None), (99, None, None)],
    )


def test_drift_is_scaled_by_training_standard_deviation(spark):
    schema = "league_id bigint, pts bigint, rate double"
    feature_cols = ["pts", "rate"]
    train_df = make_df(spark, schema, [(1, 2, 0.1), (2, 6, 0.1)])
    upcoming_df = make_df(
        spark, schema, [(1, 0, 0.1 + 1e-12), (1, 6, 0.1), (3, 10, 0.6)]
    )
    assert_rows_equal(
        drift.compute_feature_drift(
            upcoming_df,
            drift.compute_training_profile(train_df, feature_cols),
            feature_cols,
            ["league_id"],
        ),
        [
            (1, "pts", 2, 4.0, 2.0, 2, 3.0, 1, 1, -0.5),
            (1, "rate", 2, 0.1, 0.0, 2, 0.1, 0, 0, 0.0),
            (3, "pts", 2, 4.0, 2.0, 1, 10.0, 0, 1, 3.0),
            (3, "rate", 2, 0.1, 0.0, 1, 0.6, 0, 1, 0.5),
        ],
    )
    no_baseline_df = drift.compute_feature_drift(
        upcoming_df,
        drift.compute_training_profile(train_df.limit(0), ["pts"]),
        ["pts"],
        [],
    )
    assert_rows_equal(
        no_baseline_df, [("pts", 0, None, None, 3, 16 / 3, 1, None, None)]
    )
