"""Tests for cleaning, form and feature tables against hand-computed results."""

import math

import pytest

from matchframe.columns import FORM_MEASURES, POSTGAME_FEATURES, PREGAME_FEATURES
from matchframe.models.scaling import Scaling
from matchframe.models.split import with_split
from matchframe.operators import cleaning, encoding, feature_lists, features, form
from matchframe.queries.features import pregame_features
from tests.builders import (
    SEASON,
    day,
    make_df,
    game,
    timestamp_at_hour,
    get_physical_plan,
)
from tests.compare import assert_rows_equal


def make_completed_games_df(spark, rows):
    return cleaning.get_completed_games(make_df(spark, "game_schedule", rows))


def test_latest_form_counts_a_tie_as_half_a_win(spark):
    games = make_completed_games_df(
        spark,
        [
            game(1, 1, 2, 3, 2),
            game(2, 3, 4, 1, 4),
            game(3, 2, 3, 5, 2),
            game(4, 4, 1, 3, 3),
            game(9, 1, 2),
        ],
    )
    assert_rows_equal(
        form.compute_latest_form(form.build_team_game_log(games), as_of=day(4)).select(
            "team_id", *FORM_MEASURES
        ),
        [
            (1, 1.5, 3.0, 2.5),
            (2, 1.0, 3.5, 2.5),
            (3, 0.0, 1.5, 4.5),
            (4, 1.5, 3.5, 2.0),
        ],
    )


def test_rolling_means_skip_missing_columns_and_nulls(spark):
    boxscores = make_df(
        spark,
        "game_id bigint, home_hits int, away_hits int",
        [(1, 10, 0), (3, 20, 0), (4, 40, 0)],
    )
    games = make_completed_games_df(
        spark, [game(game_id, 1, 2) for game_id in range(1, 5)]
    ).join(boxscores, "game_id", "left")
    means = form.compute_rolling_means(
        games, ["hits", "icings"], recent_games=2
    ).filter("team_id = 1")
    assert means.columns == ["game_id", "team_id", "game_date", "hits_last_2_avg"]
    assert_rows_equal(
        means.select("game_id", "hits_last_2_avg"),
        [(1, 10.0), (2, 10.0), (3, 20.0), (4, 30.0)],
    )
    with pytest.raises(ValueError):
        form.compute_rolling_means(games, ["hits"], recent_games=0)


def test_pregame_features_do_not_leak_current_or_future_results(spark):
    def build_features(third_game_score: int) -> dict:
        games = make_completed_games_df(
            spark,
            [
                game(game_id, 1, 2, third_game_score if game_id == 3 else 3)
                for game_id in range(1, 5)
            ],
        )
        boxscores = cleaning.compute_boxscore_rates(
            make_df(
                spark, "game_stats", [{"game_id": 3, "home_shots": third_game_score}]
            )
        )
        return {
            row[0]: row[1:]
            for row in features.build_pregame_table(games, boxscores)
            .select("game_id", *PREGAME_FEATURES)
            .collect()
        }

    win_features = build_features(9)
    loss_features = build_features(0)
    assert [
        win_features[game_id] == loss_features[game_id] for game_id in range(1, 5)
    ] == [True, True, True, False]


def test_pregame_features_shuffle_each_input_once_and_game_log_twice(spark, tiny_dir):
    assert (
        get_physical_plan(pregame_features(spark, tiny_dir)).count(
            "Exchange hashpartitioning"
        )
        == 4
    )


def test_postgame_features_for_single_game(spark):
    team_stats = [
        {
            "team_id": 1,
            "season": SEASON,
            "games_played": 82,
            "wins": 52,
            "pts": 112,
            "shots_allowed": math.nan,
        }
    ]
    postgame = features.build_postgame_table(
        make_completed_games_df(spark, [game(1, 1, 2, 3, 2)]),
        cleaning.compute_boxscore_rates(make_df(spark, "game_stats")),
        cleaning.compute_team_rates(make_df(spark, "team_stats", team_stats)),
    )
    assert (
        len(postgame.columns) == 66
        and feature_lists.get_candidate_features(postgame.columns) == POSTGAME_FEATURES
    )
    columns = [
        "home_win_pct",
        "home_points_pct",
        "home_shots_allowed",
        "away_pts",
        "home_last_n_wins",
        "away_last_n_goals_conceded",
    ]
    assert_rows_equal(
        postgame.select(columns), [(52 / 82, 112 / 164, 0.0, 0, 1.0, 3.0)]
    )


def test_feature_selection_is_case_sensitive_and_falls_back_to_defaults():
    selection = feature_lists.select_features(
        PREGAME_FEATURES, ["home_pts", "Home_Pts", "home_pts"]
    )
    assert selection == feature_lists.FeatureSelection(
        ["home_pts", "home_pts"], ["Home_Pts"], False
    )
    assert len(feature_lists.select_features(PREGAME_FEATURES, ["x"]).selected) == 22
    assert (
        len(
            feature_lists.select_features(
                PREGAME_FEATURES, [], feature_lists.DEFAULT_SCORE_FEATURES
            ).selected
        )
        == 26
    )


def test_fill_values_use_first_matching_rule():
    fill_values = feature_lists.get_fill_values(
        ["home_ot_losses", "away_last_n_wins", "home_shots_allowed"],
        ["home_shots_allowed", "away_shots_allowed", "home_pts"],
    )
    assert fill_values == {
        "home_ot_losses": 41,
        "away_last_n_wins": 2.5,
        "home_shots_allowed": 0,
        "away_shots_allowed": 30,
        "home_pts": 0,
    }


def test_one_hot_encode_sets_no_indicator_for_unseen_category(spark):
    schema = "id int, conference string"
    columns = ["conference", "division"]
    vocabulary = encoding.fit_vocabulary(
        make_df(spark, schema, [(1, "East"), (2, "West"), (3, "east")]), columns
    )
    teams = make_df(spark, schema, [(1, "West"), (2, "North"), (3, None)])
    encoded = encoding.one_hot_encode(teams, ["id"], columns, vocabulary)
    encoded = encoded.groupBy("id").pivot("indicator").agg({"is_set": "max"})
    assert encoded.columns == ["id", "conference_West", "conference_east"]
    assert_rows_equal(encoded, [(1, True, False), (2, False, False), (3, False, False)])


def test_scaling_handles_missing_and_constant_features(spark, tmp_path):
    df = make_df(
        spark,
        "a double, flat double, blank double",
        [(1.0, 0.1, None), (3.0, 0.1, math.nan), (math.inf, 0.1, None)],
    )
    scaling = Scaling.fit(df, df.columns)
    assert_rows_equal(
        scaling.impute(df), [(1.0, 0.1, 0.0, 1), (3.0, 0.1, 0.0, 1), (2.0, 0.1, 0.0, 2)]
    )
    assert_rows_equal(
        scaling.standardize(df),
        [(-(1.5**0.5), 0.0, 0.0), (1.5**0.5, 0.0, 0.0), (0.0, 0.0, 0.0)],
    )
    scaling.save(spark, str(tmp_path / "scaling.json"))
    assert Scaling.load(spark, str(tmp_path / "scaling.json")) == scaling


def test_split_supports_custom_test_share_and_fold_count(spark):
    games = spark.range(5000).toDF("game_id")
    fold_sizes = dict(
        with_split(games, test_share=0.4, folds=3).groupBy("fold").count().collect()
    )
    assert fold_sizes == pytest.approx({None: 2000, 0: 1000, 1: 1000, 2: 1000}, rel=0.1)
    with pytest.raises(ValueError):
        with_split(games, test_share=1.0)


def test_feature_lists_scale_to_many_models(spark):
    rows = [
        (i, f"model {i}", timestamp_at_hour(0), ["away_pts", None, "Home_Pts"])
        for i in range(1001)
    ]
    latest_lists = feature_lists.get_latest_feature_lists(
        make_df(spark, "feature_lists", rows)
    )
    games = make_df(
        spark,
        "game_id bigint, home_win double, home_pts bigint, away_pts bigint",
        [(1, 0.5, 10, 20)],
    )
    matrices = feature_lists.build_training_matrices(
        games,
        feature_lists.select_features_per_model(latest_lists, ["home_pts", "away_pts"]),
    )
    assert_rows_equal(matrices.drop("model_name"), [(1, False, 1, [20.0], 0.5)] * 1001)
    aligned = feature_lists.align_model_features(games, latest_lists).select(
        "feature_no", "feature_value", "is_absent"
    )
    assert_rows_equal(
        aligned, [(1, 20.0, False), (2, 0.0, True), (3, 0.0, True)] * 1001
    )


def test_head_to_head_counts_home_and_away_games_without_lookahead(spark):
    rows = [
        game(1, 1, 2, 4, 1),
        game(2, 2, 1, 2, 2),
        game(3, 1, 3),
        game(5, 1, 2, 0, 9),
        game(6, 2, 1, status="Live"),
    ]
    head_to_head = features.compute_head_to_head(
        cleaning.get_latest_games(make_df(spark, "game_schedule", rows)), as_of=day(4)
    )
    assert_rows_equal(
        head_to_head.drop("game_date", "home_team_id", "away_team_id"),
        [
            (1, False, 0, None, 0.0, 0.0, 0.0),
            (2, False, 1, day(1), 0.0, 1.0, 4.0),
            (3, False, 0, None, 0.0, 0.0, 0.0),
            (5, False, 2, day(2), 1.5, 3.0, 1.5),
            (6, True, 2, day(2), 0.5, 1.5, 3.0),
        ],
    )


def test_head_to_head_is_unchanged_when_hot_key_is_split_into_blocks(spark, as_if_huge):
    games = cleaning.get_latest_games(
        make_df(spark, "game_schedule", [game(i, 2, 1) for i in range(300)])
    )
    head_to_head = features.compute_head_to_head(games, day(400)).select(
        "game_id", "meetings", "last_meeting_date", "h2h_wins"
    )
    assert_rows_equal(
        head_to_head, [(i, i, day(i - 1) if i else None, float(i)) for i in range(300)]
    )
