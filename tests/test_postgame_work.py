"""Test shuffle volume when building the postgame feature table from synthetic games."""

from matchframe.operators import cleaning, features
from matchframe.operators.skew import MIN_ROWS_SETTING
from matchframe.sources.constants import create_literal_df, create_empty_df
from matchframe.sources.schemas import INPUT_TABLES
from matchframe.sources.workspace import materialize
from tests.builders import SEASON, settings
from tests.work import measured_work


def test_non_broadcast_team_stats_join_avoids_extra_games_shuffle(spark):
    games_df = spark.range(2000).selectExpr(
        "id AS game_id",
        "date_add(DATE '2025-01-01', int(id % 90)) AS game_date",
        f"'{SEASON}' AS season",
        *["id % 10 AS home_team_id", "10 + id % 7 AS away_team_id"],
        *["3L AS home_score", "2L AS away_score", "1D AS home_win"],
    )
    team_stats = [
        {"team_id": team, "season": SEASON, "pts": team} for team in range(1, 17)
    ]
    rates_df = materialize(
        cleaning.compute_team_rates(
            create_literal_df(spark, team_stats, INPUT_TABLES["team_stats"])
        )
    )
    boxscores_df = cleaning.compute_boxscore_rates(
        create_empty_df(spark, INPUT_TABLES["game_stats"])
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}), measured_work(
        spark
    ) as metrics:
        postgame_df = materialize(
            features.build_postgame_table(games_df, boxscores_df, rates_df)
        )
    assert (
        postgame_df.count()
        == postgame_df.filter(
            "home_pts = home_team_id AND away_pts = away_team_id"
        ).count()
        == 2000
    )
    # Each game's home and away rows are shuffled by team, then back by game.
    assert metrics.rows_shuffled < 4.2 * 2000


def test_boxscores_shuffle_once_and_multi_season_team_adds_no_shuffle(spark):
    games_df = spark.range(2000).selectExpr(
        "id AS game_id",
        "date_add(DATE '2025-01-01', int(id % 90)) AS game_date",
        "string(id % 40) AS season",
        *[
            "1L AS home_team_id",
            "2 + id % 7 AS away_team_id",
            "3L AS home_score",
            "2L AS away_score",
            "1D AS home_win",
        ],
    )
    team_stats = [
        {"team_id": 1, "season": str(season), "pts": season} for season in range(40)
    ]
    rates_df = materialize(
        cleaning.compute_team_rates(
            create_literal_df(spark, team_stats, INPUT_TABLES["team_stats"])
        )
    )
    shots_df = games_df.selectExpr("game_id", "game_id AS home_shots")
    game_stats_df = materialize(
        create_empty_df(spark, INPUT_TABLES["game_stats"]).unionByName(
            shots_df, allowMissingColumns=True
        )
    )
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1", MIN_ROWS_SETTING: "1000"}
    ):
        lazy_df = features.build_postgame_table(
            games_df, cleaning.compute_boxscore_rates(game_stats_df), rates_df
        )
        with measured_work(spark) as metrics:
            postgame_df = materialize(lazy_df)
    assert (
        postgame_df.count()
        == postgame_df.filter("home_pts = int(season) AND home_shots = game_id").count()
        == 2000
    )
    # Each game's home and away rows are shuffled by team, then back by game. Its box score is shuffled once.
    assert metrics.rows_shuffled < 5.2 * 2000
