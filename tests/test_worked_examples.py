"""Test queries against hand-computed results to catch bugs shared by a query and its SQL definition."""

from matchframe.queries import cleaning, forecasts, form, playoffs
from tests.builders import SEASON, day, game, timestamp_at_hour, append_input_file
from tests.compare import assert_rows_equal


def make_team_stats(team_id: int, season: str = SEASON, at: float = 0, **stats) -> dict:
    return {
        "team_id": team_id,
        "season": season,
        "fetched_at": timestamp_at_hour(at),
        **stats,
    }


def test_as_of_join_uses_only_same_season_stats_before_game_date(spark, tmp_path):
    latest_prior = make_team_stats(1, at=47.5, games_played=4, wins=3, pts=6)
    eligible = [
        make_team_stats(1, at=1, games_played=1, wins=1, pts=2),
        latest_prior,
        latest_prior,
        make_team_stats(3),
    ]
    ineligible = [
        make_team_stats(1, at=48, games_played=5, wins=3, pts=7),
        make_team_stats(2, "20232024", games_played=9, wins=9),
    ]
    append_input_file(tmp_path, "team_stats", eligible + ineligible)
    append_input_file(
        tmp_path,
        "game_schedule",
        [game(2, 1, 2), game(3, 3, 1), game(4, 1, 1), game(5, 1, 3, status="Live")],
    )
    columns = [
        f"{side}_{name}"
        for side in ("home", "away")
        for name in ("games_played", "pts", "win_pct")
    ]
    assert_rows_equal(
        form.team_stats_as_of_game(spark, str(tmp_path)).select("game_id", *columns),
        [(2, 4, 6, 0.75, None, None, None), (3, 0, 0, 0.0, 5, 7, 0.6)],
    )


def test_latest_season_fallback_applies_per_league_not_per_team(spark, tmp_path):
    leagues = {1: 10, 2: 10, 3: 20, 4: 20, 5: 30, 6: None}
    append_input_file(
        tmp_path,
        "teams",
        [{"team_id": team, "league_id": league} for team, league in leagues.items()],
    )
    current = [
        make_team_stats(1, wins=1),
        make_team_stats(1, at=1, games_played=3, wins=2, pts=4),
        make_team_stats(2, "20232024"),
    ]
    stale = [
        make_team_stats(3, "20232024", pts=8),
        make_team_stats(3, "unknown"),
        make_team_stats(4, "20222023"),
    ]
    append_input_file(
        tmp_path,
        "team_stats",
        [
            *current,
            *stale,
            make_team_stats(5, "2023"),
            make_team_stats(6),
            make_team_stats(7),
        ],
    )
    columns = [
        "team_id",
        "league_id",
        "season",
        "is_fallback",
        "games_played",
        "wins",
        "pts",
    ]
    assert_rows_equal(
        playoffs.resolve_season(spark, str(tmp_path)).select(columns),
        [(1, 10, SEASON, False, 3, 2, 4), (3, 20, "20232024", True, 0, 0, 8)],
    )


def test_key_audit_distinguishes_duplicates_superseded_rows_and_orphans(
    spark, tmp_path
):
    game_versions = [
        game(1, 1, 9),
        game(1, 1, 9),
        game(1, 1, 2, fetched_at=timestamp_at_hour(1)),
    ]
    append_input_file(tmp_path, "teams", [{"team_id": 1}, {"team_id": 2}])
    append_input_file(
        tmp_path, "game_schedule", [*game_versions, game(2, None, 2), game(3, 8, 9)]
    )
    append_input_file(
        tmp_path,
        "game_stats",
        [
            {"game_id": game_id, "fetched_at": timestamp_at_hour(hour)}
            for game_id, hour in [(1, 0), (7, 0), (7, 1)]
        ],
    )
    append_input_file(
        tmp_path,
        "team_stats",
        [
            make_team_stats(1),
            make_team_stats(1),
            make_team_stats(1),
            make_team_stats(9),
            make_team_stats(9, "20232024"),
        ],
    )
    append_input_file(tmp_path, "player_stats", [])
    count_columns = [
        "total_rows",
        "distinct_keys",
        "repeated_rows",
        "superseded_rows",
        "orphan_keys",
    ]
    assert_rows_equal(
        cleaning.raw_key_audit(spark, str(tmp_path)).select(
            "table_name", *count_columns
        ),
        [
            ("game_schedule", 5, 3, 1, 1, 2),
            ("game_stats", 3, 2, 0, 1, 1),
            ("team_stats", 5, 3, 2, 0, 2),
            ("player_stats", 0, 0, 0, 0, 0),
        ],
    )


def test_daily_slate_lists_valid_forecasts_in_game_order(spark, tmp_path):
    append_input_file(
        tmp_path,
        "teams",
        [{"team_id": 1, "team_name": "Otters"}, {"team_id": 2, "team_name": "Herons"}],
    )
    append_input_file(
        tmp_path,
        "game_forecasts",
        [
            (10, "forest", timestamp_at_hour(0), 1, day(4), 1, 2, 0.5, 3.0, 2.0),
            (9, "forest", timestamp_at_hour(0), 1, day(4), 7, None, 0.2, 1.0, 2.0),
            (11, "forest", timestamp_at_hour(0), 1, day(4), 1, 2, 0.8, 3.0, 2.0),
            (12, "forest", timestamp_at_hour(0), 1, day(1), 2, 1, 0.9, 3.0, 2.0),
            (12, "forest", timestamp_at_hour(1), 1, day(6), 2, 1, 0.1, 1.0, 2.0),
            (13, "forest", timestamp_at_hour(0), 1, day(2), 2, 1, 1.5, 3.0, 2.0),
            (12, "logistic", timestamp_at_hour(0), 1, day(6), 2, 1, 0.6, None, None),
        ],
    )
    columns = ["model_name", "game_date", "day_no", "games", "home_picks", "matchups"]
    assert_rows_equal(
        forecasts.daily_slate(spark, str(tmp_path)).select(columns),
        [
            (
                "forest",
                day(4),
                1,
                3,
                2,
                "TBD @ Team 7; Herons @ Otters; Herons @ Otters",
            ),
            ("forest", day(6), 2, 1, 0, "Otters @ Herons"),
            ("logistic", day(6), 1, 1, 1, "Otters @ Herons"),
        ],
    )
