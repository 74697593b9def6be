from matchframe.operators import reports
from tests.builders import SEASON, day, make_df, timestamp_at_hour
from tests.compare import assert_rows_equal

TEAMS = [{"team_id": 1, "team_name": "Otters", "team_abbrev": "OTT"}, {"team_id": 2}]


def test_report_lines_label_unknown_teams_and_round_half_to_even(spark):
    forecasts = [
        (1, "forest", timestamp_at_hour(0), 1, day(2), 1, 2, 0.5, 2.85, 2.96),
        (2, "forest", timestamp_at_hour(0), 1, day(1), 7, None, 0.4375, None, 1.0),
        (3, "forest", timestamp_at_hour(0), 1, day(0), 1, 2, 0.9, 3.0, 1.0),
        (3, "forest", timestamp_at_hour(1), 1, day(0), 1, 2, 1.2, 3.0, 1.0),
    ]
    picks_df = reports.with_picks(
        reports.get_valid_forecasts(make_df(spark, "game_forecasts", forecasts))
    )
    report_df = reports.with_report_lines(
        picks_df, make_df(spark, "teams", TEAMS), by=["model_name"]
    )
    assert_rows_equal(
        report_df.select(
            "line_no", "matchup", "score_line", "winner_line", "total_line"
        ),
        [
            (1, "TBD @ Team 7", None, "TBD (56.2% probability)", None),
            (
                2,
                "Team 2 @ Otters",
                "Team 2 3.0 - 2.8 Otters",
                "Otters (50.0% probability)",
                "5.8 goals",
            ),
        ],
    )


def test_away_team_is_favourite_at_even_odds(spark):
    scored_df = make_df(
        spark,
        "game_forecasts",
        [{"home_team_id": 1, "away_team_id": 2, "win_probability": 0.5}],
    )
    report_df = reports.build_favourite_report(
        scored_df, make_df(spark, "teams", TEAMS)
    )
    assert_rows_equal(
        report_df.select("predicted_winner", "win_probability_text"),
        [("Team 2", "50.00%")],
    )


def test_series_label_can_list_winner_score_first(spark):
    series_df = make_df(
        spark, "playoff_brackets", [(1, SEASON, 1, "E1", 1, 2, 2, 4, 2, True)]
    )
    teams_df = make_df(spark, "teams", TEAMS)
    assert_rows_equal(
        reports.with_series_labels(series_df, teams_df).select("label"),
        [("Team 2 defeats Otters, 2-4",)],
    )
    assert_rows_equal(
        reports.with_series_labels(series_df, teams_df, winner_first=True).select(
            "short_label"
        ),
        [("T2 defeats OTT, 4-2",)],
    )
