"""Declared schemas of the input tables and of the workspace tables that jobs maintain."""

from matchframe.columns import (
    BOXSCORE_MEASURES,
    BOXSCORE_RATES,
    FORM_MEASURES,
    GOALIE_MEASURES,
    SKATER_MEASURES,
    TEAM_MEASURES,
    TEAM_RATES,
    home_away_types,
)


def to_ddl(columns: dict[str, str]) -> str:
    """Format column names and types as a DDL field list."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


_TEAM_ID_FIELDS = "home_team_id bigint, away_team_id bigint"
_SCORE_FIELDS = "home_score bigint, away_score bigint"
_OUTCOME_FIELDS = "total_score bigint, score_diff bigint, home_win double"
_SCHEDULE_ENTRY_FIELDS = (
    f"game_id bigint, league_id bigint, game_date date, {_TEAM_ID_FIELDS}"
)
_BOXSCORE_FIELDS = to_ddl(home_away_types(BOXSCORE_MEASURES))
_BOXSCORE_RATE_FIELDS = to_ddl(dict.fromkeys(BOXSCORE_RATES, "double"))
_PREGAME_FEATURE_FIELDS = (
    f"{to_ddl(home_away_types(TEAM_RATES))}, {to_ddl(home_away_types(FORM_MEASURES))}"
)
_ROSTER_ENTRY_FIELDS = (
    "player_id bigint, player_name string, team_id bigint, position_name string, position_type string, "
    "season string, position_code string"
)
_PLAYER_STAT_FIELDS = (
    f"games bigint, {to_ddl(SKATER_MEASURES)}, {to_ddl(GOALIE_MEASURES)}"
)
_PLAYER_FIELDS = f"{_ROSTER_ENTRY_FIELDS}, {_PLAYER_STAT_FIELDS}"

FIXTURE_SCHEMA = f"game_id bigint, game_date date, {_TEAM_ID_FIELDS}"
GAME_SCHEMA = f"{_SCHEDULE_ENTRY_FIELDS}, {_SCORE_FIELDS}, status string, venue string, season string"

INPUT_TABLES = {
    "teams": (
        "team_id bigint, league_id bigint, team_name string, team_abbrev string, conference string, "
        "division string, first_year int"
    ),
    "game_schedule": (
        f"{_SCHEDULE_ENTRY_FIELDS}, home_score string, away_score string, status string, venue string, season string, "
        "fetched_at timestamp"
    ),
    "game_stats": f"game_id bigint, {_BOXSCORE_FIELDS}, fetched_at timestamp",
    "team_stats": f"team_id bigint, season string, {to_ddl(TEAM_MEASURES)}, fetched_at timestamp",
    "player_stats": f"{_PLAYER_FIELDS}, fetched_at timestamp",
    "api_responses": (
        "response_id bigint, fetched_at timestamp, endpoint string, league_id bigint, season string, "
        "team_id bigint, game_id bigint, player_id bigint, payload string"
    ),
    "schedule_files": "file_id bigint, league_id bigint, file_name string, csv_text string",
    "game_forecasts": (
        f"game_id bigint, model_name string, run_ts timestamp, league_id bigint, game_date date, {_TEAM_ID_FIELDS}, "
        "win_probability double, predicted_home_score double, predicted_away_score double"
    ),
    "matchup_odds": f"{_TEAM_ID_FIELDS}, season string, win_probability double, fetched_at timestamp",
    "playoff_brackets": (
        f"league_id bigint, season string, round_no int, series_id string, {_TEAM_ID_FIELDS}, "
        "home_wins bigint, away_wins bigint, winner_id bigint, completed boolean"
    ),
    "feature_lists": "list_id bigint, model_name string, saved_at timestamp, features array<string>",
}

# Key columns of the five tables sourced from the league API.
TABLE_KEYS = {
    "teams": ["team_id"],
    "game_schedule": ["game_id"],
    "game_stats": ["game_id"],
    "team_stats": ["team_id", "season"],
    "player_stats": ["player_id", "team_id", "season"],
}

# Box scores have no season, so partition by month. A game's fetches are close in time, so a batch skips earlier years.
_FETCHED_BOXSCORES_TABLE = (
    f"{INPUT_TABLES['game_stats']}, league_id bigint, response_id bigint, fetched_month string",
    ("fetched_month",),
)
_FETCHED_GAME_SCHEMA = (
    f"{GAME_SCHEMA}, fetched_at timestamp, response_id bigint, date_no int, game_no int"
)

# Maps each workspace table to (schema, partition columns). Raw rows carry their source response ID and
# their position in that response, so that a later merge can determine which of two rows is newer.
WORKSPACE_TABLES = {
    "raw/teams": (
        f"{INPUT_TABLES['teams']}, fetched_at timestamp, response_id bigint, entry_no int",
        (),
    ),
    "raw/game_schedule": (_FETCHED_GAME_SCHEMA, ("season",)),
    "raw/game_stats": _FETCHED_BOXSCORES_TABLE,
    "raw/team_stats": (
        f"{INPUT_TABLES['team_stats']}, league_id bigint, response_id bigint",
        ("season",),
    ),
    "raw/player_stats": (
        f"{INPUT_TABLES['player_stats']}, league_id bigint, response_id bigint, entry_no int",
        ("season",),
    ),
    # The latest schedule entry for each game, including games in seasons that are not ingested.
    "landed/listings": (
        f"{_FETCHED_GAME_SCHEMA}, fetched_month string",
        ("fetched_month",),
    ),
    # Landed records that may depend on late-arriving data: a game result, a roster or a successful retry.
    "landed/boxscores": _FETCHED_BOXSCORES_TABLE,
    "landed/roster_entries": (
        f"{_ROSTER_ENTRY_FIELDS}, fetched_at timestamp, league_id bigint, response_id bigint, entry_no int",
        ("season",),
    ),
    "landed/player_figures": (
        f"player_id bigint, season string, has_figures boolean, {_PLAYER_STAT_FIELDS}, "
        "fetched_at timestamp, response_id bigint",
        ("season",),
    ),
    "landed/verdicts": (
        f"{INPUT_TABLES['api_responses']}, reason string, fetched_month string",
        ("fetched_month",),
    ),
    "landed/field_counts": (
        "endpoint string, path string, expected string, n_values bigint, n_read bigint, n_coerced bigint, "
        "n_missing bigint, n_unreadable bigint, example_response_id bigint, fetched_on string",
        ("fetched_on",),
    ),
    "quarantine/responses": (
        f"{INPUT_TABLES['api_responses']}, reason string, needs_refetch boolean, fetched_month string",
        ("fetched_month",),
    ),
    "processed/schedule": (f"{GAME_SCHEMA}, {_OUTCOME_FIELDS}", ("season",)),
    "processed/game_stats": (
        f"game_id bigint, {_BOXSCORE_FIELDS}, {_BOXSCORE_RATE_FIELDS}",
        (),
    ),
    "processed/team_stats": (
        f"team_id bigint, season string, {to_ddl(TEAM_RATES)}",
        ("season",),
    ),
    "processed/skaters": (f"{_PLAYER_FIELDS}, points_per_game double", ("season",)),
    "processed/goalies": (f"{_PLAYER_FIELDS}, win_pct double", ("season",)),
    "processed/model_data": (
        f"{FIXTURE_SCHEMA}, {_SCORE_FIELDS}, season string, {_OUTCOME_FIELDS}, {_PREGAME_FEATURE_FIELDS}, {_BOXSCORE_FIELDS}, {_BOXSCORE_RATE_FIELDS}",
        ("season",),
    ),
    "processed/pregame_features": (
        f"{FIXTURE_SCHEMA}, season string, {_SCORE_FIELDS}, home_win double, {_PREGAME_FEATURE_FIELDS}",
        ("season",),
    ),
    "processed/form": (
        f"game_id bigint, team_id bigint, season string, game_date date, {to_ddl(FORM_MEASURES)}, "
        "win double, team_score bigint, opponent_score bigint",
        ("season",),
    ),
    "playoffs/brackets": (INPUT_TABLES["playoff_brackets"], ("season",)),
    "playoffs/projection": (
        f"{INPUT_TABLES['playoff_brackets']}, p_home_hosts double, p_away_hosts double, home_win_probability double",
        ("season", "round_no"),
    ),
}
