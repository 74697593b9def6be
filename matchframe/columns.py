"""Column names and data types shared by tables, features and models."""

from collections.abc import Iterable

SIDES = ("home", "away")

BOXSCORE_MEASURES = {
    "goals": "bigint",
    "shots": "bigint",
    "hits": "bigint",
    "pim": "bigint",
    "powerplay_goals": "bigint",
    "powerplay_opportunities": "bigint",
    "faceoff_win_pct": "double",
    "blocks": "bigint",
    "giveaways": "bigint",
    "takeaways": "bigint",
}
TEAM_MEASURES = {
    "games_played": "bigint",
    "wins": "bigint",
    "losses": "bigint",
    "ot_losses": "bigint",
    "pts": "bigint",
    "goals_per_game": "double",
    "goals_against_per_game": "double",
    "powerplay_pct": "double",
    "penalty_kill_pct": "double",
    "shots_per_game": "double",
    "shots_allowed": "double",
}
SKATER_MEASURES = {
    "goals": "bigint",
    "assists": "bigint",
    "points": "bigint",
    "plus_minus": "bigint",
}
GOALIE_MEASURES = {
    "wins": "bigint",
    "losses": "bigint",
    "save_pct": "double",
    "goals_against_avg": "double",
}
TEAM_RATES = {**TEAM_MEASURES, "win_pct": "double", "points_pct": "double"}
FORM_MEASURES = {
    "last_n_wins": "double",
    "last_n_goals_scored": "double",
    "last_n_goals_conceded": "double",
}


def home_away_columns(names: Iterable[str]) -> list[str]:
    """Return all names prefixed with ``home_``, followed by all names prefixed with ``away_``."""
    names = list(names)
    return [f"{side}_{name}" for side in SIDES for name in names]


def home_away_types(measures: dict[str, str]) -> dict[str, str]:
    """Like :func:`home_away_columns`, but map each prefixed name to its data type."""
    return {
        f"{side}_{name}": data_type
        for side in SIDES
        for name, data_type in measures.items()
    }


FIXTURE_COLUMNS = ["game_id", "game_date", "home_team_id", "away_team_id"]
TARGETS = ["home_win", "home_score", "away_score"]
BOXSCORE_RATES = ["home_shot_pct", "away_shot_pct", "home_pp_pct", "away_pp_pct"]

# Features available before a game starts.
PREGAME_FEATURES = home_away_columns(TEAM_RATES) + home_away_columns(FORM_MEASURES)
# Pregame features plus the game's own box score.
POSTGAME_FEATURES = (
    PREGAME_FEATURES + home_away_columns(BOXSCORE_MEASURES) + BOXSCORE_RATES
)
