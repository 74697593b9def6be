"""Deduplicate and type append-only raw tables into the latest record per game, team and player."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchframe.columns import (
    BOXSCORE_MEASURES,
    GOALIE_MEASURES,
    SIDES,
    SKATER_MEASURES,
    TEAM_MEASURES,
    home_away_types,
)
from matchframe.functions.numbers import finite_or_null, parse_measure, safe_divide
from matchframe.operators.versions import get_latest_records


def is_final() -> Column:
    """Return true if the game status is exactly ``Final``. A null status evaluates to false."""
    return F.col("status").eqNullSafe("Final")


def is_playable() -> Column:
    """Return true if the game has a date and two distinct teams. Never evaluates to null."""
    return F.col("game_date").isNotNull() & (
        F.col("home_team_id") != F.col("away_team_id")
    ).eqNullSafe(True)


def is_goalie() -> Column:
    """Return true if the player is a goalie. Players with an unknown position are treated as skaters."""
    return F.col("position_type").eqNullSafe("Goalie")


def home_win() -> Column:
    """Return 1 for a home win, 0 for a home loss and 0.5 for a tie."""
    home_score = F.col("home_score")
    away_score = F.col("away_score")
    return (
        F.when(home_score > away_score, 1.0)
        .when(home_score < away_score, 0.0)
        .otherwise(0.5)
    )


def parse_scores(schedule: DataFrame) -> DataFrame:
    """Parse string score columns as numbers, defaulting to 0 for unparseable values."""
    string_columns = [
        name
        for name, dtype in schedule.dtypes
        if name in ("home_score", "away_score") and dtype == "string"
    ]
    return schedule.withColumns(
        {name: parse_measure(F.col(name)) for name in string_columns}
    )


def fill_missing_with_zero(df: DataFrame, measure_types: dict[str, str]) -> DataFrame:
    """Replace null, NaN and infinite measures with 0."""
    finite_exprs = {
        name: finite_or_null(name)
        for name, dtype in measure_types.items()
        if dtype == "double"
    }
    return df.withColumns(finite_exprs).fillna(0, list(measure_types))


def get_latest_games(schedule: DataFrame) -> DataFrame:
    """Return the latest record for each game, regardless of status, with numeric scores."""
    return parse_scores(get_latest_records(schedule, ["game_id"]))


def get_valid_results(games: DataFrame) -> DataFrame:
    """Filter :func:`get_latest_games` output to final, playable games and add outcome columns."""
    home_score = F.col("home_score")
    away_score = F.col("away_score")
    outcome_exprs = {
        "total_score": home_score + away_score,
        "score_diff": home_score - away_score,
        "home_win": home_win(),
    }
    return (
        games.filter(is_final() & is_playable())
        .drop("fetched_at")
        .withColumns(outcome_exprs)
    )


def get_invalid_results(games: DataFrame) -> DataFrame:
    """Return the final games rejected by :func:`get_valid_results`, with a ``reason`` column."""
    reason = (
        F.when(F.isnull("game_date"), "no_date")
        .when(F.isnull("home_team_id") | F.isnull("away_team_id"), "no_team")
        .otherwise("same_team")
    )
    return games.filter(is_final() & ~is_playable()).withColumn("reason", reason)


def get_completed_games(schedule: DataFrame) -> DataFrame:
    """Return one row per completed game in a raw schedule, ignoring superseded records even if they are final."""
    return get_valid_results(get_latest_games(schedule))


def is_upcoming(as_of: date, days_ahead: int = 7, status: str | None = None) -> Column:
    """Match playable games from ``as_of`` through ``days_ahead`` days later with ``status`` (default: not final)."""
    in_horizon = F.col("game_date").between(as_of, as_of + timedelta(days=days_ahead))
    return (
        in_horizon
        & is_playable()
        & (F.col("status") == status if status else ~is_final())
    )


def get_upcoming_games(
    schedule: DataFrame, as_of: date, days_ahead: int = 7, status: str | None = None
) -> DataFrame:
    """Return the games in a raw schedule whose latest record satisfies :func:`is_upcoming`."""
    upcoming_filter = is_upcoming(as_of, days_ahead, status)
    # Only a later fetch can supersede a matching row, so skip earlier fetches to avoid shuffling years of history.
    min_fetched_at = schedule.filter(upcoming_filter).agg(F.min("fetched_at")).scalar()
    games = get_latest_games(
        schedule.filter(F.col("fetched_at") >= min_fetched_at)
    ).filter(upcoming_filter)
    return games.withColumn("days_ahead", F.datediff("game_date", F.lit(as_of)))


def current_boxscores(game_stats: DataFrame) -> DataFrame:
    """Return the twenty measures of each game's latest box score, with missing or non-finite values as null."""
    measure_types = home_away_types(BOXSCORE_MEASURES)
    latest = get_latest_records(game_stats, ["game_id"]).select(
        "game_id", *measure_types
    )
    return latest.withColumns(
        {
            name: finite_or_null(name)
            for name, dtype in measure_types.items()
            if dtype == "double"
        }
    )


def compute_boxscore_rates(game_stats: DataFrame) -> DataFrame:
    """Return each game's zero-filled box score with home and away shooting and power-play rates as fractions."""
    rate_inputs = {
        "shot_pct": ("goals", "shots"),
        "pp_pct": ("powerplay_goals", "powerplay_opportunities"),
    }
    # Fill game_id before deduplicating, or Spark loses track of the partitioning and a later join reshuffles.
    boxscores = current_boxscores(game_stats.fillna(0, ["game_id"]))
    return boxscores.fillna(0, list(home_away_types(BOXSCORE_MEASURES))).withColumns(
        {
            f"{side}_{rate}": safe_divide(
                F.col(f"{side}_{numerator}"), F.col(f"{side}_{denominator}")
            )
            for rate, (numerator, denominator) in rate_inputs.items()
            for side in SIDES
        }
    )


def with_record_rates(team_stats: DataFrame) -> DataFrame:
    """Add ``win_pct`` and ``points_pct``, the fractions of games won and of available points earned."""
    games_played = F.col("games_played")
    return team_stats.withColumns(
        {
            "win_pct": safe_divide(F.col("wins"), games_played),
            "points_pct": safe_divide(F.col("pts"), games_played * 2.0),
        }
    )


def compute_team_rates(team_stats: DataFrame) -> DataFrame:
    """Return the latest stats per team and season, zero-filled, with win and points percentages."""
    latest = get_latest_records(team_stats, ["team_id", "season"]).select(
        "team_id", "season", *TEAM_MEASURES
    )
    return with_record_rates(fill_missing_with_zero(latest, TEAM_MEASURES))


def get_latest_player_stats(player_stats: DataFrame) -> DataFrame:
    """Return the latest stats per player and season. A traded player has one row per team."""
    return get_latest_records(player_stats, ["player_id", "team_id", "season"]).drop(
        "fetched_at"
    )


def get_skater_stats(players: DataFrame) -> DataFrame:
    """Filter :func:`get_latest_player_stats` output to skaters, zero-fill their stats and add points per game."""
    skaters = fill_missing_with_zero(
        players.filter(~is_goalie()), {"games": "bigint", **SKATER_MEASURES}
    )
    nan_to_null = {
        name: F.nanvl(name, F.lit(None))
        for name, dtype in GOALIE_MEASURES.items()
        if dtype == "double"
    }
    return skaters.withColumns(
        {**nan_to_null, "points_per_game": safe_divide(F.col("points"), F.col("games"))}
    )


def get_goalie_stats(players: DataFrame) -> DataFrame:
    """Filter :func:`get_latest_player_stats` output to goalies, zero-fill their stats and add win percentage."""
    goalies = fill_missing_with_zero(
        players.filter(is_goalie()), {"games": "bigint", **GOALIE_MEASURES}
    )
    return goalies.withColumn("win_pct", safe_divide(F.col("wins"), F.col("games")))
