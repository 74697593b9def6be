"""Team statistics aggregated from games, box scores and players."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchframe.columns import TEAM_MEASURES, home_away_columns
from matchframe.functions.numbers import finite_or_zero, safe_divide
from matchframe.operators.cleaning import is_goalie
from matchframe.operators.form import build_team_game_log

POINTS_PER_WIN = 2
_BOXSCORE_INPUTS = ["shots", "powerplay_goals", "powerplay_opportunities"]

# Additive per-game counts for a team. Every season statistic is derived from their sums, so they can
# be aggregated at any grain: per season, as running totals or as streaming corrections.
RECORD_COUNT_COLUMNS = [
    "games_played",
    "wins",
    "losses",
    "ot_losses",
    "goals_for",
    "goals_against",
]
COUNT_COLUMNS = [
    *RECORD_COUNT_COLUMNS,
    "boxscores",
    *_BOXSCORE_INPUTS,
    *[f"opponent_{name}" for name in _BOXSCORE_INPUTS],
]


def with_record_counts(game_log: DataFrame) -> DataFrame:
    """Add :data:`RECORD_COUNT_COLUMNS` to the game log. Ties count as ``ot_losses``, the one-point result."""
    outcomes = {"wins": 1.0, "losses": 0.0, "ot_losses": 0.5}
    return game_log.withColumns(
        {
            "games_played": F.lit(1).cast("bigint"),
            **{
                name: (F.col("win") == value).cast("bigint")
                for name, value in outcomes.items()
            },
            "goals_for": F.col("team_score"),
            "goals_against": F.col("opponent_score"),
        }
    )


def standings_points() -> Column:
    return POINTS_PER_WIN * F.col("wins") + F.col("ot_losses")


def build_game_log_with_counts(games: DataFrame, boxscores: DataFrame) -> DataFrame:
    """Build the game log with all :data:`COUNT_COLUMNS`. Box score counts are null for games without a box score."""
    boxscore_counts = boxscores.select(
        "game_id",
        F.lit(1).cast("bigint").alias("boxscores"),
        *home_away_columns(_BOXSCORE_INPUTS),
    )
    return with_record_counts(
        build_team_game_log(
            games.join(boxscore_counts, "game_id", "left"), _BOXSCORE_INPUTS
        )
    )


def with_season_stats(totals: DataFrame) -> DataFrame:
    """Derive season statistics from aggregated counts. A statistic with no underlying data is null."""

    def compute_powerplay_pct(prefix: str) -> Column:
        rate = 100 * safe_divide(
            F.col(f"{prefix}powerplay_goals"), F.col(f"{prefix}powerplay_opportunities")
        )
        return F.when(F.col("boxscores") > 0, rate)

    return totals.withColumns(
        {
            "pts": standings_points(),
            "goals_per_game": F.try_divide("goals_for", "games_played"),
            "goals_against_per_game": F.try_divide("goals_against", "games_played"),
            "powerplay_pct": compute_powerplay_pct(""),
            "penalty_kill_pct": 100 - compute_powerplay_pct("opponent_"),
            "shots_per_game": F.try_divide("shots", "boxscores"),
            "shots_allowed": F.try_divide("opponent_shots", "boxscores"),
        }
    )


def aggregate_team_seasons(games: DataFrame, boxscores: DataFrame) -> DataFrame:
    """Compute each team's eleven season statistics from completed games and cleaned box scores."""
    totals = (
        build_game_log_with_counts(games, boxscores)
        .groupBy("team_id", "season")
        .agg(*[F.sum(name).alias(name) for name in COUNT_COLUMNS])
    )
    return with_season_stats(totals).select("team_id", "season", *TEAM_MEASURES)


def aggregate_rosters(players: DataFrame) -> DataFrame:
    """Aggregate player counts, skater scoring and games-weighted goalie save percentage per team and season."""
    goalie_games = F.when(is_goalie() & (F.col("games") > 0), F.col("games"))
    skater_totals = [
        F.coalesce(F.sum(F.when(~is_goalie(), F.col(name))), F.lit(0)).alias(
            f"roster_{name}"
        )
        for name in ("goals", "assists", "points")
    ]
    return players.groupBy("team_id", "season").agg(
        F.count_if(~is_goalie()).alias("skaters"),
        F.count_if(is_goalie()).alias("goalies"),
        *skater_totals,
        (F.sum(finite_or_zero("save_pct") * goalie_games) / F.sum(goalie_games)).alias(
            "save_pct"
        ),
    )
