"""Cleaned views of the raw tables, and data quality checks."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from matchframe.operators import audits, cleaning, seasons
from matchframe.plans import preprocess
from matchframe.queries.defaults import AS_OF
from matchframe.sources.dataset import read_table, read_tables
from matchframe.sources.workspace import Workspace


def clean_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per completed game with numeric scores and its outcome. Invalid results are quarantined."""
    return preprocess.screen_results(
        Workspace.fresh(spark, "clean"), read_table(spark, data_dir, "game_schedule")
    )


def upcoming_games(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, days_ahead: int = 7
) -> DataFrame:
    """Return the unfinished games scheduled from ``as_of`` to ``days_ahead`` days later."""
    games = cleaning.get_upcoming_games(
        read_table(spark, data_dir, "game_schedule"), as_of, days_ahead
    )
    return games.drop("home_score", "away_score", "fetched_at")


def boxscore_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game's latest box score with shooting and power-play rates."""
    return cleaning.compute_boxscore_rates(read_table(spark, data_dir, "game_stats"))


def team_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's latest season stats with win and points percentages."""
    return cleaning.compute_team_rates(read_table(spark, data_dir, "team_stats"))


def skater_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each skater's latest season stats with points per game."""
    return cleaning.get_skater_stats(
        cleaning.get_latest_player_stats(read_table(spark, data_dir, "player_stats"))
    )


def goalie_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each goalie's latest season stats with win rate."""
    return cleaning.get_goalie_stats(
        cleaning.get_latest_player_stats(read_table(spark, data_dir, "player_stats"))
    )


def season_of_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each game's season from its date, and flag whether it matches the season tag."""
    games = cleaning.get_latest_games(read_table(spark, data_dir, "game_schedule"))
    return seasons.check_season_tags(games.select("game_id", "game_date", "season"))


def raw_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate rows, superseded rows and orphaned keys for each raw table."""
    return audits.audit_keys(
        *read_tables(
            spark,
            data_dir,
            "game_schedule",
            "game_stats",
            "team_stats",
            "player_stats",
            "teams",
        )
    )


def boxscore_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the box scores to refetch: missing, orphaned, blank or inconsistent with the final score."""
    schedule, game_stats = read_tables(spark, data_dir, "game_schedule", "game_stats")
    return audits.find_boxscore_issues(
        cleaning.get_completed_games(schedule),
        cleaning.compute_boxscore_rates(game_stats),
    )


def approx_boxscore_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of each box-score measure per season, for drift detection."""
    schedule, game_stats = read_tables(spark, data_dir, "game_schedule", "game_stats")
    return audits.compute_boxscore_quantiles(
        cleaning.get_completed_games(schedule), cleaning.current_boxscores(game_stats)
    )


def approx_season_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct games, teams and players in the raw layer, per season and overall."""
    return audits.estimate_season_coverage(
        *read_tables(spark, data_dir, "game_schedule", "player_stats")
    )
