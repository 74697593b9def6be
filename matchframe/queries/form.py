"""Team history queries: game logs, recent form and season aggregates."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchframe.columns import FIXTURE_COLUMNS, FORM_MEASURES, home_away_columns
from matchframe.functions.dates import timestamp_literal
from matchframe.operators import cleaning, features, form, rollups
from matchframe.plans import preprocess
from matchframe.queries.defaults import AS_OF, FORM_BUILT_AT
from matchframe.sources.dataset import read_table
from matchframe.sources.workspace import Workspace


def _games(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.get_completed_games(read_table(spark, data_dir, "game_schedule"))


def team_game_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return two rows per completed game, one for each team."""
    return form.build_team_game_log(_games(spark, data_dir)).select(
        "game_id",
        "team_id",
        "league_id",
        "season",
        "game_date",
        "is_home",
        "opponent_id",
        "team_score",
        "opponent_score",
        "win",
    )


def season_participants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the teams that played in each league and season."""
    return form.get_season_participants(_games(spark, data_dir))


def rolling_form(
    spark: SparkSession, data_dir: str, recent_games: int = form.RECENT_GAMES
) -> DataFrame:
    """Compute each team's rolling wins and mean goals within the season, as of each completed game."""
    return form.with_rolling_form(team_game_log(spark, data_dir), recent_games).select(
        "game_id",
        "team_id",
        "season",
        "game_date",
        "is_home",
        "games_in_window",
        *FORM_MEASURES
    )


def game_form(
    spark: SparkSession, data_dir: str, recent_games: int = form.RECENT_GAMES
) -> DataFrame:
    """Return each completed game with both teams' postgame form."""
    return features.compute_game_form(_games(spark, data_dir), recent_games).select(
        *FIXTURE_COLUMNS, "season", *home_away_columns(FORM_MEASURES)
    )


def rolling_boxscore_means(
    spark: SparkSession,
    data_dir: str,
    measures: Sequence[str] = ("shots", "hits", "pim", "faceoff_win_pct"),
    recent_games: int = 5,
) -> DataFrame:
    """Compute each team's rolling means of box score measures, with windows that span season boundaries."""
    boxscores = cleaning.current_boxscores(read_table(spark, data_dir, "game_stats"))
    return form.compute_rolling_means(
        _games(spark, data_dir).join(boxscores, "game_id", "left"),
        measures,
        recent_games,
    )


def latest_form(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    recent_games: int = form.RECENT_GAMES,
) -> DataFrame:
    """Compute each team's form over its most recent games up to ``as_of``, regardless of season."""
    return form.compute_latest_form(team_game_log(spark, data_dir), as_of, recent_games)


def incremental_form_update(
    spark: SparkSession, data_dir: str, since: datetime = FORM_BUILT_AT
) -> DataFrame:
    """Build the form table from rows fetched before ``since``, update it incrementally, and return the changes."""
    schedule = read_table(spark, data_dir, "game_schedule")
    workspace = Workspace.fresh(spark, "form")
    preprocess.write_form(
        workspace, schedule.filter(F.col("fetched_at") < timestamp_literal(since))
    )
    changes = preprocess.update_form(workspace, schedule, since)
    return changes.filter(F.col("change_type") != "rescore").drop(
        "old_season", *form.FORM_INPUTS
    )


def team_season_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each team's eleven season stats from its games instead of using the fetched stats."""
    boxscores = cleaning.compute_boxscore_rates(
        read_table(spark, data_dir, "game_stats")
    )
    return rollups.aggregate_team_seasons(_games(spark, data_dir), boxscores)


def roster_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate player stats into roster strength metrics per team and season."""
    return rollups.aggregate_rosters(
        cleaning.get_latest_player_stats(read_table(spark, data_dir, "player_stats"))
    )


def team_stats_as_of_game(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each completed game to both teams' latest official stats available before the game date."""
    return features.join_team_stats_as_of(
        _games(spark, data_dir), read_table(spark, data_dir, "team_stats")
    )
