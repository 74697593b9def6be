"""Feature queries: training and scoring tables, feature selection and preprocessing."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchframe.columns import (
    BOXSCORE_MEASURES,
    FIXTURE_COLUMNS,
    POSTGAME_FEATURES,
    home_away_columns,
)
from matchframe.models.scaling import Scaling
from matchframe.models.split import filter_training_games, with_split
from matchframe.operators import cleaning, encoding, feature_lists, features, rollups
from matchframe.operators.form import RECENT_GAMES
from matchframe.operators.seasons import choose_season
from matchframe.plans import predict, preprocess
from matchframe.queries.defaults import AS_OF, SEASON
from matchframe.sources.dataset import read_table, read_tables
from matchframe.sources.workspace import Workspace, materialize


def preprocess_model_data(
    spark: SparkSession, data_dir: str, recent_games: int = RECENT_GAMES
) -> DataFrame:
    """Write the processed layer and return its table of completed games with 56 postgame features."""
    workspace = Workspace.fresh(spark, "preprocess")
    preprocess.clean(
        workspace,
        {name: read_table(spark, data_dir, name) for name in preprocess.CLEANERS},
    )
    return preprocess.write_postgame_table(workspace, recent_games)


def postgame_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the same rows as :func:`preprocess_model_data` as a single lazy plan, without writing any tables."""
    schedule, game_stats, team_stats = read_tables(
        spark, data_dir, "game_schedule", "game_stats", "team_stats"
    )
    games = cleaning.get_completed_games(schedule)
    return features.build_postgame_table(
        games,
        cleaning.compute_boxscore_rates(game_stats),
        cleaning.compute_team_rates(team_stats),
    )


def pregame_features(
    spark: SparkSession, data_dir: str, recent_games: int = RECENT_GAMES
) -> DataFrame:
    """Return each completed game with its result and both teams' features, computed from pregame data only."""
    schedule, game_stats = read_tables(spark, data_dir, "game_schedule", "game_stats")
    return features.build_pregame_table(
        cleaning.get_completed_games(schedule),
        cleaning.compute_boxscore_rates(game_stats),
        recent_games,
    )


def season_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's stats for the latest season."""
    team_stats = read_table(spark, data_dir, "team_stats")
    return features.get_season_rates(
        cleaning.compute_team_rates(team_stats), choose_season(team_stats)
    )


def team_profiles(
    spark: SparkSession, data_dir: str, season: str | None, as_of: date = AS_OF
) -> DataFrame:
    """Return each team's stats for ``season`` and its form on ``as_of``."""
    schedule, team_stats = read_tables(spark, data_dir, "game_schedule", "team_stats")
    return features.build_team_profiles(
        cleaning.get_completed_games(schedule),
        cleaning.compute_team_rates(team_stats),
        season,
        as_of,
    )


def prediction_table(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    days_ahead: int = 7,
    fill: bool = True,
) -> DataFrame:
    """Return each upcoming game with both teams' latest season stats and current form."""
    schedule, team_stats = read_tables(spark, data_dir, "game_schedule", "team_stats")
    season = choose_season(team_stats)
    fixtures = cleaning.get_upcoming_games(schedule, as_of, days_ahead).select(
        *FIXTURE_COLUMNS, F.lit(season).cast("string").alias("season")
    )
    return features.build_scoring_table(
        fixtures, materialize(team_profiles(spark, data_dir, season, as_of)), fill
    )


def scoring_feature_audit(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, days_ahead: int = 7
) -> DataFrame:
    """Measure drift between the upcoming games and the training data, per league and feature."""
    return audit_coming_games(
        Workspace.fresh(spark, "audit"), data_dir, as_of, days_ahead
    )


def audit_coming_games(
    workspace: Workspace, data_dir: str, as_of: date, days_ahead: int
) -> DataFrame:
    """Run the same audit as :func:`scoring_feature_audit`, writing to the given workspace."""
    spark = workspace.spark
    schedule, team_stats = read_tables(spark, data_dir, "game_schedule", "team_stats")
    fixtures = cleaning.get_upcoming_games(schedule, as_of, days_ahead).select(
        *FIXTURE_COLUMNS, "league_id"
    )
    profiles = materialize(
        team_profiles(spark, data_dir, choose_season(team_stats), as_of)
    )
    games = features.build_scoring_table(fixtures, profiles)
    return predict.audit_features(workspace, pregame_features(spark, data_dir), games)


def relative_matchup_features(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    days: int = 7,
    season: str | None = SEASON,
) -> DataFrame:
    """Return team differentials and both teams' roster stats for games scheduled in the ``days`` days from ``as_of``."""
    schedule, team_stats, player_stats = read_tables(
        spark, data_dir, "game_schedule", "team_stats", "player_stats"
    )
    return features.build_relative_table(
        cleaning.get_upcoming_games(schedule, as_of, days - 1, status="Preview"),
        cleaning.compute_team_rates(team_stats),
        rollups.aggregate_rosters(cleaning.get_latest_player_stats(player_stats)),
        choose_season(team_stats, season),
    )


def head_to_head_features(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, days_ahead: int = 7
) -> DataFrame:
    """Return each completed and upcoming game with the teams' prior head-to-head record."""
    games = cleaning.get_latest_games(read_table(spark, data_dir, "game_schedule"))
    return features.compute_head_to_head(games, as_of, days_ahead)


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a training matrix from each model's latest feature list; save a report of selected and dropped features."""
    latest_lists = feature_lists.get_latest_feature_lists(
        read_table(spark, data_dir, "feature_lists")
    )
    selections = Workspace.fresh(spark, "features").save(
        "reports/feature_selection",
        feature_lists.select_features_per_model(latest_lists, POSTGAME_FEATURES),
    )
    return feature_lists.build_training_matrices(
        postgame_features(spark, data_dir), selections
    )


def align_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order the upcoming games' features to match each saved model's feature list, filling missing features with 0."""
    latest_lists = feature_lists.get_latest_feature_lists(
        read_table(spark, data_dir, "feature_lists")
    )
    return feature_lists.align_model_features(
        prediction_table(spark, data_dir), latest_lists
    )


def default_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return win and score model features for upcoming games, filling missing values with league averages."""
    latest_lists = feature_lists.get_latest_feature_lists(
        read_table(spark, data_dir, "feature_lists")
    )
    features_by_model = dict(
        latest_lists.filter(F.col("model_name").isin("win", "score")).collect()
    )
    fill_values = feature_lists.get_fill_values(
        features_by_model.get("win", []), features_by_model.get("score", [])
    )
    return feature_lists.get_features_with_defaults(
        prediction_table(spark, data_dir, fill=False), fill_values
    )


def one_hot_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each team's conference and division, and save the vocabulary for scoring."""
    teams = read_table(spark, data_dir, "teams")
    categorical_columns = encoding.get_categorical_columns(teams.columns)
    vocabulary = Workspace.fresh(spark, "features").save(
        "encoders/team_vocabulary", encoding.fit_vocabulary(teams, categorical_columns)
    )
    return encoding.one_hot_encode(teams, ["team_id"], categorical_columns, vocabulary)


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split completed games 80/20 into train and test sets, and assign each training game a cross-validation fold."""
    return with_split(
        cleaning.get_completed_games(
            read_table(spark, data_dir, "game_schedule")
        ).select("game_id")
    )


def _fit_scaling(games: DataFrame, names: list[str]) -> Scaling:
    scaling = Scaling.fit(filter_training_games(games), names)
    scaling.save(
        games.sparkSession,
        Workspace.fresh(games.sparkSession, "features").path("encoders/scaling.json"),
    )
    return scaling


def impute_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing box score values of completed games with the training set means, and save the means."""
    boxscores = cleaning.current_boxscores(read_table(spark, data_dir, "game_stats"))
    games = materialize(
        train_test_split(spark, data_dir)
        .select("game_id", "split")
        .join(boxscores, "game_id", "left")
    )
    return _fit_scaling(games, home_away_columns(BOXSCORE_MEASURES)).impute(games)


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each completed game's 56 features to z-scores using training set statistics, and save the statistics."""
    games = materialize(
        with_split(postgame_features(spark, data_dir)).selectExpr(
            "game_id", "split", "home_win", *POSTGAME_FEATURES
        )
    )
    scaling = _fit_scaling(games, POSTGAME_FEATURES)
    scaled = scaling.standardize(games)
    return scaled if scaling.rows else scaled.limit(0)
