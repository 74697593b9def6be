"""Forecast queries: publish stored forecasts as picks and reports, and evaluate them against results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchframe.functions.dates import to_utc_date
from matchframe.operators import cleaning, metrics, reports
from matchframe.operators.revisions import MIN_PROBABILITY_SHIFT, find_revisions
from matchframe.sources.dataset import read_table, read_tables
from matchframe.sources.workspace import Workspace, materialize

_MODEL_LEAGUE_KEY = ["model_name", "league_id"]


def _load_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.with_picks(
        reports.get_valid_forecasts(read_table(spark, data_dir, "game_forecasts"))
    )


def _load_forecasts_with_results(spark: SparkSession, data_dir: str) -> DataFrame:
    forecasts, schedule = read_tables(
        spark, data_dir, "game_forecasts", "game_schedule"
    )
    return metrics.with_results(
        reports.get_valid_forecasts(forecasts), cleaning.get_completed_games(schedule)
    )


def pick_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's latest forecast per game as a pick, with rounded scores and team names."""
    return reports.with_pick_names(
        _load_picks(spark, data_dir), read_table(spark, data_dir, "teams")
    ).select(
        "model_name",
        "game_id",
        "league_id",
        "game_date",
        "home_team_id",
        "away_team_id",
        *reports.PREDICTION_COLUMNS,
        "away_win_probability",
        "winner_probability",
        "home_team_name",
        "away_team_name",
        "winner_name",
    )


def prediction_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the picks as report lines, numbered in date order per model and league."""
    return reports.with_report_lines(
        _load_picks(spark, data_dir),
        read_table(spark, data_dir, "teams"),
        _MODEL_LEAGUE_KEY,
    ).select(
        "model_name",
        "game_id",
        "league_id",
        "game_date",
        "line_no",
        "matchup",
        "score_line",
        "winner_line",
        "total_line",
    )


def forecast_revisions(
    spark: SparkSession, data_dir: str, min_shift: float = MIN_PROBABILITY_SHIFT
) -> DataFrame:
    """Diff forecast runs per model and league: added, removed or rescheduled games, and changed picks and odds."""
    forecasts = read_table(spark, data_dir, "game_forecasts")
    runs = forecasts.select(
        *_MODEL_LEAGUE_KEY, "run_ts", to_utc_date(F.col("run_ts")).alias("as_of")
    ).distinct()
    return find_revisions(
        forecasts, materialize(runs), "run_ts", _MODEL_LEAGUE_KEY, min_shift
    )


def daily_slate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the picks into one row per model, league and day."""
    return reports.build_daily_slates(
        _load_picks(spark, data_dir),
        read_table(spark, data_dir, "teams"),
        _MODEL_LEAGUE_KEY,
    )


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the models by the exact ROC AUC of their forecasts and save the comparison report."""
    ranked = metrics.rank_models(
        metrics.win_metrics(
            _load_forecasts_with_results(spark, data_dir), ["model_name"]
        )
    )
    return Workspace.fresh(spark, "leaderboard").save(
        "reports/model_comparison", ranked
    )


def league_season_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five win metrics per model, league and season, with one row per metric."""
    group_columns = [*_MODEL_LEAGUE_KEY, "season"]
    return metrics.long_form(
        metrics.win_metrics(
            _load_forecasts_with_results(spark, data_dir), group_columns
        ),
        group_columns,
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each model's forecasts by actual and predicted outcome."""
    return metrics.confusion_matrix(
        _load_forecasts_with_results(spark, data_dir), ["model_name"]
    )


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's precision, recall and F1 for away wins and home wins, plus their averages."""
    return metrics.class_report(
        _load_forecasts_with_results(spark, data_dir), ["model_name"]
    )


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate ROC AUC per model and season to within 0.005, without sorting the forecasts."""
    return metrics.approximate_roc_auc(
        _load_forecasts_with_results(spark, data_dir), ["model_name", "season"]
    )


def score_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the score forecast error per model, season and side."""
    forecasts, schedule = read_tables(
        spark, data_dir, "game_forecasts", "game_schedule"
    )
    games = cleaning.get_completed_games(schedule).select(
        "game_id", "season", "home_score", "away_score"
    )
    return metrics.score_errors(
        reports.get_latest_forecasts(forecasts).join(games, "game_id"),
        ["model_name", "season"],
    )
