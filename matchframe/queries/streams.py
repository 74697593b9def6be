"""Streaming queries that run once over all files available in the input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from matchframe.operators.seasons import choose_season
from matchframe.queries.defaults import AS_OF
from matchframe.queries.features import season_figures, team_profiles
from matchframe.queries.predictions import saved_models
from matchframe.sources.dataset import read_table, stream_table
from matchframe.sources.workspace import Workspace, materialize
from matchframe.streaming.ingest import LiveGames
from matchframe.streaming.predictions import LivePredictions
from matchframe.streaming.results import LiveAccuracy, LiveForm, LiveStandings
from matchframe.streaming.runner import await_all
from matchframe.streaming.scoring import LiveScoringTable


def stream_response_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the API response stream and return the completed games with their box scores."""
    live_games = LiveGames(Workspace.fresh(spark, "stream"))
    await_all(*live_games.start(stream_table(spark, data_dir, "api_responses")))
    return live_games.read()


def stream_team_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's form over its last ten games from the results stream."""
    live_form = LiveForm(Workspace.fresh(spark, "stream"))
    await_all(live_form.start(stream_table(spark, data_dir, "game_schedule")))
    return live_form.read()


def stream_team_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the standings for each league and season from the results stream."""
    live_standings = LiveStandings(Workspace.fresh(spark, "stream"))
    await_all(live_standings.start(stream_table(spark, data_dir, "game_schedule")))
    return live_standings.read()


def stream_forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's weekly accuracy from the forecast and results streams."""
    live_accuracy = LiveAccuracy(Workspace.fresh(spark, "stream"))
    await_all(
        live_accuracy.start(
            stream_table(spark, data_dir, "game_forecasts"),
            stream_table(spark, data_dir, "game_schedule"),
        )
    )
    return live_accuracy.read()


def stream_scoring_table(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, days_ahead: int = 7
) -> DataFrame:
    """Return upcoming games with their features, deriving both games and team form from the schedule stream."""
    live_scoring_table = LiveScoringTable(Workspace.fresh(spark, "stream"))
    await_all(
        live_scoring_table.start(
            stream_table(spark, data_dir, "game_schedule"), lambda: as_of
        )
    )
    return live_scoring_table.read(season_figures(spark, data_dir), as_of, days_ahead)


def refresh_predictions_stream(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Refresh the upcoming week's predictions from the schedule stream and return them."""
    season = choose_season(read_table(spark, data_dir, "team_stats"))
    profiles = materialize(team_profiles(spark, data_dir, season, as_of))
    live_predictions = LivePredictions(Workspace.fresh(spark, "stream"))
    schedule = stream_table(spark, data_dir, "game_schedule")
    live_predictions.run(
        schedule, lambda: profiles, saved_models(spark, data_dir), lambda: as_of
    )
    return live_predictions.read()
