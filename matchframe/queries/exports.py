"""Export queries. Each query reads back and returns the data it wrote."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchframe.columns import FIXTURE_COLUMNS, home_away_columns
from matchframe.functions.dates import format_file_timestamp
from matchframe.functions.numbers import finite_or_null
from matchframe.operators import cleaning, reports
from matchframe.operators.versions import union_batches
from matchframe.plans import csv_tables, preprocess
from matchframe.sources import schemas
from matchframe.sources.csv_files import read_csv, write_csv
from matchframe.sources.dataset import read_table, read_tables
from matchframe.sources.json_records import read_records, write_records
from matchframe.sources.snapshots import SnapshotStore
from matchframe.sources.workspace import Workspace


def export_schedule_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export completed games as CSV partitioned by season, for tools that don't read Parquet."""
    path = Workspace.fresh(spark, "export").path("processed/schedule_csv")
    write_csv(
        cleaning.get_completed_games(read_table(spark, data_dir, "game_schedule")),
        path,
        partition_by=["season"],
    )
    return read_csv(spark, path, schemas.GAME_SCHEMA, partition_by=["season"]).drop(
        "status"
    )


def teams_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the teams table as JSON records."""
    teams = read_table(spark, data_dir, "teams")
    path = Workspace.fresh(spark, "export").path("exports/teams")
    write_records(teams, path)
    return read_records(spark, path, teams.schema)


def latest_predictions_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the latest run per league and model as JSON records with team names."""
    forecasts, teams = read_tables(spark, data_dir, "game_forecasts", "teams")
    records = reports.with_team_names(reports.get_latest_runs(forecasts), teams).select(
        "league_id",
        "model_name",
        format_file_timestamp(F.col("run_ts")).alias("file_timestamp"),
        *FIXTURE_COLUMNS,
        *[
            finite_or_null(name).alias(name)
            for name in (
                "win_probability",
                "predicted_home_score",
                "predicted_away_score",
            )
        ],
        F.col("home_team_name").alias("home_team"),
        F.col("away_team_name").alias("away_team"),
        *home_away_columns(["team_abbrev"]),
    )
    path = Workspace.fresh(spark, "export").path("exports/latest_predictions")
    write_records(records, path)
    return read_records(spark, path, records.schema).drop("json_record")


def processed_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all six processed tables as CSV, read them back, and return their column and row counts."""
    workspace = Workspace.fresh(spark, "export")
    preprocess.clean(
        workspace,
        {name: read_table(spark, data_dir, name) for name in preprocess.CLEANERS},
    )
    preprocess.write_postgame_table(workspace)
    counts = {
        name: df.agg(
            F.lit(len(df.columns)).alias("column_count"),
            F.count("*").alias("row_count"),
        )
        for name, df in csv_tables.export_processed(workspace).items()
    }
    return union_batches(counts, "table_name")


def _save_run_snapshots(
    spark: SparkSession, forecasts: DataFrame, by: Sequence[str]
) -> SnapshotStore:
    path = Workspace.fresh(spark, "snapshots").path("forecasts")
    store = SnapshotStore(spark, path, schemas.INPUT_TABLES["game_forecasts"], by)
    store.write(forecasts)
    return store


def prediction_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot every model's runs, rewrite the latest run to simulate a retry, and return the run catalog."""
    forecasts = read_table(spark, data_dir, "game_forecasts").distinct()
    store = _save_run_snapshots(spark, forecasts, by=["model_name"])
    store.write(
        forecasts.filter(F.col("run_ts") == forecasts.agg(F.max("run_ts")).scalar())
    )
    return reports.build_run_catalog(store.read())


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot every run, and return the latest snapshot with its timestamp without scanning the others."""
    latest_df = _save_run_snapshots(
        spark, read_table(spark, data_dir, "game_forecasts").distinct(), by=[]
    ).read_latest()
    return latest_df.withColumn(
        "file_timestamp", format_file_timestamp(F.col("run_ts"))
    )
