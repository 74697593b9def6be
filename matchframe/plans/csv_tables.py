"""CSV import and export of full tables, for spreadsheets and single-machine tools."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from matchframe.functions.dates import timestamp_literal
from matchframe.functions.numbers import parse_measure
from matchframe.session import run_concurrently
from matchframe.sources.constants import create_empty_df
from matchframe.sources.csv_files import read_csv, write_csv
from matchframe.sources.schemas import INPUT_TABLES, to_ddl
from matchframe.sources.workspace import Workspace

# Input table name -> per-league CSV file name, and column name -> CSV header name.
LEAGUE_FILES = {
    "teams": "teams.csv",
    "game_schedule": "schedule.csv",
    "game_stats": "game_stats.csv",
    "team_stats": "team_stats.csv",
    "player_stats": "player_stats.csv",
}
HEADER_NAMES = {"game_date": "date", "position_name": "position"}
PROCESSED_TABLES = [
    "schedule",
    "game_stats",
    "team_stats",
    "skaters",
    "goalies",
    "model_data",
]
# Spreadsheet row limit, excluding the header row.
MAX_SPREADSHEET_ROWS = 2**20 - 1


def read_league_file(
    spark: SparkSession, folder: str, name: str, league_id: int, fetched_at: datetime
) -> DataFrame:
    """Read a league's CSV file into its input table schema. Invalid IDs or dates raise; invalid measures become 0."""
    dtypes = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(INPUT_TABLES[name])
    }
    measure_dtypes = {
        column: dtype
        for column, dtype in dtypes.items()
        if dtype in ("bigint", "double") and not column.endswith("_id")
    }
    csv_dtypes = {
        HEADER_NAMES.get(column, column): (
            "string" if column in measure_dtypes else dtype
        )
        for column, dtype in dtypes.items()
    }
    df = read_csv(spark, f"{folder}/{LEAGUE_FILES[name]}", to_ddl(csv_dtypes)).toDF(
        *dtypes
    )
    parsed_measures = {
        column: F.when(F.isnotnull(column), parse_measure(F.col(column), dtype))
        for column, dtype in measure_dtypes.items()
    }
    metadata_columns = {
        "league_id": F.lit(league_id).cast("bigint"),
        "fetched_at": timestamp_literal(fetched_at),
    }
    return df.withColumns({**parsed_measures, **metadata_columns}).select(*dtypes)


def import_league(
    spark: SparkSession,
    folder: str,
    data_dir: str,
    league_id: int,
    fetched_at: datetime,
) -> None:
    """Create the input tables from one league's :data:`LEAGUE_FILES`. Raises if a table already exists."""
    tables = {
        name: read_league_file(spark, folder, name, league_id, fetched_at)
        for name in LEAGUE_FILES
    }
    tables["api_responses"] = create_empty_df(spark, INPUT_TABLES["api_responses"])
    run_concurrently(
        spark,
        lambda name: tables[name].write.parquet(f"{data_dir}/{name}.parquet"),
        tables,
    )


def export_processed(
    workspace: Workspace, max_plain_rows: float = MAX_SPREADSHEET_ROWS
) -> dict[str, DataFrame]:
    """Export the processed tables to ``exports/csv``, partitioned by season where applicable, and read them back.

    Tables with more than ``max_plain_rows`` rows are gzipped; DataFrame libraries can read these files directly.
    """

    def export_table(name: str) -> DataFrame:
        table = workspace.table(f"processed/{name}")
        path = workspace.path(f"exports/csv/{name}")
        df = table.read()
        write_csv(df, path, table.partition_by, gzip=df.count() > max_plain_rows)
        return read_csv(workspace.spark, path, table.schema, table.partition_by)

    return dict(
        zip(
            PROCESSED_TABLES,
            run_concurrently(workspace.spark, export_table, PROCESSED_TABLES),
        )
    )
