"""Builders for small test tables. All teams, players and results in the tests are synthetic."""

import json
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from matchframe.operators.skew import MIN_ROWS_SETTING
from matchframe.sources.schemas import INPUT_TABLES

SEASON = "20242025"
# Force large-data code paths on small tables: disable auto-broadcast joins and lower the hot key threshold.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "24",
    MIN_ROWS_SETTING: "8",
}


def day(offset: int) -> date:
    return date(2025, 1, 1) + timedelta(days=offset)


def timestamp_at_hour(offset: float) -> datetime:
    return datetime(2025, 1, 1, tzinfo=timezone.utc) + timedelta(hours=offset)


def game(
    game_id: int,
    home: int | None,
    away: int | None,
    home_score: object = 3,
    away_score: object = 2,
    **overrides,
) -> dict:
    """Build a raw schedule row. Defaults to a final game whose date is derived from its ID."""
    return {
        "game_id": game_id,
        "league_id": 1,
        "game_date": day(game_id % 1000),
        "home_team_id": home,
        "away_team_id": away,
        "home_score": None if home_score is None else str(home_score),
        "away_score": None if away_score is None else str(away_score),
        "status": "Final",
        "season": SEASON,
        "fetched_at": timestamp_at_hour(0),
        **overrides,
    }


def make_response(
    response_id: int, endpoint: str, payload: object, **overrides
) -> dict:
    """Build a raw API response row. The payload is serialized as JSON unless it is a string or None."""
    text = (
        payload if payload is None or isinstance(payload, str) else json.dumps(payload)
    )
    return {
        "response_id": response_id,
        "fetched_at": timestamp_at_hour(response_id),
        "endpoint": endpoint,
        "league_id": 1,
        "season": SEASON,
        "payload": text,
        **overrides,
    }


def make_schedule_entry(
    game_id: object, home_score: object = 3, status: str = "Final"
) -> dict:
    """Build a game entry for a schedule payload."""
    teams = {
        "home": {"team": {"id": 1}, "score": home_score},
        "away": {"team": {"id": 2}, "score": 2},
    }
    return {"gamePk": game_id, "teams": teams, "status": {"abstractGameState": status}}


def make_schedule_response(
    response_id: int, *games: dict, on: str = "2025-03-02", **overrides
) -> dict:
    return make_response(
        response_id, "schedule", {"dates": [{"date": on, "games": games}]}, **overrides
    )


def make_boxscore_response(
    response_id: int, game_id: int | None, home_stats: dict, **overrides
) -> dict:
    payload = {"teams": {"home": {"teamStats": {"teamSkaterStats": home_stats}}}}
    return make_response(response_id, "boxscore", payload, game_id=game_id, **overrides)


def make_arrow_table(schema: str, rows: Sequence[dict | tuple]) -> pa.Table:
    """Build an Arrow table. ``schema`` is a DDL string or an input table name; missing dict keys become null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(INPUT_TABLES.get(schema, schema)))
    return pa.Table.from_pylist(
        [
            row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
            for row in rows
        ],
        arrow_schema,
    )


def make_df(
    spark: SparkSession, schema: str, rows: Sequence[dict | tuple] = ()
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def append_input_file(data_dir: Path, name: str, rows: Sequence[dict | tuple]) -> None:
    """Append a Parquet file to an input table."""
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(name, rows),
        table_dir / f"part-{len(list(table_dir.iterdir())):04}.parquet",
    )


@contextmanager
def settings(spark: SparkSession, overrides: dict[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed."""
