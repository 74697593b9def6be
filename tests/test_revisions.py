"""Test change detection between prediction runs."""

import pytest
from pyspark.sql import functions as F

from matchframe.operators.revisions import find_revisions
from matchframe.queries.forecasts import forecast_revisions
from matchframe.sources.constants import create_empty_df
from matchframe.sources.workspace import materialize
from matchframe.streaming.predictions import LivePredictions
from tests.builders import day, make_df, timestamp_at_hour, append_input_file, settings
from tests.compare import assert_rows_equal
from tests.work import measured_work


def make_forecast(
    game_id: int,
    run_day: int,
    probability: float | None,
    game_day: int = 9,
    **overrides,
) -> dict:
    run_fields = {
        "model_name": "forest",
        "league_id": 1,
        "run_ts": timestamp_at_hour(24 * run_day + 6),
    }
    game_fields = {
        "game_id": game_id,
        "game_date": day(game_day),
        "home_team_id": 1,
        "away_team_id": 2,
    }
    return {**run_fields, **game_fields, "win_probability": probability, **overrides}


def test_reports_each_change_type_without_duplicates(spark, tmp_path):
    first_run = [
        make_forecast(1, 0, 0.6, game_day=6),
        make_forecast(2, 0, 0.6, game_day=7),
    ]
    first_run += [make_forecast(game_id, 0, 0.5) for game_id in range(3, 10)]
    second_run = [
        make_forecast(3, 7, 0.1, game_day=10),
        make_forecast(4, 7, 0.5, away_team_id=None),
        make_forecast(5, 7, 0.49),
        make_forecast(6, 7, float("nan")),
        make_forecast(7, 7, 0.75),
        make_forecast(8, 7, 0.54),
        make_forecast(9, 7, 0.5),
        make_forecast(10, 7, None),
    ]
    # Another league's run falls between these two runs and must not affect their comparison.
    append_input_file(
        tmp_path,
        "game_forecasts",
        second_run + first_run + second_run + [make_forecast(11, 3, 0.5, league_id=2)],
    )
    changes_df = forecast_revisions(spark, str(tmp_path))
    assert_rows_equal(
        changes_df.filter(F.col("run_ts") < timestamp_at_hour(100))
        .groupBy("change")
        .count(),
        [("added", 10)],
    )
    assert_rows_equal(
        changes_df.filter(F.col("run_ts") > timestamp_at_hour(100))[
            "game_id", "change", "game_date", "win_probability"
        ],
        [
            (1, "expired", day(6), None),
            (2, "withdrawn", day(7), None),
            (3, "rescheduled", day(10), 0.1),
            (4, "rescheduled", day(9), 0.5),
            (5, "pick_changed", day(9), 0.49),
            (6, "pick_changed", day(9), None),
            (7, "odds_moved", day(9), 0.75),
            (10, "added", day(9), None),
        ],
    )


def test_live_changes_support_any_baseline_and_empty_latest_snapshot(spark, workspace):
    live = LivePredictions(workspace)

    def write_snapshot(batch_id: int, rows: list[dict]) -> None:
        snapshot = live._snapshot(batch_id, day(batch_id))
        snapshot.write(
            create_empty_df(spark, snapshot.schema).unionByName(
                make_df(spark, "game_forecasts", rows), True
            )
        )

    assert live.changes().collect() == []
    for batch_id, probability in enumerate([0.6, 0.63, 0.66]):
        write_snapshot(batch_id, [make_forecast(1, batch_id, probability)])
    assert live.changes().collect() == []
    assert_rows_equal(
        live.changes(since=(0, day(0)))["change", "win_probability_before"],
        [("odds_moved", 0.6)],
    )
    write_snapshot(3, [])
    assert_rows_equal(live.changes()["game_id", "change"], [(1, "withdrawn")])
    with pytest.raises(ValueError, match="no finished snapshot"):
        live.changes(since=(9, day(9)))


def test_large_forecast_series_is_distributed_across_tasks(spark, as_if_huge):
    df = spark.range(48_000).selectExpr(
        "1 AS league_id",
        "id % 2 AS run",
        "id div 2 AS game_id",
        "DATE'2025-01-09' AS game_date",
        "1 AS home_team_id",
        "2 AS away_team_id",
        "double(id % 2) AS win_probability",
    )
    df, runs_df = materialize(df), materialize(
        df.selectExpr("league_id", "run", "game_date AS as_of").distinct()
    )
    with settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ), measured_work(spark) as metrics:
        counts_df = (
            find_revisions(df, runs_df, "run", ["league_id"]).groupBy("change").count()
        )
        assert_rows_equal(counts_df, [("added", 24_000), ("pick_changed", 24_000)])
    assert metrics.largest_task < 48_000 / 4
