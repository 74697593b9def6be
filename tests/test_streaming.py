"""Test that streaming results match batch results regardless of arrival order, batch size or restarts."""

import random
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from matchframe.queries import definitions, features
from matchframe.sources.dataset import stream_table
from matchframe.sources.tables import Table
from matchframe.streaming.ingest import LiveGames
from matchframe.streaming.results import LiveAccuracy, LiveForm, LiveStandings
from matchframe.streaming.runner import StreamStorage, await_all
from matchframe.streaming.scoring import LiveScoringTable
from tests.builders import (
    SEASON,
    SimulatedJobFailure,
    make_boxscore_response,
    day,
    game,
    timestamp_at_hour,
    append_input_file,
    make_schedule_entry,
    make_response,
    make_schedule_response,
    settings,
)
from tests.compare import assert_rows_equal, diff_tables, connect_duckdb
from tests.work import measured_work


def assert_matches_reference_query(live, data_dir, query_name: str) -> None:
    expected = (
        connect_duckdb(str(data_dir)).sql(definitions.sql(query_name)).to_arrow_table()
    )
    assert diff_tables(live.read().toArrow(), expected) == ""


@pytest.mark.parametrize("stream, touched", [(LiveForm, 2), (LiveStandings, 1)])
def test_single_game_batch_rewrites_only_affected_buckets(
    spark, workspace, tmp_path, stream, touched
):
    def run_and_list_files(rows: list[dict]) -> set[Path]:
        append_input_file(tmp_path, "game_schedule", rows)
        await_all(
            stream(workspace).start(stream_table(spark, str(tmp_path), "game_schedule"))
        )
        return set(Path(workspace.root).glob("streams/*/table/bucket=*/*.parquet"))

    initial_files = run_and_list_files(
        [game(i, i, i + 100, league_id=i) for i in range(40)]
    )
    replaced_files = initial_files - run_and_list_files([game(50, 1, 101, league_id=1)])
    assert (
        0
        < len({file.parent for file in replaced_files})
        <= touched
        < len({file.parent for file in initial_files})
    )


def test_single_game_batch_avoids_full_state_scan(spark, workspace, tmp_path):
    num_games = 200_000

    def run_batch(rows: list[dict]) -> tuple[int, int, int]:
        append_input_file(tmp_path, "game_schedule", rows)
        with measured_work(spark) as metrics:
            await_all(
                query := LiveStandings(workspace).start(
                    stream_table(spark, str(tmp_path), "game_schedule")
                )
            )
        (state,) = query.lastProgress.stateOperators
        return state.numRowsTotal, state.numRowsUpdated, metrics.rows_read

    assert run_batch([game(game_id, 1, 2) for game_id in range(num_games)])[:2] == (
        num_games,
        num_games,
    )
    state_rows, updated_rows, rows_read = run_batch([game(num_games, 1, 2)])
    assert (state_rows, updated_rows) == (num_games + 1, 1) and rows_read < 100
    # A correction looks up the game's previous record, which requires reading at least one full Parquet page.
    state_rows, updated_rows, rows_read = run_batch(
        [game(77_777, 1, 2, 0, 1, fetched_at=timestamp_at_hour(1))]
    )
    assert (state_rows, updated_rows) == (
        num_games + 1,
        1,
    ) and rows_read < num_games / 8
    assert_rows_equal(
        LiveStandings(workspace).read().select("team_id", "wins"),
        [(1, num_games), (2, 1)],
    )


def test_bucket_count_is_fixed_at_first_start(spark, workspace):
    storage = StreamStorage(workspace, "standings")
    with settings(spark, {"spark.sql.shuffle.partitions": "500"}):
        assert storage.buckets() == 500
    assert storage.buckets() == 500
    with pytest.raises(ValueError, match="500 buckets"):
        LiveStandings(workspace, buckets=8)


def test_form_backfills_older_games_when_retractions_exhaust_reserve(
    spark, workspace, tmp_path
):
    append_input_file(
        tmp_path,
        "game_schedule",
        [game(i, 1, 2, i) for i in range(2, 30)] + [game(40, 3, 4)],
    )
    retractions = [
        game(i, 1, 2, status="Postponed", fetched_at=timestamp_at_hour(1))
        for i in [*range(15, 30), 40]
    ]
    append_input_file(tmp_path, "game_schedule", retractions + [game(1, 1, 2)])
    live = LiveForm(workspace, reserve=2)
    await_all(
        live.start(
            stream_table(spark, str(tmp_path), "game_schedule", files_per_batch=1)
        )
    )
    assert_rows_equal(
        live.read().filter("team_id <> 2"), [(1, 10, day(14), 10.0, 9.5, 2.0)]
    )


def test_batch_replay_after_failure_is_idempotent(
    spark, workspace, tmp_path, monkeypatch
):
    def run_stream() -> None:
        await_all(
            LiveStandings(workspace).start(
                stream_table(spark, str(tmp_path), "game_schedule")
            )
        )

    def fail_after_write(*args, rewrite=Table.rewrite):
        rewrite(*args)
        raise SimulatedJobFailure

    append_input_file(tmp_path, "game_schedule", [game(1, 1, 2, season="unknown")])
    run_stream()
    append_input_file(
        tmp_path,
        "game_schedule",
        [game(2, 1, 2), game(1, 1, 2, 2, 2, fetched_at=timestamp_at_hour(1))],
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Table, "rewrite", fail_after_write)
        run_stream()
    run_stream()
    assert_rows_equal(
        LiveStandings(workspace).read().select("season", "team_id", "pts", "standing"),
        [(SEASON, 1, 3, 1), (SEASON, 2, 1, 2)],
    )


class TestScoringTable:
    @pytest.fixture(autouse=True)
    def stream(self, spark, workspace, tmp_path):
        append_input_file(
            tmp_path,
            "team_stats",
            [
                {
                    "team_id": 1,
                    "season": SEASON,
                    "games_played": 4,
                    "fetched_at": timestamp_at_hour(0),
                }
            ],
        )
        self.spark, self.folder, self.live = (
            spark,
            tmp_path,
            LiveScoringTable(workspace),
        )

    def take_in(self, today: int, rows: list[dict]) -> None:
        if rows:
            append_input_file(self.folder, "game_schedule", rows)
        await_all(
            self.live.start(
                stream_table(self.spark, str(self.folder), "game_schedule"),
                lambda: day(today),
            )
        )

    def read(self, today: int):
        return self.live.read(
            features.season_figures(self.spark, str(self.folder)), day(today)
        ).drop("fetched_at")

    def test_matches_batch_table_across_corrections_and_dates(self):
        rng = random.Random(7)
        rows = [
            game(
                rng.randrange(120),
                *rng.choices([1, 1, 2, 3, 4], k=2),
                *rng.choices(range(5), k=2),
                game_date=day(rng.randrange(40)),
                status=rng.choice(["Final", "Final", "Preview", None]),
                fetched_at=timestamp_at_hour(hour),
            )
            for hour in rng.sample(range(300), 300)
        ]
        for today, batch, as_of in [(12, rows[:200], 15), (20, rows[170:], 20)]:
            self.take_in(today, batch)
            assert_rows_equal(
                self.read(as_of),
                features.prediction_table(self.spark, str(self.folder), day(as_of)),
            )
        with pytest.raises(ValueError, match="can't go back"):
            self.read(19)

    def test_future_dated_result_counts_once_from_game_date_unless_retracted(
        self, monkeypatch
    ):
        def fail_upsert(*args, **kwargs):
            raise SimulatedJobFailure

        # Fail between writing team form and upcoming games, then restart after a future-dated result's game date.
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(Table, "upsert", fail_upsert)
            self.take_in(
                1,
                [
                    game(1, 1, 2, 4),
                    game(3, 1, 2, 9),
                    game(8, 1, 2, 6),
                    game(9, 1, 2, status="Preview"),
                ],
            )
        self.take_in(
            5, [game(3, 1, 2, status="Postponed", fetched_at=timestamp_at_hour(1))]
        )
        for today, expected in {5: (9, 1.0, 4.0), 8: (9, 2.0, 5.0)}.items():
            assert_rows_equal(
                self.read(today)[
                    "game_id", "home_last_n_wins", "home_last_n_goals_scored"
                ],
                [expected],
            )

    def test_new_result_updates_features_without_scanning_history(self):
        history = [
            game(game_id, 1, 2, game_date=day(-1)) for game_id in range(10, 50_000)
        ]
        self.take_in(0, [*history, game(5, 1, 2, status="Preview")])
        with measured_work(self.spark) as metrics:
            self.take_in(1, [game(1, 1, 2, 0, 1)])
            assert_rows_equal(
                self.read(1)["game_id", "home_last_n_wins", "away_last_n_wins"],
                [(5, 9.0, 1.0)],
            )
        assert 0 < metrics.rows_read < 100


def test_forecasts_and_results_may_arrive_in_either_order(spark, workspace, tmp_path):
    def make_forecast(
        game_id: int, model: str, hour: int, win_prob: float | None
    ) -> dict:
        return {
            "game_id": game_id,
            "model_name": model,
            "run_ts": timestamp_at_hour(hour),
            "win_probability": win_prob,
        }

    batches = [
        (
            [
                make_forecast(1, "a", 0, 0.5),
                make_forecast(2, "a", 0, 0.9),
                make_forecast(2, "b", 0, 0.9),
            ],
            [game(2, 1, 2), game(3, 1, 2)],
        ),
        (
            [
                make_forecast(3, "a", 0, 0.1),
                make_forecast(2, "b", 1, None),
                make_forecast(1, "a", -1, 0.1),
            ],
            [
                game(1, 1, 2),
                game(2, 1, 2, game_date=day(20), fetched_at=timestamp_at_hour(1)),
            ],
        ),
    ]
    for forecasts, games in batches:
        append_input_file(tmp_path, "game_forecasts", forecasts)
        append_input_file(tmp_path, "game_schedule", games)
        live = LiveAccuracy(workspace)
        await_all(
            live.start(
                *[
                    stream_table(spark, str(tmp_path), name)
                    for name in ("game_forecasts", "game_schedule")
                ]
            )
        )
    assert_rows_equal(
        live.read(), [("a", day(-2), 2, 1, 0.5), ("a", day(19), 1, 1, 1.0)]
    )


def test_boxscores_join_to_games_regardless_of_arrival_order(
    spark, workspace, tmp_path
):
    append_input_file(
        tmp_path,
        "api_responses",
        [
            make_boxscore_response(1, 1, {"shots": 30}),
            make_schedule_response(
                5,
                make_schedule_entry(2),
                make_schedule_entry(3),
                make_schedule_entry(4),
            ),
        ],
    )
    append_input_file(
        tmp_path,
        "api_responses",
        [
            make_schedule_response(
                400, make_schedule_entry(1), make_schedule_entry(3, status="Postponed")
            ),
            make_schedule_response(2, make_schedule_entry(2, 9)),
            make_boxscore_response(6, 2, {"shots": 20}),
            # Intentionally truncated JSON.
            make_response(7, "boxscore", '{"teams":', game_id=4),
        ],
    )
    live = LiveGames(workspace)
    for _ in range(2):
        await_all(
            *live.start(
                stream_table(spark, str(tmp_path), "api_responses", files_per_batch=1)
            )
        )
    assert_rows_equal(
        live.read().select("game_id", "home_score", "has_boxscore", "home_shots"),
        [(1, 3, True, 30), (2, 3, True, 20), (4, 3, False, None)],
    )
    assert (live.games.read().count(), live.boxscores.read().count()) == (4, 2)
    assert_rows_equal(
        live.rejects.read().select("response_id", "reason"), [(7, "malformed")]
    )
