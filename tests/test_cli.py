import csv
from pathlib import Path

import pytest

from matchframe import cli
from matchframe.models.store import ModelUnavailable
from matchframe.plans.csv_tables import HEADER_NAMES, LEAGUE_FILES
from matchframe.queries.features import postgame_features
from matchframe.sources.schemas import TABLE_KEYS
from tests.compare import assert_rows_equal, connect_duckdb


@pytest.fixture
def run(spark, tiny_dir, workspace, capsys):
    def run_cli(*args: str) -> str:
        cli.main([*args, "--data", tiny_dir, "--workspace", workspace.root])
        return capsys.readouterr().out

    return run_cli


def test_collect_update_is_idempotent(run):
    assert "inserted" in run("collect", "--update")
    assert "game_schedule" not in run("collect", "--update")


def test_playoffs_draw_and_play_commands(run):
    assert "Waiting for teams" in run("playoffs", "draw", "--season", "20242025")
    assert run("playoffs", "play", "--round", "1", "--abbreviate").count("defeats") == 8


def test_report_from_tuned_model_is_sorted_by_date(run, workspace):
    report_args = ["report", "--kind", "logistic", "--as-of", "2025-03-01"]
    with pytest.raises(ModelUnavailable):
        run(*report_args)
    assert "penalty=" in run("tune", "--kinds", "logistic", "--folds", "2")
    run(*report_args)
    part_files = sorted(
        Path(workspace.path("reports/predictions_logistic")).rglob("*.csv")
    )
    game_dates = [
        row["game_date"]
        for file in part_files
        for row in csv.DictReader(file.read_text(encoding="utf-8").splitlines())
    ]
    assert game_dates == sorted(game_dates) and len(set(game_dates)) > 1
    assert workspace.spark.read.parquet(
        workspace.path("reports/absent_features")
    ).isEmpty()


def test_trace_counts_entries_by_outcome(run):
    assert "superseded" in run("trace")


def test_stream_processes_available_data_and_stops(run):
    assert "standing" in run("stream", "standings")


def test_csv_import_to_predictions_and_playoffs_end_to_end(
    spark, tiny_dir, tmp_path, capsys
):
    connection = connect_duckdb(tiny_dir)
    for table_name, file_name in LEAGUE_FILES.items():
        order_by = "" if table_name == "teams" else "ORDER BY fetched_at DESC"
        latest_rows = connection.sql(
            f"SELECT DISTINCT ON ({', '.join(TABLE_KEYS[table_name])}) * FROM {table_name} {order_by}"
        )
        pandas_df = (
            latest_rows.to_arrow_table()
            .to_pandas()
            .drop(columns=["league_id", "fetched_at"], errors="ignore")
        )
        pandas_df.rename(columns=HEADER_NAMES).to_csv(tmp_path / file_name, index=False)

    def run_cli(*args: str) -> str:
        cli.main(
            [
                *args,
                "--data",
                str(tmp_path / "tables"),
                "--workspace",
                str(tmp_path / "workspace"),
            ]
        )
        return capsys.readouterr().out

    run_cli("import-csv", str(tmp_path))
    assert_rows_equal(
        postgame_features(spark, str(tmp_path / "tables")),
        postgame_features(spark, tiny_dir),
    )
    assert "|2025-03-02|" in run_cli("run", "--as-of", "2025-03-01", "--no-retrain")
    assert "predicted_total" in run_cli("matchup", "101", "404")
    assert run_cli("playoffs", "project", "--source", "model").count("defeats") == 15
