"""Test raw imports using synthetic files with some deliberately malformed records."""

from datetime import date
from pathlib import Path

import pytest

from matchframe.plans import collect
from matchframe.plans.raw_import import import_raw_tables
from tests.builders import SEASON, timestamp_at_hour
from tests.compare import assert_rows_equal
from tests.work import measured_work

FILES = {
    "north/teams.csv": '\ufeffteam_name,team_id,league_id\n" Owls, ""the""\nŽluté ",1,4\nVisitors,99,\n',
    "south/teams.csv": ",team_id,team_name,first_year\r\n0,2,Old name,\r\n1,2,Elks,1990.0\r\n2,two,Nobody,\r\n",
    "schedule.csv": (
        "season,game_id,date,home_team_id,away_team_id,home_score,away_score,status\n"
        f"{SEASON},9007199254740993,2025-01-02 00:00:00,1,2,3.7,3 OT,Final\n"
        f"{SEASON},7,TBD,1,x,,,Preview\n"
        ",8,,,,,,\n"
        ",8.5,2025-01-02,1,2,1,0,Final\n"
        f"{SEASON},9,2025-01-02,1,2,1,0,Final,surplus\n\n"
        f"{SEASON},10"
    ),
    "game_stats.csv": "game_id,home_shots,home_faceoff_win_pct,away_faceoff_win_pct\n7,31,NaN,-Infinity\n",
    "team_stats.csv": "team_id,season,pts\n",
    "player_stats.csv": f"player_id,team_id,season,position,games,save_pct\n5,1,0{SEASON},Goalie,42.0,0.915\n",
}


def write_files(base_dir: Path, files: dict[str, str]) -> str:
    for name, text in files.items():
        (base_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / name).write_bytes(text.encode())
    return str(base_dir)


def test_missing_table_is_reported_before_any_write(workspace, tmp_path):
    input_dir = write_files(
        tmp_path / "files",
        {name: text for name, text in FILES.items() if name != "game_stats.csv"},
    )
    with pytest.raises(FileNotFoundError, match="game_stats.csv"):
        import_raw_tables(workspace, input_dir, timestamp_at_hour(0))
    assert not Path(workspace.root).exists()


def test_initial_import_shuffles_once_and_keeps_last_record_per_key(
    spark, workspace, tmp_path
):
    lines = [f"{i % 2000},1,{SEASON},{i}\n" for i in range(2003)]
    files = {
        **FILES,
        "player_stats.csv": "player_id,team_id,season,games\n" + "".join(lines),
    }
    with measured_work(spark) as metrics:
        import_raw_tables(
            workspace, write_files(tmp_path / "files", files), timestamp_at_hour(0)
        )
    assert_rows_equal(
        workspace.table("raw/player_stats").read().select("games"),
        [(games,) for games in range(3, 2003)],
    )
    assert metrics.rows_shuffled < 1.2 * len(lines)
