"""Test table storage, snapshots, CSV and JSON I/O, and the shared directory."""

import json
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from matchframe.plans.stages import run_stages
from matchframe.queries import exports
from matchframe.sources.csv_files import read_csv, write_csv
from matchframe.sources.dataset import read_table
from matchframe.sources.files import FilePath
from matchframe.sources.json_records import read_records, write_records
from matchframe.sources.tables import Table
from matchframe.sources.workspace import materialize, scratch_scope, get_shared_dir
from tests.builders import SimulatedJobFailure, make_df, timestamp_at_hour
from tests.compare import assert_rows_equal

SCHEMA = "id bigint, season string, score int"


@pytest.fixture
def table(spark, tmp_path) -> Table:
    table = Table(spark, str(tmp_path / "games"), SCHEMA, ["season"])
    table.write(
        make_df(
            spark, SCHEMA, [(1, "007", 1), (2, "007", 2), (3, "", 3), (4, "old", 4)]
        )
    )
    return table


def list_parquet_files(directory: str) -> set[Path]:
    return set(Path(directory).rglob("*.parquet"))


def test_upsert_moves_rows_without_rewriting_unaffected_partitions(spark, table):
    original_files = list_parquet_files(f"{table.path}/season=old")
    added_df = make_df(spark, SCHEMA, [(3, "007", 30), (5, "new", 5)])
    removed_df = make_df(spark, SCHEMA, [(3, "", 3), (2, "007", 2)])
    for _ in range(2):
        table.upsert(["id"], added_df, removed_df)
        assert_rows_equal(
            table.read(), [(1, "007", 1), (3, "007", 30), (4, "old", 4), (5, "new", 5)]
        )
    assert list_parquet_files(f"{table.path}/season=old") == original_files


def test_recover_completes_interrupted_rewrite(spark, table, monkeypatch):
    def clear_partition_and_fail(self, partitions):
        self._empty("007")
        raise SimulatedJobFailure

    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(Table, "_publish", clear_partition_and_fail)
        table.rewrite(
            table.read_partitions(["007"]).selectExpr(
                "id", "season", "score * 10 AS score"
            ),
            ["007"],
            change_id=8,
        )
    assert table.recover() == 8
    assert_rows_equal(
        table.read(), [(1, "007", 10), (2, "007", 20), (3, "", 3), (4, "old", 4)]
    )


TEXTS = [
    " a ",
    'say "hi", twice',
    "two\nlines",
    "cr\r\nlf",
    "end\r",
    "back\\",
    '"',
    "#x",
    "Łódź",
    "x" * 30_000,
    None,
]


def test_csv_round_trip_preserves_text_and_overwrites_previous_export(spark, tmp_path):
    schema = "id bigint, venue string, season string"
    path = str(tmp_path / "csv")
    write_csv(make_df(spark, schema, [(0, "gone", "old")]), path, ["season"])
    rows = [(2**60 + i, text, "007") for i, text in enumerate(TEXTS)]
    write_csv(make_df(spark, schema, rows), path, ["season"])
    assert_rows_equal(read_csv(spark, path, schema, ["season"]), rows)


def test_csv_columns_are_resolved_by_name(spark, tmp_path):
    (tmp_path / "a.csv").write_text("completed,crowd,team_id\nTrue,5,1.0\nFalse,6,\n")
    assert_rows_equal(
        read_csv(
            spark, str(tmp_path), "team_id bigint, venue string, completed boolean"
        ),
        [(1, None, True), (None, None, False)],
    )
    with pytest.raises(PySparkException, match="column completed expects bigint"):
        read_csv(spark, str(tmp_path), "completed bigint").collect()


def test_read_csv_handles_files_with_different_columns(spark, tmp_path):
    for name, text in {
        "a b.csv": "id,name\n1,x\n",
        "c.csv": "name,extra,id\ny,z,2\n",
        "d.csv": "id\n3\n",
    }.items():
        (tmp_path / name).write_text(text)
    assert_rows_equal(
        read_csv(spark, str(tmp_path), "id int, name string"),
        [(1, "x"), (2, "y"), (3, None)],
    )


def test_json_records_distinguish_nulls_from_empty_strings(spark, tmp_path):
    df = make_df(spark, "id int, name string", list(enumerate([*TEXTS, ""])))
    write_records(df, str(tmp_path / "json"))
    records_df = read_records(spark, str(tmp_path / "json"), df.schema)
    assert_rows_equal(records_df.drop("json_record"), df)
    assert all(
        json.loads(row.json_record) == {"id": row.id, "name": row.name}
        for row in records_df.collect()
    )


def test_materialize_writes_to_shared_dir(spark):
    assert all(
        get_shared_dir(spark).removeprefix("file:") in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_scratch_scope_removes_only_its_own_intermediate_results(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope():
        scoped_files = materialize(spark.range(3)).inputFiles()
    assert unscoped_df.count() == 3
    assert scoped_files and not any(
        FilePath(spark, path).exists() for path in scoped_files
    )


def test_export_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    for write in (write_csv, write_records):
        with pytest.raises(FileExistsError):
            write(spark.range(1), str(tmp_path))
    assert (tmp_path / "notes.txt").exists()


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_stages_resume_after_failure_and_restart_after_success(workspace):
    calls = []

    def flaky_stage() -> str:
        calls.append("second")
        if len(calls) == 2:
            raise SimulatedJobFailure
        return "result"

    stages = {"first": lambda: calls.append("first"), "second": flaky_stage}
    with pytest.raises(SimulatedJobFailure):
        run_stages(workspace, "job", 1, stages)
    assert run_stages(workspace, "job", 1, stages) == "result"
    run_stages(workspace, "job", 1, stages)
    assert calls == ["first", "second", "second", "first", "second"]


def test_teams_json_export_round_trip(spark, small_dir):
    exported_df = exports.teams_json_export(spark, small_dir)
    assert_rows_equal(
        exported_df.drop("json_record"), read_table(spark, small_dir, "teams")
    )
    for row in exported_df.collect():
        values = row.asDict()
        assert json.loads(values.pop("json_record")) == values
