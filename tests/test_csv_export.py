"""Tests for the disk usage of exporting processed tables as CSV, using synthetic games."""

import gzip
from pathlib import Path

from matchframe.plans import csv_tables
from matchframe.sources.csv_files import read_csv
from tests.compare import assert_rows_equal


def test_export_gzips_large_table_and_preserves_all_rows(spark, workspace, monkeypatch):
    monkeypatch.setattr(csv_tables, "PROCESSED_TABLES", ["game_stats"])
    table = workspace.table("processed/game_stats")
    export_dir = Path(workspace.path("exports/csv/game_stats"))
    columns = [
        f"CAST(id / 3 AS {dtype}) AS {name}"
        for name, dtype in table.read_or_empty().dtypes
    ]
    expected_df = table.write(spark.range(300, numPartitions=1).selectExpr(*columns))

    csv_tables.export_processed(workspace, max_plain_rows=300)
    (uncompressed,) = [file.read_bytes() for file in export_dir.glob("*.csv")]
    assert_rows_equal(
        csv_tables.export_processed(workspace, max_plain_rows=299)["game_stats"],
        expected_df,
    )
    (compressed,) = [file.read_bytes() for file in export_dir.glob("*.csv.gz")]
    assert (
        gzip.decompress(compressed) == uncompressed
        and len(compressed) < len(uncompressed) / 2
    )


def test_read_csv_detects_headers_without_sorting(spark, tmp_path, monkeypatch):
    (tmp_path / "one.csv").write_text("b,a\n1,2\n")
    (tmp_path / "other.csv").write_text("a,b\n3,4\n")
    collected_dfs = []
    original_collect = type(spark.range(0)).collect
    monkeypatch.setattr(
        type(spark.range(0)),
        "collect",
        lambda df: collected_dfs.append(df) or original_collect(df),
    )
    assert sorted(
        map(tuple, read_csv(spark, str(tmp_path), "a int, b int").collect())
    ) == [(2, 1), (3, 4)]
    assert not any(
        "Sort" in df._jdf.queryExecution().executedPlan().toString()
        for df in collected_dfs
    )
