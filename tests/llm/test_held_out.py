"""Check that the labels of held-out documents do not leak into any score."""

import shutil
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from matchframe.llm import queries
from tests.compare import assert_rows_equal


@pytest.mark.parametrize(
    "query, table, column, fold, folds",
    [
        (queries.quality_scores, "labels", "quality", 0, 5),
        (queries.toxicity_scores, "labels", "toxic", 1, 3),
        (queries.document_languages, "documents", "lang", 1, 3),
    ],
)
def test_corrupting_held_out_labels_does_not_change_results(
    spark, tiny_dir, tmp_path, query, table, column, fold, folds
):
    for name in ("documents", "labels"):
        shutil.copyfile(f"{tiny_dir}/{name}.parquet", tmp_path / f"{name}.parquet")
    original_table = pq.read_table(tmp_path / f"{table}.parquet")
    rows = original_table.to_pylist()
    held_out = [
        row for row in rows if zlib.crc32(str(row["doc_id"]).encode()) % folds == fold
    ]
    for row in held_out:
        row[column] = "xx" if column == "lang" else 1 - row[column]
    pq.write_table(
        pa.Table.from_pylist(rows, original_table.schema), tmp_path / f"{table}.parquet"
    )

    assert held_out
    assert_rows_equal(query(spark, str(tmp_path)), query(spark, tiny_dir))
