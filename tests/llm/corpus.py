"""Helpers for building small test corpora. All texts, addresses and labels in these tests are synthetic."""

import random
import re
from collections.abc import Sequence
from contextlib import AbstractContextManager

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import make_df, get_physical_plan, settings

# Output and intermediate column names used by the operators.
CONFLICTING_COLUMNS = """
    score label kept failed_rule n_words verdict rejected lang_pred draw place row first last band leader key
    component_id n_shingles digest original ids words block start length offset statistics bag fingerprint
    host path rule trust source target payload record
""".split()


def generate_text(
    seed: int, num_words: int, syllables: str = "ba ko mi tu re sa lo ne vi da"
) -> str:
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


LONG_TEXT = generate_text(-1, 60_000)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "12345 !!! ...",
    "Ünïcödé ẞ İ 漢字 🙂 e\u0301 no\u00a0break\u2003wide \x85 \x1c nul\x00l",
    "It's  they'll   WE'RE x's 'd\n\n  indented\ttab  \n ",
    "<|endoftext|> spelled out",
    LONG_TEXT,
]
# The edge-case texts, a duplicate row, and rows with a null ID.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS, start=9000),
    (9003, "one"),
    (None, "one"),
    (None, None),
]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def documents(
    spark: SparkSession, rows: Sequence[tuple], extra_schema: str = ""
) -> DataFrame:
    """Build a three-partition DataFrame with ``doc_id``, ``text``, ``extra_schema`` fields and conflicting columns."""
    schema = ", ".join(filter(None, ["doc_id bigint, text string", extra_schema]))
    return with_conflicting_columns(make_df(spark, schema, rows).repartition(3))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def shingles_of(text: str | None, width: int = 5) -> set[tuple]:
    words = split_words((text or "").encode().lower().decode())
    return {
        tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))
    } - {()}


def jaccard(left: set, right: set) -> float:
    intersection_size = len(left & right)
    return intersection_size / max(len(left) + len(right) - intersection_size, 1)


def collect_by_id(df: DataFrame, id_col: str = "doc_id") -> dict:
    return {row[id_col]: row for row in df.collect()}


def has_no_python_operators(df: DataFrame) -> bool:
    return not re.search("Python|Pandas|Arrow", get_physical_plan(df))


def connect_duckdb_corpus(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in ("documents", "labels", "pages"):
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')"
        )
    return connection


def disable_partition_coalescing(spark: SparkSession) -> AbstractContextManager[None]:
    """Disable AQE coalescing of small partitions so that partition sizes reflect the key distribution."""
    return settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"})
