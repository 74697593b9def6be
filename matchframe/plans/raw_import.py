"""Import the five raw tables for any number of leagues from CSV files, as an alternative to API ingestion."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from matchframe.columns import home_away_columns
from matchframe.functions.dates import timestamp_literal, parse_day
from matchframe.functions.numbers import finite_or_null, parse_measure, parse_whole
from matchframe.operators.versions import get_latest_records, union_batches
from matchframe.plans.collect import upsert_stored_rows
from matchframe.plans.csv_tables import HEADER_NAMES, LEAGUE_FILES
from matchframe.session import run_concurrently
from matchframe.sources.csv_files import read_records
from matchframe.sources.files import FilePath
from matchframe.sources.schemas import INPUT_TABLES, TABLE_KEYS
from matchframe.sources.snapshots import keep_snapshot
from matchframe.sources.workspace import Workspace, materialize

QUARANTINE_TABLE = "quarantine/imported_records"


def import_raw_tables(
    workspace: Workspace,
    input_dir: str,
    fetched_at: datetime,
    league_id: int | None = None,
) -> DataFrame:
    """Upsert the CSV files in ``input_dir`` into the raw layer, and return record counts by table and ``reason``.

    The :data:`LEAGUE_FILES` can be at the top level or in one subdirectory per league, each as a single file or a
    directory of part files. Columns are matched by header name. Files without a ``league_id`` column use the
    ``league_id`` argument.

    A record is quarantined with reason ``field_count`` if its field count differs from the header's, or ``bad_key``
    if a key is empty or unparseable. Other empty, unparseable, NaN or infinite values become null, or 0 for scores.
    Records are deduplicated by key, keeping the last by file name and position. A stored row is replaced only if
    ``fetched_at`` is later, so re-importing the same files is idempotent.

    Raises ``FileNotFoundError`` before writing anything if any table has no input file.
    """
    spark = workspace.spark
    paths = {
        name: _find_input_paths(spark, input_dir, filename)
        for name, filename in LEAGUE_FILES.items()
    }
    if missing_files := [
        LEAGUE_FILES[name] for name, table_paths in paths.items() if not table_paths
    ]:
        raise FileNotFoundError(
            f"neither {input_dir} nor its subfolders hold {', '.join(missing_files)}"
        )

    def load_records(name: str) -> DataFrame:
        return materialize(_read_typed_records(spark, name, paths[name], league_id))

    def get_valid_records(name: str) -> DataFrame:
        df = _deduplicate_records(
            records_by_table[name].filter(F.isnull("reason")), TABLE_KEYS[name]
        )
        # Season is a partition column, so replace nulls with an empty string.
        df = df.fillna("", "season") if name == "game_schedule" else df
        return df.withColumn("fetched_at", timestamp_literal(fetched_at))

    records_by_table = dict(zip(paths, run_concurrently(spark, load_records, paths)))
    validation_results = union_batches(
        {name: df["file", "reason", "record"] for name, df in records_by_table.items()},
        "table_name",
    )
    keep_snapshot(
        validation_results.dropna(subset="reason"),
        workspace.path(QUARANTINE_TABLE),
        fetched_at,
    )
    upsert_stored_rows(
        workspace, {name: get_valid_records(name) for name in records_by_table}
    )
    return validation_results.groupBy("table_name", "reason").agg(
        F.count("*").alias("records")
    )


def _deduplicate_records(records: DataFrame, key_columns: list[str]) -> DataFrame:
    """Keep the last record per key. Shuffles only the keys to find duplicates, then ranks just those records."""
    duplicate_keys = materialize(
        records.groupBy(key_columns)
        .count()
        .filter(F.col("count") > 1)
        .select(key_columns)
    )
    latest_records = materialize(
        get_latest_records(
            records.join(duplicate_keys, key_columns, "semi"),
            key_columns,
            ["file", "position"],
        )
    )
    return records.join(duplicate_keys, key_columns, "anti").unionByName(latest_records)


def _find_input_paths(spark: SparkSession, input_dir: str, filename: str) -> list[str]:
    return [
        pattern
        for pattern in (f"{input_dir}/{filename}", f"{input_dir}/*/{filename}")
        if FilePath(spark, pattern).matches()
    ]


def _read_typed_records(
    spark: SparkSession, table_name: str, paths: list[str], league_id: int | None
) -> DataFrame:
    """Read a table's records with a rejection ``reason`` (null if valid). Only rejected records keep their raw text."""
    schema = StructType.fromDDL(f"{INPUT_TABLES[table_name]}, league_id bigint")
    fields_by_header = {
        HEADER_NAMES.get(field.name, field.name): field
        for field in schema
        if field.name != "fetched_at"
    }
    defaults = {
        **dict.fromkeys(fields_by_header),
        "league_id": None if league_id is None else str(league_id),
    }
    parsed_columns = [
        _parse_value(F.col("fields")[header], field).alias(field.name)
        for header, field in fields_by_header.items()
    ]
    df = read_records(spark, paths, defaults).select(
        *parsed_columns, "file", "position", "record", "is_ragged"
    )
    has_null_key = F.expr(
        " OR ".join(f"{column} IS NULL" for column in TABLE_KEYS[table_name])
    )
    validated_df = df.withColumn(
        "reason",
        F.when(F.col("is_ragged"), "field_count").when(has_null_key, "bad_key"),
    )
    return validated_df.withColumn(
        "record", F.when(F.isnotnull("reason"), F.col("record"))
    ).drop("is_ragged")


def _parse_value(text: Column, field: StructField) -> Column:
    dtype = field.dataType.simpleString()
    if field.name in home_away_columns(["score"]):
        return parse_measure(text)
    if dtype == "date":
        # DataFrame libraries write dates as midnight timestamps.
        return parse_day(F.regexp_replace(F.trim(text), r"[ T]00:00:00\z", ""))
    if dtype == "double":
        return finite_or_null(text.try_cast(dtype))
    return text if dtype == "string" else parse_whole(text, dtype)
