"""CSV readers and writers. Columns are always matched by header name, because column order varies between files."""

import csv
from collections.abc import Mapping, Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType, StructField, StructType

from matchframe.functions.dates import parse_day
from matchframe.functions.numbers import parse_measure, parse_whole
from matchframe.sources.constants import create_empty_df
from matchframe.sources.files import FilePath
from matchframe.sources.schemas import to_ddl

# RFC 4180 quoting without trimming, so whitespace and line breaks inside a value are preserved.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}
# Matches one quoted or unquoted field and its trailing comma.
_FIELD_PATTERN = r'("[^"]*+(?:""[^"]*+)*+"|[^,]*+),'

# Maps each schedule column to its header name in archived files.
ARCHIVE_HEADER = {
    "game_id": "game_id",
    "game_date": "date",
    "home_team_id": "home_team_id",
    "away_team_id": "away_team_id",
    "home_score": "home_score",
    "away_score": "away_score",
    "status": "status",
    "venue": "venue",
    "season": "season",
}


def write_csv(
    rows: DataFrame, path: str, partition_by: Sequence[str] = (), gzip: bool = False
) -> None:
    """Write CSV files with a header, overwriting the previous export. Set ``gzip`` to write ``.csv.gz`` files."""
    FilePath(rows.sparkSession, path).check_replaceable()
    writer = rows.write.options(
        **_CSV_OPTIONS,
        emptyValue="",
        partitionOverwriteMode="static",
        **(_GZIP_OPTIONS if gzip else {}),
    )
    writer.partitionBy(*partition_by).csv(path, mode="overwrite")


def read_csv(
    spark: SparkSession, path: str, schema: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Read CSV files into ``schema``, matching columns by each file's header.

    Extra columns are ignored; missing columns and empty fields are null. Integers may be formatted like
    ``402.0``, as DataFrame libraries do for columns with nulls. A value that cannot be cast raises an error.
    """
    target_schema = StructType.fromDDL(schema)

    def read_files(files: list[str], source_columns: Sequence[str]) -> DataFrame:
        reader = spark.read.options(**_CSV_OPTIONS, multiLine=True, enforceSchema=False)
        reader = reader.option("basePath", path) if partition_by else reader
        raw_df = reader.schema(
            StructType([StructField(name, StringType()) for name in source_columns])
        ).csv(files)
        return raw_df.select(
            *[
                _cast_field(
                    F.col(field.name) if field.name in source_columns else F.lit(None),
                    field,
                )
                for field in target_schema
            ]
        )

    header_groups = _group_files_by_header(spark, path).items()
    dfs = [
        read_files(files, [*next(csv.reader([header])), *partition_by])
        for header, files in header_groups
    ]
    return reduce(DataFrame.unionByName, dfs) if dfs else create_empty_df(spark, schema)


def read_records(
    spark: SparkSession, paths: list[str], column_defaults: Mapping[str, str | None]
) -> DataFrame:
    """Read CSV records into a ``fields`` struct of strings, using each file's header. Malformed records do not raise.

    ``column_defaults`` maps each field to read to its default for files that lack it. Empty fields are null. Each row
    also has its source ``file``, a ``position`` that increases within that file, the CSV text as ``record``, and an
    ``is_ragged`` flag that is true when its field count differs from the header's.
    """

    def read_files(header: list[str], files: list[str]) -> DataFrame:
        # Use positional column names, because a header may contain empty or duplicate names.
        positional_names = [f"field_{index}" for index in range(len(header))]
        reader = spark.read.options(
            **_CSV_OPTIONS,
            multiLine=True,
            columnPruning=False,
            columnNameOfCorruptRecord="ragged",
        )
        field_columns = [
            (
                F.col(positional_names[header.index(name)])
                if name in header
                else F.lit(default).cast("string")
            ).alias(name)
            for name, default in column_defaults.items()
        ]
        return (
            reader.schema(
                to_ddl(dict.fromkeys([*positional_names, "ragged"], "string"))
            )
            .csv(files)
            .select(
                F.struct(*field_columns).alias("fields"),
                F.col("_metadata.file_path").alias("file"),
                F.monotonically_increasing_id().alias("position"),
                F.coalesce(
                    "ragged", F.to_csv(F.struct(*positional_names), _CSV_OPTIONS)
                ).alias("record"),
                F.isnotnull("ragged").alias("is_ragged"),
            )
        )

    dfs = [
        read_files(next(csv.reader([header])), files)
        for header, files in _group_files_by_header(spark, paths).items()
    ]
    fields_ddl = to_ddl(dict.fromkeys(column_defaults, "string"))
    schema = f"fields struct<{fields_ddl}>, file string, position bigint, record string, is_ragged boolean"
    return reduce(DataFrame.union, dfs, create_empty_df(spark, schema))


def _group_files_by_header(
    spark: SparkSession, path: str | list[str]
) -> dict[str, list[str]]:
    """Group non-empty files by their header line. Only the first split of each file is inspected."""
    lines_df = spark.read.text(path).filter(
        "_metadata.file_block_start = 0 AND value <> ''"
    )
    numbered_df = lines_df.select(
        "value", "_metadata.file_path", F.monotonically_increasing_id().alias("number")
    )
    # collect_set makes Spark use hash aggregation. With min_by alone, it would sort all lines to find the headers.
    headers_df = numbered_df.groupBy("file_path").agg(
        F.min_by("value", "number").alias("header"),
        F.collect_set("file_path").alias("files"),
    )
    header_groups = (
        headers_df.groupBy("header").agg(F.flatten(F.collect_list("files"))).collect()
    )
    return {
        header: [unquote(file) for file in files] for header, files in header_groups
    }


def _cast_field(raw_value: Column, field: StructField) -> Column:
    raw_value = raw_value.cast("string")
    if isinstance(field.dataType, StringType):
        return raw_value.alias(field.name)
    data_type = field.dataType.simpleString()
    value = (
        parse_whole(raw_value, data_type)
        if isinstance(field.dataType, IntegralType)
        else raw_value.try_cast(data_type)
    )
    cast_error = F.raise_error(
        F.concat(
            F.lit(f"column {field.name} expects {data_type} but holds "), raw_value
        )
    )
    return F.when(raw_value.isNotNull(), F.coalesce(value, cast_error)).alias(
        field.name
    )


def _split_fields(line: Column) -> Column:
    return F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_FIELD_PATTERN), 1)


def _unquote_field(field: Column) -> Column:
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.like('"%"'), unquoted).otherwise(field)


def parse_archived_schedules(files_df: DataFrame) -> DataFrame:
    """Parse the CSV files stored in the ``csv_text`` column into one row per record, using each file's header.

    ``reject_reason`` is ``field_count`` when a line's field count differs from the header's, and ``bad_key`` for an
    unparseable ID or date. A rejected row keeps its raw text in ``line``, and its parsed columns are null.
    """
    lines_df = files_df.select(
        "file_id", "league_id", F.split("csv_text", r"\r?\n").alias("lines")
    )
    with_header_df = lines_df.withColumn(
        "header", F.transform(_split_fields(F.get("lines", 0)), _unquote_field)
    )
    positions = F.array(
        *[
            F.array_position("header", name).cast("int") - 1
            for name in ARCHIVE_HEADER.values()
        ]
    )
    layouts_df = with_header_df.withColumns(
        {"width": F.size("header"), "positions": positions}
    )
    records_df = (
        layouts_df.select(
            "file_id",
            "league_id",
            "width",
            "positions",
            F.posexplode("lines").alias("index", "line"),
        )
        .filter((F.col("index") > 0) & (F.col("line") != ""))
        .withColumn("fields", _split_fields(F.col("line")))
        .withColumns(
            {
                name: F.get("fields", F.get("positions", index))
                for index, name in enumerate(ARCHIVE_HEADER)
            }
        )
        .withColumns(
            {
                name: F.nullif(_unquote_field(F.col(name)), F.lit(""))
                for name in ARCHIVE_HEADER
            }
        )
    )
    typed_df = records_df.withColumns(
        {
            **{
                name: parse_whole(F.col(name))
                for name in ("game_id", "home_team_id", "away_team_id")
            },
            **{
                name: parse_measure(F.col(name))
                for name in ("home_score", "away_score")
            },
            "game_date": parse_day(F.col("game_date")),
        }
    )
    has_invalid_key = (
        F.isnull("game_id")
        | F.isnull("game_date")
        | F.isnull("home_team_id")
        | F.isnull("away_team_id")
    )
    reject_reason = F.when(F.size("fields") != F.col("width"), "field_count").when(
        has_invalid_key, "bad_key"
    )
    is_valid = F.isnull("reject_reason")
    return typed_df.withColumn("reject_reason", reject_reason).select(
        "file_id",
        (F.col("index") + 1).alias("line_no"),
        "league_id",
        *[F.when(is_valid, F.col(name)).alias(name) for name in ARCHIVE_HEADER],
        "reject_reason",
        F.when(~is_valid, F.col("line")).alias("line"),
    )
