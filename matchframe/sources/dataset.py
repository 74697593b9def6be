"""Readers for the input tables, each a Parquet file or directory at ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from matchframe.sources.files import FilePath
from matchframe.sources.schemas import INPUT_TABLES

FILES_PER_BATCH = 10_000
# Maps each table of raw documents to its ID column, used as the repartition key. Spark's minimum input split
# is 4 MB, and parsing that much compressed text keeps a core busy for many seconds.
_DOCUMENT_TABLES = {"api_responses": "response_id", "schedule_files": "file_id"}
_MIN_SPLIT_BYTES = 4 * 2**20
_TEXT_BYTES_PER_TASK = 100 * 2**10


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema, which avoids a schema inference job.

    A document table too small to give every core an input split is repartitioned to parallelize parsing.
    """
    path = f"{data_dir}/{table_name}.parquet"
    df = spark.read.schema(INPUT_TABLES[table_name]).parquet(path)
    if table_name in _DOCUMENT_TABLES:
        size_bytes = FilePath(spark, path).size()
        parallelism = spark.sparkContext.defaultParallelism
        if 2 * _TEXT_BYTES_PER_TASK <= size_bytes < parallelism * _MIN_SPLIT_BYTES:
            return df.repartition(
                min(parallelism, size_bytes // _TEXT_BYTES_PER_TASK),
                _DOCUMENT_TABLES[table_name],
            )
    return df


def read_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    """Read several input tables and return them in the requested order."""
    return [read_table(spark, data_dir, table_name) for table_name in table_names]


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read an input table as a file stream. A backlog is processed over several micro-batches."""
    reader = spark.readStream.schema(INPUT_TABLES[table_name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # By default, Spark skips a new file whose modification time is over a week older than the latest file's.
    reader = reader.option("maxFileAge", "36500d")
    # The file source requires a directory unless the path is a glob. This glob also matches a single file.
    return reader.parquet(f"{data_dir}/{{{table_name}.parquet}}")
