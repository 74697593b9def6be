"""Shared DataFrame helpers for normalising operator input and checkpointing intermediate results."""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchframe.sources.workspace import Workspace, create_scratch_workspace

BATCH_BYTES = 16 * 2**20
_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select and cast ``doc_id`` and ``text``, the two columns that document operators read."""
    return docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.col("text").cast("string").alias("text"),
    )


def clean_binary_labels(labels: DataFrame) -> DataFrame:
    """Return one ``label`` (0 or 1) per ``doc_id``. Nulls and other values are dropped; conflicts resolve to 1."""
    label = F.col("label").try_cast("int")
    valid_df = labels.filter(label.isin(0, 1) & F.col("doc_id").isNotNull())
    return valid_df.groupBy(F.col("doc_id").cast("bigint").alias("doc_id")).agg(
        F.max(label).alias("label")
    )


def get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark session config for actions run within the context."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def limit_arrow_batch_bytes(
    spark: SparkSession, max_bytes: int = BATCH_BYTES
) -> AbstractContextManager[None]:
    """Limit Arrow batches to ``max_bytes`` for actions run within the context. This does not affect results.

    Spark's default suits narrow rows, but processing documents uses several times their size in memory.
    """
    session_limit = spark._jsparkSession.sessionState().conf().arrowMaxBytesPerBatch()
    return setting(spark, _MAX_BATCH_BYTES_CONF, str(min(session_limit, max_bytes)))


def checkpoint_to_storage(
    rows: DataFrame, workspace: Workspace | None = None
) -> DataFrame:
    """Write an intermediate result to shared storage, where it survives executor loss, and read it back.

    The upstream shuffle files are no longer needed afterwards, so immediate shuffle cleanup is enabled.
    """
    with setting(
        rows.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"
    ), limit_arrow_batch_bytes(rows.sparkSession):
        return (workspace or create_scratch_workspace(rows.sparkSession)).save(
            "rows", rows
        )


@contextmanager
def bucketed(rows: DataFrame, keys: Sequence[str]) -> Iterator[DataFrame]:
    """Yield ``rows`` as a table in shared storage, bucketed by ``keys`` so joins on those keys don't reshuffle it.

    Spark stores bucketing metadata only in its catalog, so the table stays registered until the context exits.
    """
    spark = rows.sparkSession
    table_name = f"matchframe_step_{uuid.uuid4().hex}"
    num_buckets = get_shuffle_partitions(rows)
    writer = (
        rows.repartition(num_buckets, *keys)
        .write.bucketBy(num_buckets, *keys)
        .sortBy(*keys)
    )
    writer.saveAsTable(
        table_name, "parquet", path=create_scratch_workspace(spark).path("rows")
    )
    try:
        yield spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def reduce_partitions(rows: DataFrame) -> DataFrame:
    """Coalesce data that is much smaller than the corpus, such as ids, to 1/16 of the shuffle partition count.

    The target is at least two partitions per core. In jobs with many short stages, task and file overhead would
    otherwise dominate.
    """
    return rows.coalesce(
        max(
            get_shuffle_partitions(rows) // 16,
            2 * rows.sparkSession.sparkContext.defaultParallelism,
        )
    )


def checkpoint_ids(rows: DataFrame, workspace: Workspace | None = None) -> DataFrame:
    """Coalesce a table of ids and counts, then write it with :func:`checkpoint_to_storage`."""
    return checkpoint_to_storage(reduce_partitions(rows), workspace)
