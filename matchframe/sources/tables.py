"""A Parquet table that supports full overwrites, partition overwrites and upserts."""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from matchframe.sources.constants import create_empty_df
from matchframe.sources.files import FilePath

_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Estimated size of one key in a broadcast hash table.
_BYTES_PER_KEY = 64


def prevent_oversized_broadcast(df: DataFrame, key_count: int) -> DataFrame:
    """Add a sort-merge join hint if ``key_count`` keys would exceed the session's broadcast threshold.

    Spark bases its size estimate on the Parquet files, where millions of keys can compress to a few megabytes.
    """
    broadcast_threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return df.hint("merge") if key_count * _BYTES_PER_KEY > broadcast_threshold else df


@dataclass(frozen=True)
class Table:
    """A plain Parquet directory that any tool can read. Concurrent writers are not supported.

    Changes that depend on the table's own rows are first written in full to a sibling staging directory
    and then published. If a job fails while publishing, its next write or a call to :meth:`recover`
    completes the change, so none is lost or left partially applied. Tables updated this way support
    at most one partition column, which must be a string.
    """

    spark: SparkSession
    path: str
    schema: str
    partition_by: Sequence[str] = ()

    @cached_property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    def exists(self) -> bool:
        return FilePath(self.spark, self.path).exists()

    def read(self) -> DataFrame:
        """Read the table with its declared schema. Raise if it does not exist."""
        df = self.spark.read.schema(self.schema).parquet(self.path)
        if not self.partition_by:
            return df
        # Partition values are never null, but directory names do not distinguish empty strings from nulls.
        return df.fillna("", list(self.partition_by)).selectExpr(*self.columns)

    def read_or_empty(self) -> DataFrame:
        """Read the table, or return an empty DataFrame if it does not exist."""
        return (
            self.read() if self.exists() else create_empty_df(self.spark, self.schema)
        )

    def write(self, df: DataFrame) -> DataFrame:
        """Overwrite the whole table and read it back."""
        self.recover()
        self._save(df, "static")
        return self.read()

    def write_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df`` and leave the others untouched."""
        self.recover()
        self._save(df, "dynamic")

    def upsert(
        self,
        key_columns: Sequence[str],
        added: DataFrame,
        removed: DataFrame | None = None,
    ) -> None:
        """Delete the ``removed`` rows, then insert or replace the ``added`` rows. This is idempotent.

        ``removed`` must contain each row's key and current partition; a row that moves to another
        partition must appear in both inputs. Only partitions present in either input are rewritten.
        Both are evaluated more than once, so pass materialized tables rather than expensive query plans.
        """
        self.recover()
        if not self.exists():
            self._save(added, "static")
            return
        key_and_partition_columns = list(
            dict.fromkeys([*key_columns, *self.partition_by])
        )
        changed_keys_df = added.select(key_and_partition_columns)
        if removed is not None:
            changed_keys_df = changed_keys_df.unionByName(
                removed.select(key_and_partition_columns)
            )
        partition_counts = changed_keys_df.groupBy(*self.partition_by).count().collect()
        if not (key_count := sum(row["count"] for row in partition_counts)):
            return
        partitions = (
            sorted(row[0] for row in partition_counts) if self.partition_by else None
        )
        unchanged_df = self.read_partitions(partitions).join(
            prevent_oversized_broadcast(changed_keys_df, key_count),
            list(key_columns),
            "left_anti",
        )
        self.rewrite(
            unchanged_df.unionByName(added.selectExpr(*self.columns)), partitions
        )

    def partitions_of(self, df: DataFrame) -> list[str] | None:
        """Return the distinct partition values in ``df``, or None if the table is unpartitioned."""
        if not self.partition_by:
            return None
        (partition_column,) = self.partition_by
        return sorted(
            row[partition_column]
            for row in df.select(partition_column).distinct().collect()
        )

    def read_partitions(self, partitions: list[str] | None) -> DataFrame:
        """Read the given partitions, or the whole table if ``partitions`` is None."""
        df = self.read_or_empty()
        return (
            df
            if partitions is None
            else df.filter(F.col(self.partition_by[0]).isin(partitions))
        )

    def rewrite(
        self,
        df: DataFrame,
        partitions: list[str] | None = None,
        change_id: int | str | None = None,
    ) -> None:
        """Overwrite ``partitions`` (the whole table if None) with ``df``, which may be derived from this table.

        A listed partition with no rows in ``df`` is truncated. ``change_id`` is recorded for :meth:`recover`.
        """
        if partitions == [] and self.exists():
            return
        self._staged._save(df, "static")
        draft_marker = self._marker("_DRAFT")
        draft_marker.write_text(
            json.dumps({"partitions": partitions, "change_id": change_id})
        )
        draft_marker.rename(self._marker("_PENDING"))
        self.recover()

    def recover(self) -> int | str | None:
        """Complete any pending staged rewrite and return the ``change_id`` of the last rewrite."""
        pending_marker = self._marker("_PENDING")
        applied_marker = self._marker("_APPLIED")
        if pending_marker.exists():
            self._publish(json.loads(pending_marker.read_text())["partitions"])
            pending_marker.rename(applied_marker)
        return (
            json.loads(applied_marker.read_text())["change_id"]
            if applied_marker.exists()
            else None
        )

    @property
    def _staged(self) -> "Table":
        return Table(self.spark, f"{self.path}.staged", self.schema)

    def _marker(self, name: str) -> FilePath:
        return FilePath(self.spark, f"{self._staged.path}/{name}")

    def _save(self, df: DataFrame, overwrite_mode: str) -> None:
        writer = df.selectExpr(*self.columns).write.option(
            "partitionOverwriteMode", overwrite_mode
        )
        writer.parquet(
            self.path, mode="overwrite", partitionBy=list(self.partition_by) or None
        )

    def _publish(self, partitions: list[str] | None) -> None:
        staged_df = self._staged.read()
        if partitions is None or not self.exists():
            self._save(staged_df, "static")
            return
        self._save(staged_df, "dynamic")
        for partition in set(partitions) - set(self.partitions_of(staged_df)):
            if not self.read_partitions([partition]).isEmpty():
                self._empty(partition)

    def _empty(self, partition: str) -> None:
        """Truncate one partition, which a dynamic partition overwrite cannot do."""
        (partition_column,) = self.partition_by
        self.spark.sql(
            f"INSERT OVERWRITE {{table}} PARTITION ({partition_column} = :value) SELECT * FROM {{nothing}}",
            args={"value": partition or _HIVE_DEFAULT_PARTITION},
            table=self.spark.read.schema(self.schema).parquet(self.path),
            nothing=create_empty_df(self.spark, self.schema).drop(partition_column),
        )
