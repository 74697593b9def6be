"""Shared streaming utilities: storage layout, triggers and micro-batch handling."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from matchframe.sources.files import FilePath
from matchframe.sources.tables import Table
from matchframe.sources.workspace import Workspace, materialize, scratch_scope
from matchframe.streaming.changes import compute_game_changes


@dataclass(frozen=True)
class StreamStorage:
    """One stream's checkpoint and tables, under ``streams/<name>`` in a workspace."""

    workspace: Workspace
    name: str

    def path(self, subpath: str) -> str:
        return self.workspace.path(f"streams/{self.name}/{subpath}")

    def table(
        self, subpath: str, schema: str, partition_by: Sequence[str] = ()
    ) -> Table:
        return Table(self.workspace.spark, self.path(subpath), schema, partition_by)

    def start(self, writer: DataStreamWriter, every: str | None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"1 hour"``, or process all available data once if None."""
        triggered_writer = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )
        return triggered_writer.option(
            "checkpointLocation", self.path("checkpoint")
        ).start()

    def buckets(self, requested: int | None = None) -> int:
        """Return the table's bucket count, fixed at first start: ``requested``, or one per shuffle partition."""
        spark = self.workspace.spark
        metadata_file, temp_file = (
            FilePath(spark, self.path(name)) for name in ("buckets", "buckets.draft")
        )
        if not metadata_file.exists():
            temp_file.write_text(
                str(requested or spark.conf.get("spark.sql.shuffle.partitions"))
            )
            temp_file.rename(metadata_file)
        num_buckets = int(metadata_file.read_text())
        if requested not in (None, num_buckets):
            raise ValueError(
                f"the stream {self.name} was started with {num_buckets} buckets, which can't change"
            )
        return num_buckets

    def follow(
        self,
        states: DataFrame,
        handler: Callable[[DataFrame, int], None],
        every: str | None,
    ) -> StreamingQuery:
        """Call ``handler`` with the changes and batch ID of each :func:`aggregate_game_states` micro-batch.

        The output of :func:`compute_game_changes` is materialized first, so ``handler`` can reuse it. After a
        restart the last batch is replayed with the same rows and ID, so ``handler`` must be idempotent.
        """
        records_workspace = Workspace(self.workspace.spark, self.path("records"))

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                handler(
                    materialize(compute_game_changes(records_workspace, batch_df)),
                    batch_id,
                )

        return self.start(
            states.writeStream.outputMode("update").foreachBatch(process_batch), every
        )


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(timeout=1) for query in queries]):
            continue
    finally:
        for query in queries:
            query.stop()
