"""Storage locations for job tables, models, reports and intermediate results."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from matchframe.sources.files import ManagedDirectory
from matchframe.sources.schemas import WORKSPACE_TABLES
from matchframe.sources.tables import Table

_scope: ContextVar[list[ManagedDirectory]] = ContextVar("scratch_scope")


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach: the session's ``spark.checkpoint.dir``.

    Only a local session may leave it unset, and gets a temporary folder. The folder also becomes the
    context's checkpoint directory if there is none, which MLlib uses to cut long lineages.
    """
    context = spark.sparkContext
    shared_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if not shared_dir:
        if context.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="matchframe-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


@dataclass(frozen=True)
class Workspace:
    """A directory on shared storage with layers such as ``raw``, ``processed`` and ``models``.

    Jobs write only to named subdirectories of ``root``, never to ``root`` itself.
    """

    spark: SparkSession
    root: str

    @classmethod
    def shared(cls, spark: SparkSession, name: str) -> "Workspace":
        """Return the named workspace in the cluster's shared directory."""
        return cls(spark, f"{get_shared_dir(spark)}/matchframe/{name}")

    @classmethod
    def fresh(cls, spark: SparkSession, prefix: str) -> "Workspace":
        """Return a new, empty workspace in the cluster's shared directory."""
        return cls.shared(spark, f"{prefix}-{uuid.uuid4().hex[:12]}")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def table(self, name: str) -> Table:
        """One of the declared tables, such as ``raw/game_schedule``."""
        return Table(self.spark, self.path(name), *WORKSPACE_TABLES[name])

    def save(self, name: str, rows: DataFrame) -> DataFrame:
        """Write a report or other table that no downstream job reads, and read it back."""
        rows.write.parquet(self.path(name), mode="overwrite")
        return self.spark.read.schema(rows.schema).parquet(self.path(name))


def create_scratch_workspace(spark: SparkSession) -> Workspace:
    """Create a workspace for intermediate results, deleted when the application or :func:`scratch_scope` exits."""
    workspace = Workspace.fresh(spark, "scratch/step")
    scratch_dir = ManagedDirectory(spark, workspace.root)
    _scope.get([]).append(scratch_dir)
    return workspace


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's intermediate results on exit, so they don't accumulate in a long-running stream."""
    scratch_dirs: list[ManagedDirectory] = []
    token = _scope.set(scratch_dirs)
    try:
        yield
    finally:
        _scope.reset(token)
        for scratch_dir in scratch_dirs:
            scratch_dir.remove()


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Compute ``rows`` once and write them to the shared directory, where they survive executor loss.

    Unlike a cache or an RDD checkpoint, the Parquet copy supports column pruning and gives the planner
    accurate size statistics. It is read back with ``spark``, which defaults to the session of ``rows``.
    """
    return create_scratch_workspace(spark or rows.sparkSession).save("rows", rows)
