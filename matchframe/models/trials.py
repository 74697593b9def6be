"""Persists the scores of completed hyperparameter search trials so that no trial is fitted twice.

A large grid takes thousands of fits. With scores on shared storage, an interrupted search can resume, and an
expanded grid fits only the new trials. Each combination of games, folds and features has its own log.
"""

import hashlib
import json
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchframe import __version__
from matchframe.sources.constants import create_literal_df
from matchframe.sources.tables import Table

# A candidate's serialized parameters (see :func:`serialize_params`) and its validation fold.
TrialKey = tuple[str, int]


def serialize_params(params: Mapping[str, Any]) -> str:
    return json.dumps(params, sort_keys=True, default=str)


def content_digest(df: DataFrame, columns: Sequence[str]) -> str:
    """Return a hash of the values in ``columns`` that is independent of row order and partitioning."""
    # Spark's hash functions skip nulls, so hash a null indicator for each column too.
    row_hash = F.xxhash64(*columns, *map(F.isnull, columns)).cast("decimal(38,0)")
    row_count, hash_sum = df.agg(F.count("*"), F.sum(row_hash)).first()
    digest_inputs = [
        __version__,
        df.sparkSession.version,
        list(columns),
        row_count,
        str(hash_sum),
    ]
    return hashlib.sha256(json.dumps(digest_inputs).encode()).hexdigest()[:24]


class TrialLog:
    """A Parquet table of ``roc_auc`` per ``setting`` and ``fold``. It scales with grid size, not the number of games."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = Table(spark, path, "setting string, fold int, roc_auc double")

    def areas(self) -> dict[TrialKey, float]:
        return {
            (params, fold): auc
            for params, fold, auc in self._table.read_or_empty().collect()
        }

    def add(self, auc_by_trial: Mapping[TrialKey, float]) -> None:
        """Append the scores as a single file so that the write is atomic."""
        records = [
            {"setting": params, "fold": fold, "roc_auc": auc}
            for (params, fold), auc in auc_by_trial.items()
        ]
        create_literal_df(self._table.spark, records, self._table.schema).write.parquet(
            self._table.path, mode="append"
        )
