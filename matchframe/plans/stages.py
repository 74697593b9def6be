"""Checkpoint multi-stage jobs so they can resume after an interruption."""

import json
import logging
from collections.abc import Callable, Mapping
from datetime import datetime, timezone
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame

from matchframe.sources.files import FilePath
from matchframe.sources.workspace import Workspace

log = logging.getLogger(__name__)


def resolve_run_timestamp(run_ts: datetime | None) -> datetime:
    """Return the timestamp for a run's models and snapshots (default: now). Reuse it on retry to overwrite them."""
    return run_ts or datetime.now(timezone.utc)


def content_signature(*dfs: DataFrame) -> str:
    """Return an order-independent checksum of the rows in the given materialized DataFrames."""
    hashes = reduce(
        DataFrame.union, [df.selectExpr("xxhash64(*) AS hash") for df in dfs]
    )
    return str(hashes.selectExpr("sum(CAST(hash AS decimal(38, 0)))").first()[0])


def run_stages(
    workspace: Workspace,
    job_name: str,
    parameters: object,
    stages: Mapping[str, Callable[[], Any]],
) -> Any:
    """Run stages in order and return the result of the last one.

    Stages completed by an interrupted run with the same ``parameters`` are skipped. After a
    successful run, the next one starts from the beginning. Stages pass data through workspace
    tables and must be idempotent.
    """
    progress_file = FilePath(
        workspace.spark, workspace.path(f"progress/{job_name}.json")
    )
    run_key = repr((parameters, list(stages)))
    finished_stages = _get_finished_stages(progress_file, run_key)
    if finished_stages:
        log.info("%s goes on after %s", job_name, finished_stages[-1])
    result = None
    for name in list(stages)[len(finished_stages) :]:
        progress_file.write_text(
            json.dumps({"run": run_key, "finished": finished_stages})
        )
        result = stages[name]()
        finished_stages.append(name)
    progress_file.write_text(json.dumps({"run": run_key, "finished": []}))
    return result


def _get_finished_stages(progress_file: FilePath, run_key: str) -> list[str]:
    try:
        progress = (
            json.loads(progress_file.read_text()) if progress_file.exists() else {}
        )
    except json.JSONDecodeError:
        return []
    return progress["finished"] if progress.get("run") == run_key else []
