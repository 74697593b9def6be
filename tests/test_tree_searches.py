"""Test forest and boosting grid searches with production grids and enough games to evaluate model quality."""

import pytest

from matchframe.models import split
from matchframe.plans import train
from matchframe.queries import training
from matchframe.session import run_concurrently
from matchframe.sources.workspace import Workspace

MODEL_TYPES = ["forest", "boosting"]


@pytest.fixture(scope="module")
def table(spark, small_dir):
    return training.build_training_table(spark, small_dir)


@pytest.fixture(scope="module")
def searched(spark, table, tmp_path_factory) -> Workspace:
    """Return a workspace with results from both searches, run concurrently since boosting waits on many short jobs."""
    workspace = Workspace(spark, str(tmp_path_factory.mktemp("searches")))
    games = train.prepare_tuning_data(table)
    run_concurrently(
        spark, lambda model_type: train.tune(workspace, games, model_type), MODEL_TYPES
    )
    return workspace


@pytest.mark.parametrize("kind", MODEL_TYPES)
def test_best_hyperparameters_have_highest_auc_within_expected_range(
    spark, searched, kind
):
    rows = spark.read.parquet(searched.path(f"reports/search_{kind}")).collect()
    (best,) = [row for row in rows if row.is_best]
    assert (
        len(rows) == len({row.mean_auc for row in rows}) == 4
        and best.train_rows >= 8000
    )
    assert best.mean_auc == max(row.mean_auc for row in rows)
    assert 0.58 < best.mean_auc < 0.8 and 0 < best.std_auc < 0.05
