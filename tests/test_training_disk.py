"""Test that training cleans up shuffle files it no longer needs, using synthetic games."""

import time
from pathlib import Path

import pytest

from matchframe.models import binned_trees, forests
from matchframe.models.model import MLLIB_MAX_ROWS_CONF
from matchframe.plans import train
from matchframe.queries import training
from tests.builders import game, append_input_file, settings


def list_shuffle_ids(spark) -> set[int]:
    """Return the IDs of shuffles with data files on local disk."""
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    return {
        int(file.name.split("_")[1])
        for path in local_dirs
        for file in Path(path).glob("*/shuffle_*.data")
    }


def count_remaining_shuffles(
    spark, baseline_ids: set[int], max_remaining: int = 0
) -> int:
    """Count shuffles not in ``baseline_ids``, waiting briefly for Spark to clean up all but ``max_remaining``."""
    deadline = time.monotonic() + 3
    while (
        len(list_shuffle_ids(spark) - baseline_ids) > max_remaining
        and time.monotonic() < deadline
    ):
        time.sleep(0.05)
    return len(list_shuffle_ids(spark) - baseline_ids)


def test_training_table_shuffles_are_cleaned_up_before_forest_training(
    spark, tmp_path, monkeypatch
):
    append_input_file(
        tmp_path, "game_schedule", [game(game_id, 1, 2) for game_id in range(1, 5)]
    )
    for table_name in ("game_stats", "team_stats"):
        append_input_file(tmp_path, table_name, [])
    baseline_ids = list_shuffle_ids(spark)

    def interrupt_training(store, df) -> None:
        raise InterruptedError(
            f"{count_remaining_shuffles(spark, baseline_ids)} shuffles, {len(df.collect())} games"
        )

    monkeypatch.setattr(train, "train_forests", interrupt_training)
    with pytest.raises(InterruptedError, match="^0 shuffles, 4 games"):
        training.train_models(spark, str(tmp_path))
    assert (
        spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled")
        == "false"
    )


@pytest.mark.parametrize("tried, kept", [("sqrt", [0, 0, 0]), ("all", [0, 1, 2])])
def test_forest_retains_only_shuffles_needed_for_histogram_subtraction(
    spark, monkeypatch, tried, kept
):
    features_df = spark.range(500).selectExpr(
        "id AS game_id", "id % 7 AS a", "id % 11 AS b", "id % 13 AS c"
    )
    games_df = features_df.selectExpr("*", "a + b + c AS home_score")
    fit_all = binned_trees.fit_all
    histograms = binned_trees._histograms
    baseline_ids = set()
    shuffle_counts = []

    def fit_all_spy(*args, **kwargs):
        baseline_ids.update(list_shuffle_ids(spark))
        return fit_all(*args, **kwargs)

    def histograms_spy(*args):
        shuffle_counts.append(
            count_remaining_shuffles(spark, baseline_ids, kept[len(shuffle_counts)])
        )
        return histograms(*args)

    monkeypatch.setattr(binned_trees, "fit_all", fit_all_spy)
    monkeypatch.setattr(binned_trees, "_histograms", histograms_spy)
    with settings(spark, {MLLIB_MAX_ROWS_CONF: "0"}):
        forests.train_forest(
            games_df,
            "home_score",
            ["a", "b", "c"],
            forests.ForestSettings(2, 3, score_features=tried),
        )
    assert shuffle_counts == kept and count_remaining_shuffles(spark, baseline_ids) == 0
