"""Tests for tree training on large datasets, run on a small set of synthetic games by lowering the row threshold."""

from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from matchframe.columns import PREGAME_FEATURES
from matchframe.models import binned_trees, forests
from matchframe.models.model import MLLIB_MAX_ROWS_CONF, TrainingSet
from matchframe.models.tree_tasks import BaggingSample, to_feature_major
from matchframe.plans import train
from matchframe.sources.workspace import materialize, get_shared_dir
from tests.builders import timestamp_at_hour, settings
from tests.work import measured_work

FEATURES = ["home_pts", "away_pts", "home_hits"]
LARGE_TRAINING_SET_CONF = {MLLIB_MAX_ROWS_CONF: "0"}


@pytest.fixture(scope="module")
def games(spark):
    features_df = spark.range(3000, numPartitions=1).selectExpr(
        "id AS game_id",
        "randn(1) AS home_pts",
        "floor(12 * rand(2)) / 4 AS away_pts",
        "randn(3) AS home_hits",
    )
    games_df = features_df.withColumn(
        "home_score", F.expr("greatest(floor(5 + home_pts - away_pts + randn(4)), 0)")
    )
    derived_columns = {
        "home_win": F.expr("double(home_score > 2)"),
        "season": F.expr("string(20222023 + game_id % 2 * 10001)"),
    }
    return materialize(games_df.withColumns(derived_columns))


def make_large_training_set(games_df, target: str) -> TrainingSet:
    with settings(games_df.sparkSession, LARGE_TRAINING_SET_CONF):
        return TrainingSet.prepare(games_df, target, FEATURES)


def test_bootstrap_weights_are_poisson_and_uncorrelated_between_trees():
    rng = np.random.default_rng(0)
    keys = rng.integers(2**64, size=200_000, dtype="u8")
    weights_a, weights_b = (
        BaggingSample(2 * int(rng.integers(2**63)) + 1, None, True, 1.0).weights(keys)
        for _ in range(2)
    )
    assert (
        weights_a.mean(),
        weights_a.var(),
        (weights_a == 0).mean(),
    ) == pytest.approx((1, 1, 1 / np.e), abs=0.01)
    assert abs(np.corrcoef(weights_a, weights_b)[0, 1]) < 0.01


def test_large_backtest_leaves_no_checkpoints_or_persisted_rdds(spark, games):
    def get_materialized_rdds() -> set:
        return {
            *Path(urlparse(get_shared_dir(spark)).path).glob("*/rdd-*"),
            *spark._jsc.getPersistentRDDs(),
        }

    games_df = games.withColumns(
        {name: F.lit(0) for name in PREGAME_FEATURES if name not in FEATURES}
    )
    rdds_before = get_materialized_rdds()
    with settings(spark, LARGE_TRAINING_SET_CONF):
        (row,) = forests.backtest_by_season(games_df).collect()
    assert get_materialized_rdds() <= rdds_before
    assert (row.train_rows, row.test_rows) == (1500, 1500) and row.roc_auc > 0.8


def test_numpy_standardisation_matches_spark_expressions(games):
    hits_with_missing = F.expr(
        "array(NULL, double('nan'), double('-inf'), home_hits, home_hits)[int(game_id % 5)]"
    )
    training_set = make_large_training_set(
        games.withColumn("home_hits", hits_with_missing), "home_score"
    )
    arrow_table = training_set.vectors.select(
        "inputs", vector_to_array(F.col("features")).alias("scores")
    ).toArrow()
    raw, expected = (
        to_feature_major(column.combine_chunks(), len(FEATURES))
        for column in arrow_table.columns
    )
    assert np.count_nonzero(~np.isfinite(raw)) == 1800
    assert np.array_equal(training_set.scale(raw), expected)


@pytest.mark.parametrize(
    "millions, cores, expected",
    [(1, 8, 2), (10, 8, 8), (10, 12, 6), (50, 12, 36), (9, 1, 5)],
)
def test_partition_count_aligns_with_core_count(millions, cores, expected):
    assert (
        binned_trees._choose_num_partitions(millions * 10**6, cores, least=2)
        == expected
    )


def test_parent_histograms_are_not_reshuffled(spark, games):
    training_set = make_large_training_set(games, "home_score")
    rows_shuffled = []
    for depth in (1, 3):
        with measured_work(spark) as metrics:
            training_set.fit(
                forests.build_forest_estimator(
                    "home_score", forests.ForestSettings(trees=1, max_depth=depth)
                )
            )
        rows_shuffled.append(metrics.rows_shuffled)
    num_partitions = binned_trees._choose_num_partitions(
        3000, spark.sparkContext.defaultParallelism, least=2
    )
    assert rows_shuffled[1] - rows_shuffled[0] == 2 * num_partitions


def test_score_forests_share_binning_and_match_separate_fits(spark, games, workspace):
    games_df = games.withColumn("away_score", F.expr("game_id % 4"))
    targets = ["home_score", "away_score"]
    forest_settings = forests.ForestSettings(trees=2, max_depth=2)
    with settings(spark, LARGE_TRAINING_SET_CONF), measured_work(spark) as metrics:
        models = train.train_forests(
            train.get_model_store(workspace),
            games_df,
            targets,
            FEATURES,
            0,
            settings=forest_settings,
        )
    # Expect one scan each for scaling statistics, bin edges and binning.
    assert 3 * 3000 <= metrics.rows_read < 3.1 * 3000
    for target in targets:
        separate_model = make_large_training_set(games_df, target).fit(
            forests.build_forest_estimator(target, forest_settings)
        )
        assert all(
            map(
                np.array_equal, models[target].fitted.trees, separate_model.fitted.trees
            )
        )


def test_large_model_predictions_match_on_raw_and_standardised_features(games):
    model = make_large_training_set(games, "home_score").fit(
        forests.build_forest_estimator("home_score", forests.ForestSettings(2, 4))
    )
    points_with_missing = F.expr(
        "array(NULL, double('nan'), double('-inf'), home_pts, home_pts)[int(game_id % 5)]"
    )
    upcoming_df = games.withColumn("home_pts", points_with_missing).drop("away_pts")
    predictions_df = model.predict(upcoming_df)
    assert "abs(" not in predictions_df._jdf.queryExecution().analyzed().toString()
    expected = model.fitted.answer(
        model.scaling.z_scores(FEATURES, upcoming_df.columns)
    )
    assert (
        predictions_df.filter(F.col("predicted_home_score") == expected).count() == 3000
    )
