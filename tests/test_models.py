"""Test model training, tuning and persistence on small synthetic datasets where the stronger team tends to win."""

from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from matchframe.columns import TARGETS
from matchframe.models import forests, split
from matchframe.models.model import NotTrainableError
from matchframe.models.store import ModelUnavailable
from matchframe.plans import train
from matchframe.sources.workspace import materialize
from tests.builders import make_df, timestamp_at_hour
from tests.compare import assert_rows_equal

FEATURES = ["home_pts", "away_pts", "home_hits"]


@pytest.fixture(scope="module")
def games(spark):
    rng, rows = np.random.default_rng(0), []
    for game_id in range(900):
        home, away, noise = rng.normal(size=3)
        scores = rng.poisson(
            3 * np.exp([(home - away) / 4, (away - home) / 4])
        ).tolist()
        outcome = (np.sign(scores[0] - scores[1]) + 1) / 2
        rows.append(
            (game_id, *scores, outcome, home, away, None if game_id % 9 == 0 else noise)
        )
    schema = (
        "game_id bigint, home_score bigint, away_score bigint, home_win double, "
        + ", ".join(f"{name} double" for name in FEATURES)
    )
    return materialize(make_df(spark, schema, rows))


@pytest.fixture(scope="module")
def win_model(games):
    return forests.train_forest(games, "home_win", FEATURES)


def test_training_raises_on_empty_or_single_class_data(games):
    with pytest.raises(NotTrainableError, match="no training games"):
        forests.train_forest(games.limit(0), "home_score", FEATURES)
    with pytest.raises(NotTrainableError, match="single class"):
        forests.train_forest(games.filter("home_win > 0"), "home_win", FEATURES)


def test_forest_hyperparameter_defaults_and_overrides(spark):
    def get_hyperparams(target, *settings):
        forest = forests.build_forest_estimator(target, *settings)
        return (
            forest.getNumTrees(),
            forest.getMaxDepth(),
            forest.getFeatureSubsetStrategy(),
        )

    assert [get_hyperparams(target) for target in TARGETS] == [
        (100, 10, "sqrt"),
        (100, 10, "all"),
        (100, 10, "all"),
    ]
    assert get_hyperparams(
        "home_score", forests.ForestSettings(7, 20, score_features="0.5")
    ) == (7, 20, "0.5")


def test_train_on_lists_uses_listed_features_or_falls_back_to_defaults(
    spark, workspace, games
):
    rows = [("a/b", ["home_hits", "gone", "home_hits"]), ("score", [None])]
    features_df = make_df(spark, "model_name string, features array<string>", rows)
    scored_df = train.train_on_lists(
        workspace, games, features_df, 0.3, forests.ForestSettings(trees=5, max_depth=3)
    )
    test_df = split.filter_test_games(split.with_split(games, 0.3))
    assert_rows_equal(
        scored_df.groupBy(
            "model_name", "target", "n_features", "used_defaults"
        ).count(),
        [
            ("a/b", "home_win", 2, False, split.label_decided_games(test_df).count()),
            *[
                ("score", target, 2, True, test_df.count())
                for target in ("home_score", "away_score")
            ],
        ],
    )
    correlations = dict(
        scored_df.groupBy("model_name").agg(F.corr("actual", "prediction")).collect()
    )
    assert abs(correlations["a/b"]) < 0.2 < correlations["score"]
    report_df = spark.read.parquet(workspace.path(train.SELECTION_REPORT)).select(
        "model_name", "selected", "dropped"
    )
    assert_rows_equal(
        report_df,
        [
            ("a/b", ["home_hits"] * 2, ["gone"]),
            ("score", ["home_pts", "away_pts"], [None]),
        ],
    )


def test_training_is_invariant_to_row_order_and_partitioning(games, win_model):
    retrained_model = forests.train_forest(
        games.orderBy(F.desc("away_pts")).repartition(5), "home_win", FEATURES
    )
    assert_rows_equal(retrained_model.predict(games), win_model.predict(games))
    assert win_model.importances()[-1][0] == "home_hits"
    assert sum(
        importance for _, importance in win_model.importances()
    ) == pytest.approx(1)


def test_store_loads_latest_complete_version(workspace, games, win_model):
    store = train.get_model_store(workspace)
    with pytest.raises(ModelUnavailable, match="no model named 'forest'"):
        store.load("forest")
    store.save("forest", win_model, timestamp_at_hour(2))
    store.save("forest", replace(win_model, features=["older"]), timestamp_at_hour(1))
    Path(workspace.path("models/forest/20990101_000000/fitted")).mkdir(parents=True)
    loaded_model = store.load("forest")
    assert loaded_model.features == FEATURES
    assert_rows_equal(loaded_model.predict(games), win_model.predict(games))


def test_only_missing_or_unreadable_models_are_trained(workspace, games, win_model):
    store = train.get_model_store(workspace)
    store.save("home_win", win_model, timestamp_at_hour(0))
    store.save("home_score", win_model, timestamp_at_hour(0))
    # Deliberately corrupt the model card.
    Path(workspace.path("models/home_score/20250101_000000/card.json")).write_text("{")
    models = train.load_or_train(store, lambda: games)
    assert [model.target for model in models.values()] == TARGETS
    train.load_or_train(store, lambda: pytest.fail("nothing should be trained again"))
    assert [len(store.versions(target)) for target in TARGETS] == [1, 2, 1]


def test_comparison_saves_and_ranks_all_model_types(spark, workspace, games):
    grids = {
        "logistic": {"c_value": [0.1, 1.0]},
        "forest": {"n_trees": [10], "max_depth": [1, 3]},
        "boosting": {
            "n_rounds": [3],
            "max_depth": [2],
            "row_share": [0.8],
            "feature_share": [0.9],
            "min_gain": [0.1],
        },
    }
    rows = sorted(
        train.tune_and_compare(workspace, games, 2, 0.3, grids).collect(),
        key=lambda row: row.model_rank,
    )
    assert [row.roc_auc for row in rows] == sorted(
        (row.roc_auc for row in rows), reverse=True
    )
    for row in rows:
        assert row.roc_auc > 0.7 and row.cv_auc > 0.7
        assert (
            row.train_rows + row.test_rows == split.label_decided_games(games).count()
        )
        assert (
            train.get_model_store(workspace).load(row.model_name).features == FEATURES
        )
    for report, count in {
        "confusion_matrix": 12,
        "class_report": 12,
        "top_features": 9,
        "search_forest": 2,
    }.items():
        assert spark.read.parquet(workspace.path(f"reports/{report}")).count() == count
