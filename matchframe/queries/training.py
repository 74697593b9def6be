"""Queries for model training, hyperparameter tuning and evaluation."""

import hashlib

from pyspark.sql import DataFrame, SparkSession

from matchframe import __version__
from matchframe.columns import PREGAME_FEATURES, home_away_columns
from matchframe.models import forests, split, tuning
from matchframe.models.model import TrainingSet, get_mllib_max_rows
from matchframe.models.store import ModelStore
from matchframe.operators import feature_lists
from matchframe.operators.features import RELATIVE_MEASURES
from matchframe.operators.reports import is_home_pick
from matchframe.plans import train
from matchframe.queries.features import postgame_features, pregame_features
from matchframe.session import run_concurrently, shuffles_released
from matchframe.sources.dataset import read_table
from matchframe.sources.files import FilePath
from matchframe.sources.workspace import Workspace, materialize


def get_shared_model_store(spark: SparkSession, data_dir: str) -> ModelStore:
    """Return the model store shared across queries, keyed by the package version and the game files' signatures."""
    signatures = [
        FilePath(spark, f"{data_dir}/{name}.parquet").signature()
        for name in ("game_schedule", "game_stats")
    ]
    digest = hashlib.sha256("\n".join([__version__, *signatures]).encode()).hexdigest()
    return train.get_model_store(Workspace.shared(spark, f"trained-{digest[:16]}"))


def build_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the pregame features to avoid recomputing them on each training pass."""
    return materialize(pregame_features(spark, data_dir))


def build_differences_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training table for a model of team differentials, pruning unused features from large inputs.

    Small inputs use :func:`build_training_table` as is: pruning would gain little, and a different data layout
    changes floating-point rounding in the scaling statistics, as well as some splits.
    """
    if read_table(spark, data_dir, "game_schedule").count() <= get_mllib_max_rows(
        spark
    ):
        return build_training_table(spark, data_dir)
    return materialize(
        pregame_features(spark, data_dir).select(
            "game_id", "home_win", *home_away_columns(RELATIVE_MEASURES)
        )
    )


def train_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save all three random forests on the 56 postgame features, and return their test set metrics."""
    workspace = Workspace.fresh(spark, "train")
    with shuffles_released(spark):
        model_data = workspace.table("processed/model_data").write(
            postgame_features(spark, data_dir)
        )
    _, metrics = train.evaluate(
        workspace,
        model_data,
        train.train_forests(
            train.get_model_store(workspace, hindsight=True), model_data
        ),
    )
    return metrics


def train_on_feature_lists(
    spark: SparkSession, data_dir: str, test_fraction: float = split.TEST_FRACTION
) -> DataFrame:
    """Train and save random forests on each model's latest feature list, and return their test set predictions."""
    latest_lists = feature_lists.get_latest_feature_lists(
        read_table(spark, data_dir, "feature_lists")
    )
    model_data = materialize(postgame_features(spark, data_dir))
    return train.train_on_lists(
        Workspace.fresh(spark, "train"), model_data, latest_lists, test_fraction
    )


def _predict_test_games(
    spark: SparkSession, data_dir: str, targets: list[str]
) -> DataFrame:
    model_data = build_training_table(spark, data_dir)
    models = train.train_forests(
        get_shared_model_store(spark, data_dir), model_data, targets
    )
    predictions, _ = train.evaluate(Workspace.fresh(spark, "train"), model_data, models)
    return predictions


def win_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the win model on pregame features, and return its predictions for test games that had a winner."""
    predictions = split.label_decided_games(
        _predict_test_games(spark, data_dir, ["home_win"])
    )
    return predictions.select(
        "game_id",
        "label",
        "win_probability",
        is_home_pick().cast("int").alias("prediction"),
    )


def score_regressors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save both score models on pregame features, and return their test set predictions."""
    return _predict_test_games(spark, data_dir, ["home_score", "away_score"]).drop(
        "home_win"
    )


def _tune(
    spark: SparkSession, data_dir: str, model_type: str, grid: tuning.Grid | None
) -> DataFrame:
    training_set = train.prepare_tuning_data(build_training_table(spark, data_dir))
    return train.tune(
        Workspace.fresh(spark, "tune"), training_set, model_type, grid
    ).scores.drop("n_folds")


def tune_logistic(
    spark: SparkSession, data_dir: str, grid: tuning.Grid | None = None
) -> DataFrame:
    """Cross-validate a logistic win model's regularization type and strength, then refit and save the best model."""
    return _tune(spark, data_dir, "logistic", grid)


def tune_forest(
    spark: SparkSession, data_dir: str, grid: tuning.Grid | None = None
) -> DataFrame:
    """Cross-validate a random forest's leaf size and feature sampling, then refit and save the best model."""
    return _tune(spark, data_dir, "forest", grid)


def tune_boosting(
    spark: SparkSession, data_dir: str, grid: tuning.Grid | None = None
) -> DataFrame:
    """Cross-validate the depth and learning rate of gradient-boosted trees, then refit and save the best model."""
    return _tune(spark, data_dir, "boosting", grid)


def tune_and_compare_models(
    spark: SparkSession,
    data_dir: str,
    num_folds: int = split.NUM_FOLDS,
    test_fraction: float = split.TEST_FRACTION,
) -> DataFrame:
    """Tune and save all three win model types, and rank them on the same test set."""
    return train.tune_and_compare(
        Workspace.fresh(spark, "tune"),
        build_training_table(spark, data_dir),
        num_folds,
        test_fraction,
    )


def top_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most important features for the random forest and logistic win models."""
    games = split.filter_training_games(
        split.with_split(build_training_table(spark, data_dir))
    )
    training_set = TrainingSet.prepare(games, "home_win", PREGAME_FEATURES)
    estimators = {
        "forest": forests.build_forest_estimator("home_win"),
        "logistic": tuning.logistic(training_set.scaling.rows),
    }
    return train.top_features(
        spark,
        dict(
            zip(
                estimators,
                run_concurrently(spark, training_set.fit, estimators.values()),
            )
        ),
    )


def season_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the win model on each season, training only on earlier seasons."""
    return forests.backtest_by_season(build_training_table(spark, data_dir))
