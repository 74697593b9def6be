"""Training and model selection. Each job scans its input table several times, so materialize it first."""

import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from urllib.parse import quote

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from matchframe.columns import TARGETS
from matchframe.models import forests, split, tuning
from matchframe.models.model import (
    OUTPUT_COLUMNS,
    GameModel,
    TrainingSet,
    group_training_sets,
    fit_forests,
)
from matchframe.models.store import ModelStore, ModelUnavailable
from matchframe.models.trials import TrialLog
from matchframe.operators import feature_lists, metrics
from matchframe.operators.features import RELATIVE_FEATURES, relative_features
from matchframe.operators.versions import union_batches
from matchframe.plans.stages import resolve_run_timestamp
from matchframe.session import run_concurrently
from matchframe.sources.constants import create_literal_df
from matchframe.sources.workspace import Workspace, create_scratch_workspace

log = logging.getLogger(__name__)

TOP_FEATURES = 20
SELECTION_REPORT = "reports/feature_selection"


def get_model_store(workspace: Workspace, hindsight: bool = False) -> ModelStore:
    """Return the workspace's model store. Hindsight models, which use a game's own box score, are stored separately."""
    return ModelStore(
        workspace.spark, workspace.path("hindsight_models" if hindsight else "models")
    )


def choose_features(
    table: DataFrame, target: str, requested_features: Sequence[str] | None
) -> list[str]:
    """Return the requested features present in the table (all features if None), and warn about missing ones."""
    defaults = (
        feature_lists.DEFAULT_WIN_FEATURES
        if target == "home_win"
        else feature_lists.DEFAULT_SCORE_FEATURES
    )
    selection = feature_lists.select_features(
        feature_lists.get_candidate_features(table.columns),
        requested_features,
        defaults,
    )
    if selection.dropped:
        log.warning(
            "the training table lacks these features for %s: %s",
            target,
            selection.dropped,
        )
    return selection.selected


def train_forests(
    store: ModelStore,
    table: DataFrame,
    targets: Sequence[str] = TARGETS,
    features: Sequence[str] | None = None,
    test_share: float = split.TEST_FRACTION,
    run_ts: datetime | None = None,
    settings: forests.ForestSettings = forests.ForestSettings(),
) -> dict[str, GameModel]:
    """Fit one forest per target on the training split, and save each under its target name."""
    train_df, run_ts = split.filter_training_games(
        split.with_split(table, test_share)
    ), resolve_run_timestamp(run_ts)
    training_sets = TrainingSet.prepare_each(
        train_df, {name: choose_features(table, name, features) for name in targets}
    )

    def train_group(group: Sequence[TrainingSet]) -> list[GameModel]:
        models = fit_forests(
            group,
            [
                forests.build_forest_estimator(training_set.target, settings)
                for training_set in group
            ],
        )
        run_concurrently(
            store.spark, lambda model: store.save(model.target, model, run_ts), models
        )
        return models

    model_groups = run_concurrently(
        store.spark, train_group, group_training_sets(training_sets.values())
    )
    models = {model.target: model for group in model_groups for model in group}
    return {target: models[target] for target in targets}


def load_or_train(
    store: ModelStore,
    training_table_factory: Callable[[], DataFrame],
    targets: Sequence[str] = TARGETS,
) -> dict[str, GameModel]:
    """Load the saved forests, training any that are missing or unreadable. Builds the training table only if needed."""

    def try_load(target: str) -> GameModel | None:
        try:
            return store.load(target)
        except ModelUnavailable as exc:
            log.info("training %s: %s", target, exc)
            return None

    models = dict(zip(targets, run_concurrently(store.spark, try_load, targets)))
    missing_targets = [target for target, model in models.items() if model is None]
    if missing_targets:
        train_forests(store, training_table_factory(), missing_targets)
        models.update(
            zip(
                missing_targets,
                run_concurrently(store.spark, store.load, missing_targets),
            )
        )
    return models


def train_on_lists(
    workspace: Workspace,
    table: DataFrame,
    feature_lists_df: DataFrame,
    test_share: float = split.TEST_FRACTION,
    settings: forests.ForestSettings = forests.ForestSettings(),
) -> DataFrame:
    """Train forests on each ``model_name``'s ``features`` list, and return their predictions for the held-out games.

    The model named ``score`` predicts both scores; all others predict the winner. Each gets its own workspace under
    ``feature_lists/`` for models and reports. Feature selection results are written to ``reports/feature_selection``.
    """
    selections = feature_lists.select_features_per_model(
        feature_lists_df,
        feature_lists.get_candidate_features(table.columns),
        score_model="score",
    )
    scratch_workspace = create_scratch_workspace(workspace.spark)

    def train_and_predict(indexed_selection: tuple[int, Row]) -> None:
        index, selection = indexed_selection
        model_workspace = Workspace(
            workspace.spark,
            workspace.path(
                f"feature_lists/model-{quote(selection.model_name, safe='')}"
            ),
        )
        targets = (
            ["home_score", "away_score"]
            if selection.model_name == "score"
            else ["home_win"]
        )
        models = train_forests(
            get_model_store(model_workspace),
            table,
            targets,
            selection.selected,
            test_share,
            settings=settings,
        )
        predictions, _ = evaluate(model_workspace, table, models, test_share)
        predictions_by_target = {
            target: (
                split.label_decided_games(predictions)
                if target == "home_win"
                else predictions
            ).select(
                "game_id",
                F.col(target).cast("double").alias("actual"),
                F.col(OUTPUT_COLUMNS[target]).alias("prediction"),
            )
            for target in targets
        }
        df = union_batches(predictions_by_target, "target").withColumn(
            "n_features", F.lit(len(selection.selected))
        )
        metadata_columns = {
            name: F.lit(selection[name]) for name in ("model_name", "used_defaults")
        }
        scratch_workspace.save(str(index), df.withColumns(metadata_columns))

    jobs = enumerate(workspace.save(SELECTION_REPORT, selections).toLocalIterator())
    # Halve the parallelism because each feature list trains up to two forests.
    run_concurrently(workspace.spark, train_and_predict, jobs, tuning.PARALLELISM // 2)
    schema = (
        "model_name string, target string, game_id bigint, n_features int, used_defaults boolean, "
        "actual double, prediction double"
    )
    return workspace.spark.read.schema(schema).parquet(
        scratch_workspace.root, recursiveFileLookup=True
    )


def train_on_differences(
    store: ModelStore,
    table: DataFrame,
    kind: str,
    run_ts: datetime | None = None,
    **setting: object,
) -> GameModel:
    """Fit a win model of type ``kind`` on the home-minus-away features, and save it under that name.

    ``setting`` overrides the estimator's default hyperparameters, such as ``n_rounds`` or ``max_depth``.
    """
    train_df = split.filter_training_games(split.with_split(table)).withColumns(
        relative_features()
    )
    training_set = TrainingSet.prepare(train_df, "home_win", RELATIVE_FEATURES)
    model = training_set.fit(
        tuning.FAMILIES[kind].estimator(training_set.scaling.rows, **setting)
    )
    store.save(kind, model, resolve_run_timestamp(run_ts))
    return model


def evaluate(
    workspace: Workspace,
    table: DataFrame,
    models: Mapping[str, GameModel],
    test_share: float = split.TEST_FRACTION,
) -> tuple[DataFrame, DataFrame]:
    """Write and return the predictions and each model's evaluation metrics for the held-out games.

    For a win model, also write a report of per-class precision, recall and F1.
    """
    test_df = split.filter_test_games(split.with_split(table, test_share))
    predictions = forests.predict(test_df, models.values()).select(
        "game_id", *TARGETS, *[OUTPUT_COLUMNS[name] for name in models]
    )
    saved_predictions = workspace.save("reports/held_out_predictions", predictions)
    if "home_win" in models:
        workspace.save(
            "reports/win_class_report",
            metrics.class_report(split.label_decided_games(saved_predictions), []),
        )
    return saved_predictions, workspace.save(
        "reports/model_quality", forests.evaluate_models(saved_predictions, models)
    )


def prepare_tuning_data(
    table: DataFrame,
    folds: int = split.NUM_FOLDS,
    test_share: float = split.TEST_FRACTION,
) -> TrainingSet:
    """Prepare the decided training games and their cross-validation folds for concurrent fits."""
    train_df = split.filter_training_games(split.with_split(table, test_share, folds))
    return TrainingSet.prepare(
        train_df,
        "home_win",
        feature_lists.get_candidate_features(table.columns),
        for_search=True,
    )


def tune(
    workspace: Workspace,
    training_set: TrainingSet,
    kind: str,
    grid: tuning.Grid | None = None,
    run_ts: datetime | None = None,
    parallelism: int = tuning.PARALLELISM,
    keep_share: float = 1.0,
) -> tuning.Search:
    """Tune one win model type's hyperparameters, write all candidate scores and save the best model under ``kind``.

    Trial scores are cached in ``searches/``, so a later search on the same games runs only the missing trials.
    """
    trials_dir = workspace.path(f"searches/{kind}/{training_set.digest}")
    trial_log = TrialLog(workspace.spark, trials_dir) if training_set.digest else None
    result = tuning.search(training_set, kind, grid, parallelism, trial_log, keep_share)
    get_model_store(workspace).save(kind, result.model, resolve_run_timestamp(run_ts))
    workspace.save(f"reports/search_{kind}", result.scores)
    return result


def top_features(
    spark: SparkSession, models: Mapping[str, GameModel], count: int = TOP_FEATURES
) -> DataFrame:
    """Return each model's top features, ranked by importance and then by name."""
    records = [
        {
            "model_name": name,
            "feature_rank": rank,
            "feature": feature,
            "importance": importance,
        }
        for name, model in models.items()
        for rank, (feature, importance) in enumerate(
            model.importances()[:count], start=1
        )
    ]
    return create_literal_df(
        spark,
        records,
        "model_name string, feature_rank int, feature string, importance double",
    )


def tune_and_compare(
    workspace: Workspace,
    table: DataFrame,
    folds: int = split.NUM_FOLDS,
    test_share: float = split.TEST_FRACTION,
    grids: Mapping[str, tuning.Grid] | None = None,
    run_ts: datetime | None = None,
    parallelism: int = tuning.PARALLELISM,
    keep_share: float = 1.0,
) -> DataFrame:
    """Tune each model type in ``grids`` (default: all three quick grids), and rank them on the same held-out games.

    Writes the comparison and each model's confusion matrix, classification report and top features. Searches
    run sequentially, so there are at most ``parallelism`` concurrent fits.
    """
    spark, run_ts = workspace.spark, resolve_run_timestamp(run_ts)
    grids = grids or {
        kind: family.quick_grid for kind, family in tuning.FAMILIES.items()
    }
    training_set = prepare_tuning_data(table, folds, test_share)
    search_results = {
        kind: tune(
            workspace, training_set, kind, grids[kind], run_ts, parallelism, keep_share
        )
        for kind in grids
    }

    test_df = split.label_decided_games(
        split.filter_test_games(split.with_split(table, test_share, folds))
    )
    predictions_by_model = {
        kind: result.model.predict(test_df).select(
            "game_id", "label", "win_probability"
        )
        for kind, result in search_results.items()
    }
    predictions = workspace.save(
        "reports/comparison_predictions",
        union_batches(predictions_by_model, "model_name"),
    )
    workspace.save(
        "reports/confusion_matrix",
        metrics.confusion_matrix(predictions, ["model_name"]),
    )
    workspace.save(
        "reports/class_report", metrics.class_report(predictions, ["model_name"])
    )
    workspace.save(
        "reports/top_features",
        top_features(
            spark, {kind: result.model for kind, result in search_results.items()}
        ),
    )

    summaries = [
        {
            "model_name": kind,
            "train_rows": training_set.scaling.rows,
            "best_params": ", ".join(
                f"{name}={value}" for name, value in result.best_setting.items()
            ),
            "cv_auc": result.best_auc,
        }
        for kind, result in search_results.items()
    ]
    summary_df = create_literal_df(
        spark,
        summaries,
        "model_name string, train_rows bigint, best_params string, cv_auc double",
    )
    comparison = summary_df.join(
        metrics.win_metrics(predictions, ["model_name"]), "model_name", "left"
    ).select(
        "model_name",
        "train_rows",
        F.coalesce("games", F.lit(0)).alias("test_rows"),
        "best_params",
        "cv_auc",
        *metrics.WIN_METRICS,
    )
    return workspace.save("reports/model_comparison", metrics.rank_models(comparison))
