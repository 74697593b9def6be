"""Train and evaluate the three random forests used for forecasts: a win classifier and two score regressors."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.ml import Estimator
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchframe.columns import PREGAME_FEATURES
from matchframe.functions.dates import is_season_code
from matchframe.models.model import (
    OUTPUT_COLUMNS,
    GameModel,
    NotTrainableError,
    TrainingSet,
)
from matchframe.models.split import SEED, label_decided_games
from matchframe.operators.metrics import win_metrics
from matchframe.operators.reports import is_home_pick
from matchframe.session import run_concurrently
from matchframe.sources.constants import create_empty_df
from matchframe.sources.workspace import materialize

# Caching each row's node ID avoids a traversal from the root on every pass, which takes a third of the training time.
FOREST_EXECUTION_PARAMS = {"seed": SEED, "cacheNodeIds": True, "maxMemoryInMB": 64}


@dataclass(frozen=True)
class ForestSettings:
    """Forest size and feature subset strategies. A strategy is a name such as ``"sqrt"``, a count or a fraction."""

    trees: int = 100
    max_depth: int = 10
    win_features: str = "sqrt"
    score_features: str = "all"


def build_forest_estimator(
    target: str, settings: ForestSettings = ForestSettings()
) -> Estimator:
    common_params = {
        "numTrees": settings.trees,
        "maxDepth": settings.max_depth,
        **FOREST_EXECUTION_PARAMS,
    }
    if target == "home_win":
        return RandomForestClassifier(
            featureSubsetStrategy=settings.win_features, **common_params
        )
    return RandomForestRegressor(
        featureSubsetStrategy=settings.score_features, **common_params
    )


def train_forest(
    games: DataFrame,
    target: str,
    features: Sequence[str] = PREGAME_FEATURES,
    settings: ForestSettings = ForestSettings(),
) -> GameModel:
    """Fit one forest on all of ``games``. Raises :class:`NotTrainableError` for empty or single-class data."""
    return TrainingSet.prepare(games, target, features).fit(
        build_forest_estimator(target, settings)
    )


def predict(games: DataFrame, models: Iterable[GameModel]) -> DataFrame:
    """Add each model's prediction column in a single pass over ``games``."""
    return reduce(lambda scored, model: model.predict(scored), models, games)


def evaluate_models(scored: DataFrame, models: Mapping[str, GameModel]) -> DataFrame:
    """Return accuracy or RMSE per target on held-out games, with a baseline that always predicts the training mean."""

    def build_metrics(target: str, model: GameModel) -> Column:
        actual, train_mean = F.col(target), model.scaling.means[target]
        if target == "home_win":
            actual = F.when(actual != 0.5, actual == 1)
            metric = "accuracy"
            score, baseline = (
                F.avg((actual == pred).cast("int"))
                for pred in (is_home_pick(), train_mean >= 0.5)
            )
        else:
            metric = "rmse"
            score, baseline = (
                F.sqrt(F.avg((actual - pred) ** 2))
                for pred in (F.col(OUTPUT_COLUMNS[target]), train_mean)
            )
        return F.struct(
            F.lit(target).alias("target"),
            F.lit(len(model.features)).alias("n_features"),
            F.lit(model.scaling.rows).cast("bigint").alias("train_rows"),
            F.count(actual).alias("test_rows"),
            F.lit(metric).alias("metric"),
            score.alias("score"),
            baseline.alias("baseline"),
        )

    metrics = F.array(
        *[build_metrics(target, model) for target, model in models.items()]
    )
    return scored.agg(metrics.alias("verdicts")).select(F.inline("verdicts"))


def backtest_by_season(pregame: DataFrame) -> DataFrame:
    """Evaluate a win model on each season after training it on earlier seasons. Pass a materialised pregame table."""
    spark = pregame.sparkSession
    season = F.col("season")
    games = label_decided_games(pregame).filter(is_season_code(season))
    seasons = sorted(row.season for row in games.select("season").distinct().collect())

    def score_season(test_season: str) -> DataFrame | None:
        try:
            model = train_forest(games.filter(season < test_season), "home_win")
        except NotTrainableError:
            return None
        return model.predict(games.filter(season == test_season)).select(
            "season",
            F.lit(model.scaling.rows).alias("train_rows"),
            "label",
            "win_probability",
            (F.col("label") == int(model.scaling.means["home_win"] >= 0.5))
            .cast("int")
            .alias("majority_is_right"),
        )

    schema = "season string, train_rows bigint, label int, win_probability double, majority_is_right int"
    scored_seasons = [
        df
        for df in run_concurrently(spark, score_season, seasons[1:])
        if df is not None
    ]
    scored = materialize(
        reduce(DataFrame.unionByName, scored_seasons, create_empty_df(spark, schema))
    )
    baselines = scored.groupBy("season", "train_rows").agg(
        F.avg("majority_is_right").alias("baseline_accuracy")
    )
    return baselines.join(win_metrics(scored, ["season"]), "season").select(
        "season",
        "train_rows",
        F.col("games").alias("test_rows"),
        "baseline_accuracy",
        "accuracy",
        "roc_auc",
    )
