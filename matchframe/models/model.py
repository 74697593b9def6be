"""A fitted model together with the features and scaling that it expects."""

import math
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchframe.models import binned_trees
from matchframe.models.binned_trees import BinnedEnsemble
from matchframe.models.scaling import Scaling, raw_feature_array
from matchframe.models.split import label_decided_games
from matchframe.models.trials import content_digest
from matchframe.session import run_concurrently
from matchframe.sources.workspace import get_shared_dir

# Target -> prediction column.
OUTPUT_COLUMNS = {
    "home_win": "win_probability",
    "home_score": "predicted_home_score",
    "away_score": "predicted_away_score",
}
# Tree models use MLlib for up to this many training games, and ``binned_trees`` above that.
MLLIB_MAX_ROWS_CONF = "spark.matchframe.trees.mllibMaxRows"
_DEFAULT_MLLIB_MAX_ROWS = 150_000
_MAX_ROWS_PER_PARTITION = 1_000_000
_MIN_ROWS_PER_TASK = 1_800


class NotTrainableError(ValueError):
    """Raised when the training data is insufficient to fit a model."""


@dataclass(frozen=True)
class GameModel:
    """Predicts one ``target`` of a game from named feature columns."""

    target: str
    features: list[str]
    scaling: Scaling
    fitted: Model | BinnedEnsemble

    def absent_features(self, games: DataFrame) -> list[str]:
        """Return the expected feature columns that are missing from ``games``."""
        return [name for name in self.features if name not in games.columns]

    def predict(self, games: DataFrame) -> DataFrame:
        """Add the prediction column named in :data:`OUTPUT_COLUMNS`.

        Missing feature columns default to 0, and nulls are imputed with the training mean.
        """
        if isinstance(self.fitted, BinnedEnsemble):
            raw_features = raw_feature_array(self.features, games.columns)
            scale = self.scaling.standardizer(self.features)
            return games.withColumn(
                OUTPUT_COLUMNS[self.target], self.fitted.answer(raw_features, scale)
            )
        z_scores = self.scaling.z_scores(self.features, games.columns)
        scored = self.fitted.transform(
            games.withColumn("features", array_to_vector(z_scores))
        )
        prediction = (
            vector_to_array(F.col("probability"))[1]
            if self.target == "home_win"
            else F.col("prediction")
        )
        return scored.withColumn(OUTPUT_COLUMNS[self.target], prediction).drop(
            "features", "rawPrediction", "probability", "prediction"
        )

    def importances(self) -> list[tuple[str, float]]:
        """Return feature importances in descending order: normalised impurity reduction, or absolute coefficient."""
        is_linear = isinstance(self.fitted, LogisticRegressionModel)
        weights = (
            self.fitted.coefficients if is_linear else self.fitted.featureImportances
        )
        pairs = [
            (name, abs(float(weight)))
            for name, weight in zip(self.features, weights.toArray())
        ]
        return sorted(pairs, key=lambda pair: (-pair[1], pair[0]))


@dataclass(frozen=True)
class TrainingSet:
    """Standardised feature vectors, checkpointed to shared storage and reused across fits.

    A set prepared for a hyperparameter search has a content ``digest``, which later searches use to look up
    trials run on the same data.

    If ``is_large``, the vectors and their raw ``inputs`` are computed lazily from the games; see :attr:`stored`.
    Sets that were prepared together reference the same ``shared`` DataFrame, which has one column per target.
    """

    target: str
    features: list[str]
    scaling: Scaling
    vectors: DataFrame
    digest: str | None = None
    is_large: bool = False
    shared: DataFrame | None = None

    @classmethod
    def prepare(
        cls,
        games: DataFrame,
        target: str,
        features: Sequence[str],
        for_search: bool = False,
    ) -> "TrainingSet":
        """Build a training set, excluding ties for a win model. ``games`` is read twice, so pass a materialised table.

        MLlib's tree sampling depends on partitioning and row order. Both are determined here by
        ``game_id``, so the same games produce the same model regardless of their storage layout.
        """
        return cls._prepare_alike(games, [target], features, for_search)[0]

    @classmethod
    def prepare_each(
        cls, games: DataFrame, features: Mapping[str, Sequence[str]]
    ) -> dict[str, "TrainingSet"]:
        """Build a set per target, as in :meth:`prepare`. Score targets with the same features share stored vectors."""
        groups = defaultdict(list)
        for target, names in features.items():
            groups[target == "home_win", tuple(names)].append(target)
        prepared = run_concurrently(
            games.sparkSession,
            lambda targets: cls._prepare_alike(games, targets, features[targets[0]]),
            groups.values(),
        )
        return {
            training_set.target: training_set
            for group in prepared
            for training_set in group
        }

    @classmethod
    def _prepare_alike(
        cls,
        games: DataFrame,
        targets: Sequence[str],
        features: Sequence[str],
        for_search: bool = False,
    ) -> list["TrainingSet"]:
        if not features:
            raise NotTrainableError(
                f"there are no features to learn {' and '.join(targets)} from"
            )
        games = label_decided_games(games) if "home_win" in targets else games
        scaling = Scaling.fit(games, [*features, *targets])
        if not scaling.rows:
            raise NotTrainableError(
                f"there are no training games for {' and '.join(targets)}"
            )
        if "home_win" in targets and scaling.means["home_win"] in (0.0, 1.0):
            raise NotTrainableError(
                "the training games all have the same outcome, so there is a single class"
            )

        z_scores = scaling.z_scores(features, games.columns)
        id_cols = [name for name in ("game_id", "fold") if name in games.columns]
        is_large = scaling.rows > get_mllib_max_rows(games.sparkSession)
        vector_cols = {
            "features": array_to_vector(z_scores),
            **({"inputs": raw_feature_array(features)} if is_large else {}),
        }
        vectors = games.withColumns(vector_cols).select(
            *id_cols, *targets, *vector_cols
        )
        if not is_large:
            vectors = _repartition_and_checkpoint(vectors, scaling.rows, for_search)
        labels = {
            target: F.col(target).cast("double").alias("label") for target in targets
        }
        digest = (
            content_digest(games, [*id_cols, *targets, *features])
            if for_search
            else None
        )
        return [
            cls(
                name,
                list(features),
                scaling,
                vectors.select(*id_cols, labels[name], *vector_cols),
                digest,
                is_large,
                vectors,
            )
            for name in targets
        ]

    @cached_property
    def stored(self) -> DataFrame:
        """The checkpointed vectors. A large set is written on first access, since binned trees don't need it."""
        if not self.is_large:
            return self.vectors
        return _repartition_and_checkpoint(
            self.vectors.drop("inputs"),
            self.scaling.rows,
            for_search=self.digest is not None,
        )

    @property
    def scale(self) -> binned_trees.ScaleFn:
        """The function that standardises a large set's ``inputs``."""
        return self.scaling.standardizer(self.features)

    def fit(self, estimator: Estimator) -> GameModel:
        if self.is_large and binned_trees.supports(estimator):
            (fitted,) = binned_trees.fit_all(
                self.vectors,
                [(estimator, None)],
                scale=self.scale,
                rows=self.scaling.rows,
            )
        else:
            fitted = fit_serializable_model(estimator, self.stored)
        return GameModel(self.target, self.features, self.scaling, fitted)


def get_mllib_max_rows(spark: SparkSession) -> int:
    """Return the row count above which a training set is considered large."""
    return int(spark.conf.get(MLLIB_MAX_ROWS_CONF, str(_DEFAULT_MLLIB_MAX_ROWS)))


def group_training_sets(
    training_sets: Iterable[TrainingSet],
) -> list[list[TrainingSet]]:
    """Group large sets that were prepared together for :func:`fit_forests`. Every other set gets its own group."""
    groups = defaultdict(list)
    for training_set in training_sets:
        groups[
            id(training_set.shared if training_set.is_large else training_set)
        ].append(training_set)
    return list(groups.values())


def fit_forests(
    training_sets: Sequence[TrainingSet], forests: Sequence[Estimator]
) -> list[GameModel]:
    """Fit one forest per set in a :func:`group_training_sets` group, reading, binning and caching the games once."""
    if len(training_sets) == 1 or not all(map(binned_trees.supports, forests)):
        return [
            training_set.fit(forest)
            for training_set, forest in zip(training_sets, forests)
        ]
    first = training_sets[0]
    targets = [training_set.target for training_set in training_sets]
    vectors = first.shared.withColumns(
        {target: F.col(target).cast("double") for target in targets}
    )
    fits = [(forest, None) for forest in forests]
    fitted = binned_trees.fit_all(
        vectors, fits, len(fits), first.scale, first.scaling.rows, targets
    )
    return [
        GameModel(target, first.features, first.scaling, ensemble)
        for target, ensemble in zip(targets, fitted)
    ]


def fit_serializable_model(estimator: Estimator, vectors: DataFrame) -> Model:
    """Fit a model and drop its training summary so that it can always be serialised to executors.

    A classifier's training summary references the session, which can't be serialised once it has observed a query.
    """
    fitted = estimator.fit(vectors)
    if getattr(fitted, "hasSummary", False):
        fitted._java_obj.setSummary(vectors.sparkSession._jvm.scala.Option.empty())
    return fitted


def _repartition_and_checkpoint(
    vectors: DataFrame, num_rows: int, for_search: bool
) -> DataFrame:
    get_shared_dir(vectors.sparkSession)
    return (
        vectors.repartition(_get_num_partitions(num_rows, for_search), "game_id")
        .sortWithinPartitions("game_id")
        .checkpoint()
    )


def _get_num_partitions(num_rows: int, for_search: bool) -> int:
    """Return the partition count for training, independent of session and concurrency settings.

    Each partition sends a full set of statistics on every training pass, so small datasets get few partitions.
    The square root balances that per-partition overhead against task duration. A hyperparameter search needs
    fewer partitions because its many fits already keep the cores busy.
    """
    min_rows_per_task = _MIN_ROWS_PER_TASK * (8 if for_search else 1)
    return math.ceil(
        max(math.sqrt(num_rows / min_rows_per_task), num_rows / _MAX_ROWS_PER_PARTITION)
    )
