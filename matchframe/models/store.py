"""Versioned model storage under ``<root>/<name>/<timestamp>/``, including each model's features and scaling."""

import json
from dataclasses import asdict
from datetime import datetime

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.ml.classification import (
    GBTClassificationModel,
    LogisticRegressionModel,
    RandomForestClassificationModel,
)
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import SparkSession

from matchframe.functions.dates import format_folder_timestamp
from matchframe.models.binned_trees import BinnedEnsemble
from matchframe.models.model import GameModel
from matchframe.models.scaling import Scaling
from matchframe.sources.files import FilePath

_MODEL_CARD_FILE = "card.json"
_MODEL_CLASSES = {
    model_class.__name__: model_class
    for model_class in (
        GBTClassificationModel,
        LogisticRegressionModel,
        RandomForestClassificationModel,
        RandomForestRegressionModel,
    )
}


class ModelUnavailable(LookupError):
    """Raised when a model was never saved or its latest version can't be read."""


class ModelStore:
    """Stores every version of every model. The model card is written last and acts as the commit marker."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._root = FilePath(spark, root)

    def save(self, name: str, model: GameModel, saved_at: datetime) -> None:
        version_dir = self._root / name / format_folder_timestamp(saved_at)
        if isinstance(model.fitted, BinnedEnsemble):
            model.fitted.save(self.spark, (version_dir / "fitted").path)
        else:
            model.fitted.write().overwrite().save((version_dir / "fitted").path)
        model_card = {
            "target": model.target,
            "learner": type(model.fitted).__name__,
            "features": model.features,
            "scaling": asdict(model.scaling),
        }
        (version_dir / _MODEL_CARD_FILE).write_text(json.dumps(model_card, indent=1))

    def versions(self, name: str) -> list[str]:
        """Return the timestamps of a model's committed versions, oldest first."""
        return [
            version
            for version in (self._root / name).names()
            if (self._root / name / version / _MODEL_CARD_FILE).exists()
        ]

    def load(self, name: str) -> GameModel:
        """Load the latest version of a model."""
        versions = self.versions(name)
        if not versions:
            raise ModelUnavailable(
                f"no model named {name!r} is saved in {self._root.path}"
            )
        version_dir = self._root / name / versions[-1]
        try:
            model_card = json.loads((version_dir / _MODEL_CARD_FILE).read_text())
            if model_card["learner"] == BinnedEnsemble.__name__:
                fitted = BinnedEnsemble.load(self.spark, (version_dir / "fitted").path)
            else:
                fitted = _MODEL_CLASSES[model_card["learner"]].load(
                    (version_dir / "fitted").path
                )
            return GameModel(
                model_card["target"],
                model_card["features"],
                Scaling(**model_card["scaling"]),
                fitted,
            )
        except (Py4JJavaError, PySparkException, KeyError, ValueError) as error:
            raise ModelUnavailable(
                f"the model in {version_dir.path} can't be read"
            ) from error
