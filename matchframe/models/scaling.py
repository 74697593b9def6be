"""Mean imputation and standardisation, fitted in one aggregation and applied as plain expressions."""

import json
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchframe.sources.files import FilePath


def _double_sql(name: str) -> str:
    return f"double(`{name.replace('`', '``')}`)"


def _finite_double_sql(name: str) -> str:
    """Return SQL that casts a feature to double and replaces non-finite values with null."""
    return f"if(abs({_double_sql(name)}) < double('inf'), {_double_sql(name)}, NULL)"


def raw_feature_array(
    features: Sequence[str], available: Sequence[str] | None = None
) -> Column:
    """Return ``features`` as an unimputed array of doubles. If ``available`` is given, features not in it are 0."""
    exprs = [
        _double_sql(name) if available is None or name in available else "0D"
        for name in features
    ]
    return F.expr(f"array({', '.join(exprs)})")


@dataclass(frozen=True)
class Scaling:
    """Per-feature mean and population standard deviation, fitted on ``rows`` rows.

    Unlike MLlib's imputer and scaler, it handles all-null features (mean 0) and constant features
    (standard deviation 1), and it keeps features as named columns.
    """

    rows: int
    means: dict[str, float]
    deviations: dict[str, float]

    @classmethod
    def fit(cls, games: DataFrame, features: Sequence[str]) -> "Scaling":
        """Compute the scaling statistics, treating null, NaN and infinite values as missing."""
        # In long format the plan has six aggregates instead of six per feature, so it stays within codegen limits.
        long_df = games.select(
            F.posexplode(raw_feature_array(features)).alias("position", "value")
        )
        long_df = long_df.withColumn("value", F.expr(_finite_double_sql("value")))
        stats = long_df.groupBy("position").agg(
            F.count("*"),
            F.count("value"),
            F.avg("value"),
            F.var_pop("value"),
            F.min("value"),
            F.max("value"),
        )
        num_rows = 0
        means = dict.fromkeys(features, 0.0)
        stddevs = dict.fromkeys(features, 1.0)
        for (
            position,
            num_rows,
            num_valid,
            mean,
            variance,
            min_value,
            max_value,
        ) in stats.collect():
            name = features[position]
            if min_value == max_value:
                means[name] = min_value or 0.0
            else:
                # Imputed values equal the mean, so they add to the count but not to the sum of squared deviations.
                means[name], stddevs[name] = (
                    mean,
                    (variance * num_valid / num_rows) ** 0.5,
                )
        return cls(num_rows, means, stddevs)

    def impute(self, games: DataFrame) -> DataFrame:
        """Replace missing values with the feature's mean, and count them per row in ``imputed_count``."""
        missing_count = F.expr(
            " + ".join(
                f"int({_finite_double_sql(name)} IS NULL)" for name in self.means
            )
        )
        return games.withColumns(
            {
                **{name: F.expr(self._filled(name)) for name in self.means},
                "imputed_count": missing_count,
            }
        )

    def standardize(self, games: DataFrame) -> DataFrame:
        """Replace every feature with its z-score; missing values become 0."""
        return games.withColumns(
            {
                name: F.expr(self._z_score(name, self._filled(name)))
                for name in self.means
            }
        )

    def z_scores(self, features: Sequence[str], available: Sequence[str]) -> Column:
        """Return the z-scores of ``features`` as an array, using a raw value of 0 for those not in ``available``."""
        exprs = [
            self._z_score(name, self._filled(name) if name in available else "0D")
            for name in features
        ]
        return F.expr(f"array({', '.join(exprs)})")

    def standardizer(
        self, features: Sequence[str]
    ) -> Callable[[np.ndarray], np.ndarray]:
        """Return a NumPy equivalent of :meth:`z_scores` for :func:`raw_feature_array` values, one row per feature.

        It runs on executors and, with dozens of features, is several times faster than Spark's generated code.
        """
        means = np.array([[self.means[name]] for name in features])
        stddevs = np.array([[self.deviations[name]] for name in features])
        return (
            lambda values: (np.where(np.isfinite(values), values, means) - means)
            / stddevs
        )

    def save(self, spark: SparkSession, path: str) -> None:
        FilePath(spark, path).write_text(json.dumps(asdict(self)))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Scaling":
        return cls(**json.loads(FilePath(spark, path).read_text()))

    def _filled(self, name: str) -> str:
        return f"coalesce({_finite_double_sql(name)}, double('{self.means[name]!r}'))"

    def _z_score(self, name: str, value: str) -> str:
        return f"({value} - double('{self.means[name]!r}')) / double('{self.deviations[name]!r}')"
