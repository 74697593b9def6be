"""Measure feature drift between a model's training data and the games being scored."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Prevents floating-point error from flagging a value as outside the training range.
_TOLERANCE = 1e-9


def compute_training_profile(games: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute the row count, mean, population standard deviation, min and max per ``feature`` in a single pass.

    For empty input, ``train_rows`` is 0 and the other statistics are null.
    """

    def build_profile_sql(name: str) -> str:
        value_sql = f"double(`{name}`)"
        return f"""struct(
            '{name}' AS feature, count(*) AS train_rows, avg({value_sql}) AS train_mean,
            if(min({value_sql}) = max({value_sql}), 0, stddev_pop({value_sql})) AS train_deviation,
            min({value_sql}) AS train_least, max({value_sql}) AS train_greatest)"""

    profiles = F.expr(f"array({', '.join(map(build_profile_sql, features))})")
    return games.agg(profiles.alias("profiles")).select(F.inline("profiles"))


def compute_feature_drift(
    games: DataFrame,
    profile: DataFrame,
    features: Sequence[str],
    group_by: Sequence[str],
) -> DataFrame:
    """Compute drift metrics per group and feature against the baseline from :func:`compute_training_profile`.

    A high ``zero_rows`` suggests missing data, since missing values are scored as 0. ``outside_rows`` counts values
    outside the training range. ``mean_shift`` is in training standard deviations, or raw units for a constant feature.
    """
    numeric_features = games.select(
        *group_by, *[F.col(name).cast("double") for name in features]
    )
    unpivoted = numeric_features.unpivot(
        list(group_by), list(features), "feature", "value"
    ).join(F.broadcast(profile), "feature")
    value = F.col("value")
    profile_columns = ["train_rows", "train_mean", "train_deviation"]
    is_out_of_range = (F.col("train_least") - value > _TOLERANCE) | (
        value - F.col("train_greatest") > _TOLERANCE
    )
    drift = unpivoted.groupBy(*group_by, "feature", *profile_columns).agg(
        F.count("*").alias("scoring_rows"),
        F.avg(value).alias("scoring_mean"),
        F.count_if(value == 0).alias("zero_rows"),
        F.sum(is_out_of_range.cast("int")).alias("outside_rows"),
    )
    scale = F.when(F.col("train_deviation") == 0, 1.0).otherwise(
        F.col("train_deviation")
    )
    return drift.withColumn(
        "mean_shift", (F.col("scoring_mean") - F.col("train_mean")) / scale
    )
