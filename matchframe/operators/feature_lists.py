"""Align a table's columns with a model's saved feature list.

Feature names are compared as string values because they are case-sensitive, while Spark column names are not.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchframe.columns import FORM_MEASURES, TARGETS, home_away_columns
from matchframe.operators.versions import get_latest_records
from matchframe.sources.constants import create_literal_df

# Fallback features for when none of a model's requested features are available.
DEFAULT_WIN_FEATURES = home_away_columns(
    [
        "wins",
        "losses",
        "pts",
        "goals_per_game",
        "goals_against_per_game",
        "powerplay_pct",
        "penalty_kill_pct",
        "win_pct",
    ]
) + home_away_columns(FORM_MEASURES)
DEFAULT_SCORE_FEATURES = DEFAULT_WIN_FEATURES + home_away_columns(
    ["shots_per_game", "shots_allowed"]
)

# League averages for imputing missing features. The first key that is a substring of the feature name applies.
WIN_FILL_VALUES = {
    "win_pct": 0.5,
    "goals_per_game": 3.0,
    "goals_against_per_game": 2.8,
    "powerplay_pct": 20.0,
    "penalty_kill_pct": 80.0,
    "last_n_wins": 2.5,
    "last_n_goals_scored": 3.0,
    "last_n_goals_conceded": 2.8,
    "wins": 41.0,
    "losses": 41.0,
    "pts": 90.0,
}
SCORE_FILL_VALUES = {"shots_per_game": 30.0, "shots_allowed": 30.0}


@dataclass(frozen=True)
class FeatureSelection:
    """The selected features, the requested features that are unavailable, and whether the defaults were used."""

    selected: list[str]
    dropped: list[str | None]
    used_defaults: bool


def get_latest_feature_lists(feature_lists: DataFrame) -> DataFrame:
    """Return the latest ``features`` list for each ``model_name``."""
    return get_latest_records(
        feature_lists, ["model_name"], ["saved_at", "list_id"]
    ).select("model_name", "features")


def get_candidate_features(columns: Sequence[str]) -> list[str]:
    """Return the home and away columns usable as features, excluding team IDs and targets."""
    excluded = {*TARGETS, *home_away_columns(["team_id"])}
    return [
        name
        for name in columns
        if name.startswith(("home_", "away_")) and name not in excluded
    ]


def select_features(
    candidates: Sequence[str],
    requested: Sequence[str | None] | None,
    defaults: Sequence[str] = DEFAULT_WIN_FEATURES,
) -> FeatureSelection:
    """Select the available requested features in order, falling back to ``defaults``. None selects all candidates."""
    if requested is None:
        return FeatureSelection(list(candidates), [], False)
    matched = [name for name in requested if name in candidates]
    dropped = [name for name in requested if name not in candidates]
    return FeatureSelection(
        matched or [name for name in defaults if name in candidates],
        dropped,
        not matched,
    )


def select_features_per_model(
    feature_lists: DataFrame, candidates: Sequence[str], score_model: str | None = None
) -> DataFrame:
    """Apply the :func:`select_features` rules to each model's list. ``score_model`` uses the score defaults."""

    def is_available(name: Column) -> Column:
        return name.isin(list(candidates)).eqNullSafe(True)

    is_score_model = F.col("model_name") == F.lit(score_model)
    defaults = F.when(is_score_model, F.lit(DEFAULT_SCORE_FEATURES)).otherwise(
        F.lit(DEFAULT_WIN_FEATURES)
    )
    used_defaults = ~F.exists("features", is_available)
    return feature_lists.select(
        "model_name",
        F.filter(
            F.when(used_defaults, defaults).otherwise(F.col("features")), is_available
        ).alias("selected"),
        F.filter("features", lambda name: ~is_available(name)).alias("dropped"),
        used_defaults.alias("used_defaults"),
    )


def get_fill_values(
    win_features: Sequence[str | None], score_features: Sequence[str | None] = ()
) -> dict[str, float]:
    """Map each feature to its league-average fill value. The win model takes precedence for shared features."""

    def resolve_values(
        names: Sequence[str | None], rules: dict[str, float]
    ) -> dict[str, float]:
        return {
            name: next(
                (rules[substring] for substring in rules if substring in name), 0.0
            )
            for name in names
            if name is not None
        }

    return {
        **resolve_values(score_features, SCORE_FILL_VALUES),
        **resolve_values(win_features, WIN_FILL_VALUES),
    }


def fill_missing_features(
    games: DataFrame, fill_values: Mapping[str, float]
) -> DataFrame:
    """Impute missing feature columns and null values with ``fill_values``."""
    return games.withColumns(
        {
            name: F.coalesce(_feature_or_null(name, games.columns), F.lit(value))
            for name, value in fill_values.items()
        }
    )


def _feature_or_null(name: str | None, available_columns: Sequence[str]) -> Column:
    return (F.col(name) if name in available_columns else F.lit(None)).cast("double")


def _feature_index(games: DataFrame, name: Column) -> Column:
    """Return the zero-based index of a feature in ``vector``, or null if it is missing from ``games``."""
    return (
        F.nullif(
            F.array_position(F.lit(get_candidate_features(games.columns)), name),
            F.lit(0),
        ).cast("int")
        - 1
    )


def _cross_join_games(games: DataFrame, entries: DataFrame) -> DataFrame:
    """Add a feature ``vector`` to each game and cross join with an ``entries`` table of any size.

    Games are hashed into as many buckets as there are shuffle partitions, and entries are replicated to each bucket.
    """
    num_buckets = int(games.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    vector = F.array(*get_candidate_features(games.columns)).cast("array<double>")
    bucketed_games = games.withColumns(
        {"vector": vector, "share": F.pmod(F.hash("game_id"), F.lit(num_buckets))}
    )
    return bucketed_games.join(
        entries.withColumn(
            "share", F.explode(F.sequence(F.lit(0), F.lit(num_buckets - 1)))
        ),
        "share",
    )


def build_training_matrices(games: DataFrame, selections: DataFrame) -> DataFrame:
    """Build the feature array and label per game and model from :func:`select_features_per_model` output."""
    entries = selections.withColumn(
        "positions", F.transform("selected", lambda name: _feature_index(games, name))
    )
    return _cross_join_games(games, entries).select(
        "model_name",
        "game_id",
        "used_defaults",
        F.size("positions").alias("n_features"),
        F.transform("positions", lambda position: F.get("vector", position)).alias(
            "feature_values"
        ),
        "home_win",
    )


def align_model_features(games: DataFrame, feature_lists: DataFrame) -> DataFrame:
    """Return the input value per model, game and listed feature, defaulting to 0 if it is missing."""
    entries = feature_lists.select(
        "model_name", F.posexplode("features").alias("index", "feature")
    )
    return _cross_join_games(
        games, entries.withColumn("position", _feature_index(games, F.col("feature")))
    ).select(
        "model_name",
        "game_id",
        (F.col("index") + 1).alias("feature_no"),
        "feature",
        F.coalesce(F.get("vector", "position"), F.lit(0.0)).alias("feature_value"),
        F.isnull("position").alias("is_absent"),
    )


def get_features_with_defaults(
    games: DataFrame, fill_values: Mapping[str, float]
) -> DataFrame:
    """Return one row per game and feature in ``fill_values``, imputing and flagging missing or null values."""
    records = [
        {"feature": name, "neutral": value} for name, value in fill_values.items()
    ]
    entries = create_literal_df(
        games.sparkSession, records, "feature string, neutral double"
    )
    observed_value = F.get("vector", "position")
    return _cross_join_games(
        games, entries.withColumn("position", _feature_index(games, F.col("feature")))
    ).select(
        "game_id",
        "feature",
        F.coalesce(observed_value, "neutral").alias("feature_value"),
        observed_value.isNull().alias("is_default"),
    )
