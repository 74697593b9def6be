"""Deterministic split of games into training folds and a test set."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEED = 42
TEST_FRACTION = 0.2
NUM_FOLDS = 5
_NUM_BUCKETS = 100


def with_split(
    games: DataFrame,
    test_share: float = TEST_FRACTION,
    folds: int = NUM_FOLDS,
    seed: int = SEED,
) -> DataFrame:
    """Add ``bucket``, ``split`` and, for training games, ``fold``.

    Assignments depend only on a seeded hash of the game id. Unlike ``randomSplit``, they are stable
    across new data, repartitioning and task retries.
    """
    test_buckets = round(test_share * _NUM_BUCKETS)
    if (
        not 0 <= test_buckets < _NUM_BUCKETS
        or not 2 <= folds <= _NUM_BUCKETS - test_buckets
    ):
        raise ValueError(
            f"can't make {folds} folds beside a test share of {test_share}"
        )
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col("game_id").cast("string")))
    bucket = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % _NUM_BUCKETS
    is_test = F.col("bucket") < test_buckets
    return games.withColumn("bucket", bucket.cast("int")).withColumns(
        {
            "split": F.when(is_test, "test").otherwise("train"),
            "fold": F.when(~is_test, F.col("bucket") % folds),
        }
    )


def label_decided_games(games: DataFrame) -> DataFrame:
    """Filter to games with a winner and add ``label``: 1 for a home win, 0 for an away win."""
    return games.filter(F.col("home_win") != 0.5).withColumn(
        "label", F.col("home_win").cast("int")
    )


def filter_training_games(games: DataFrame) -> DataFrame:
    return games.filter(F.col("split") == "train")


def filter_test_games(games: DataFrame) -> DataFrame:
    return games.filter(F.col("split") == "test")
