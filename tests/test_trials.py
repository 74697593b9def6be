"""Test interrupted, extended and racing hyperparameter searches on synthetic games that favor the stronger team."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from matchframe.models.trials import content_digest
from matchframe.sources.workspace import materialize
from tests.builders import make_df


@pytest.fixture(scope="module")
def games(spark):
    random_df = spark.range(900, numPartitions=1).selectExpr(
        "id AS game_id",
        "randn(1) AS home_pts",
        "randn(2) AS away_pts",
        "randn(3) AS luck",
    )
    return materialize(
        random_df.withColumn(
            "home_win", F.expr("double(home_pts + luck > away_pts)")
        ).drop("luck")
    )


def test_digest_ignores_row_order_but_not_duplicates_or_null_position(spark):
    def digest(*rows: tuple) -> str:
        return content_digest(make_df(spark, "a int, b int", rows), ["a", "b"])

    assert digest((1, None), (2, 3)) == digest((2, 3), (1, None))
    assert (
        len(
            {
                digest(),
                digest((1, None)),
                digest((None, 1)),
                digest((1, None), (1, None)),
            }
        )
        == 4
    )
