"""Helpers for building small literal DataFrames, such as a grid search summary."""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def create_literal_df(
    spark: SparkSession, records: Sequence[dict], schema: str
) -> DataFrame:
    """Embed the records in the query plan as a literal. Unlike ``createDataFrame``, this starts no Python workers."""
    rows = F.from_json(
        F.lit(json.dumps(list(records))),
        f"array<struct<{schema}>>",
        {"mode": "FAILFAST"},
    )
    return spark.range(1, numPartitions=1).select(F.inline(rows))


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return create_literal_df(spark, [], schema).limit(0)
