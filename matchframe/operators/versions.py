"""Union and diff batches, and deduplicate tables that keep every fetch to the latest record per key."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def union_batches(batches: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union batches by column name, adding the batch name as ``label_col``. Missing columns are null."""
    labelled_dfs = [
        df.select(F.lit(name).alias(label_col), "*") for name, df in batches.items()
    ]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        labelled_dfs,
    )


def signed_difference(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the distinct rows whose count changed from ``before`` to ``after``, with the delta in ``sign``.

    Rows are compared on the columns of ``before``. Null equals null, and NaN equals NaN.
    """
    signed = before.withColumn("sign", F.lit(-1)).union(
        after.select(*before.columns, F.lit(1))
    )
    return (
        signed.groupBy(before.columns)
        .agg(F.sum("sign").alias("sign"))
        .filter(F.col("sign") != 0)
    )


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``limit`` rows of each group, numbered from 1 in ``rank_col``.

    Spark applies the limit within each input partition before the shuffle, so even a heavily skewed
    group sends at most ``limit`` rows per partition to its task.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= limit)


def get_latest_records(
    df: DataFrame,
    key_cols: Sequence[str],
    version_cols: Sequence[str] = ("fetched_at",),
) -> DataFrame:
    """Return the latest full record for each key, ordered by ``version_cols``. Nulls sort as oldest."""
    return top_per_group(
        df, key_cols, [F.desc(name) for name in version_cols], 1, "_age"
    ).drop("_age")
