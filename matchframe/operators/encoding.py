"""One-hot encoding with a vocabulary that is fitted once and reused at scoring time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchframe.operators.skew import join_lookup


def get_categorical_columns(columns: Sequence[str]) -> list[str]:
    """Return the conference and division columns."""
    return [name for name in columns if "conference" in name or "division" in name]


def _unpivot(df: DataFrame, key: Sequence[str], columns: Sequence[str]) -> DataFrame:
    entries = [
        F.struct(F.lit(name), F.col(name).cast("string"))
        for name in columns
        if name in df.columns
    ]
    return df.select(
        *key,
        F.inline(
            F.array(*entries).cast("array<struct<column_name: string, value: string>>")
        )
    )


def fit_vocabulary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's distinct categories, dropping the first in sort order as the reference category.

    The reference category is encoded as all false. Columns missing from ``df`` are skipped.
    """
    categories = _unpivot(df, [], columns).dropna().distinct()
    reference_categories = categories.groupBy("column_name").agg(
        F.min("value").alias("value")
    )
    return categories.join(
        reference_categories, ["column_name", "value"], "left_anti"
    ).select(
        "column_name",
        F.col("value").alias("category"),
        F.concat_ws("_", "column_name", "value").alias("indicator"),
    )


def one_hot_encode(
    df: DataFrame, key: Sequence[str], columns: Sequence[str], vocabulary: DataFrame
) -> DataFrame:
    """Return one row per ``key`` and indicator, for any vocabulary size. Unseen and null values encode as all false."""
    joined = join_lookup(
        _unpivot(df, key, columns), vocabulary, ["column_name"], key
    ).dropna(subset="indicator")
    return joined.select(
        *key, "indicator", F.col("value").eqNullSafe(F.col("category")).alias("is_set")
    )
