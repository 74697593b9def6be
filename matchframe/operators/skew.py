"""Hot key detection and salted joins for skewed data.

One team, league or player can account for a large share of a table. Hot keys are *estimated* from a
sample; the estimate only affects partitioning and never changes a result.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchframe.columns import SIDES

MIN_ROWS_SETTING = "spark.matchframe.hotKey.minRows"
_DEFAULT_MIN_ROWS = 25_000
# Any key outside the largest few thousand is too small a share of the table to cause a straggler task.
_MAX_HOT_KEYS = 4096
_MAX_SPLITS = 32_768
_SAMPLES_PER_HOT_KEY = 100


@dataclass(frozen=True)
class HotKeys:
    """Hot key hashes, the estimated row count of the largest key, and the target row count per split."""

    hashes: list[int]
    largest: int
    piece_rows: int

    def contain(self, *key_cols: Column | str) -> Column:
        return F.xxhash64(*key_cols).isin(self.hashes)


def hash_sample_filter(stride: int, row_key: Sequence[str]) -> Column:
    """Return a predicate that deterministically samples about one in ``stride`` rows, for size estimation.

    Spark pushes a filter on the row key below deduplication and joins on that key, so the estimate
    costs only a narrow scan and a minimal shuffle.
    """
    return F.pmod(F.xxhash64(*row_key), F.lit(stride)) == 0


def find_hot_keys(
    df: DataFrame, key_cols: Sequence[str], row_key: Sequence[str]
) -> HotKeys | None:
    """Estimate which keys would each exceed an average shuffle partition. Return None if there are none."""
    conf = df.sparkSession.conf
    min_rows = int(conf.get(MIN_ROWS_SETTING, str(_DEFAULT_MIN_ROWS)))
    num_partitions = int(conf.get("spark.sql.shuffle.partitions"))
    stride = max(1, min_rows // _SAMPLES_PER_HOT_KEY)

    sampled_hashes = df.filter(hash_sample_filter(stride, row_key)).select(
        F.xxhash64(*key_cols).alias("hash")
    )
    counts = (
        sampled_hashes.rollup("hash")
        .agg((F.count("*") * stride).alias("size"))
        .filter(F.col("size") >= min_rows)
    )
    key_sizes = dict(
        counts.orderBy(F.desc("size"), "hash").limit(_MAX_HOT_KEYS + 1).collect()
    )

    skew_threshold = max(min_rows, key_sizes.pop(None, 0) // num_partitions)
    hot_key_sizes = {
        key_hash: size for key_hash, size in key_sizes.items() if size >= skew_threshold
    }
    if not hot_key_sizes:
        return None
    rows_per_split = max(
        skew_threshold // 4, math.ceil(sum(hot_key_sizes.values()) / _MAX_SPLITS)
    )
    return HotKeys(list(hot_key_sizes), max(hot_key_sizes.values()), rows_per_split)


def can_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``df`` is within the session's auto-broadcast join threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def join_lookup(
    df: DataFrame, lookup: DataFrame, join_key: Sequence[str], row_key: Sequence[str]
) -> DataFrame:
    """Left-join a lookup table with few rows per key, handling join key skew in ``df``.

    A small lookup table is broadcast. Otherwise, hot keys are salted by ``row_key``, the columns that
    identify a row.
    """
    hot_keys = None if can_broadcast(lookup) else find_hot_keys(df, join_key, row_key)
    return _salted_join(df, lookup, join_key, row_key, hot_keys, join_key)


def join_home_away_lookups(
    games: DataFrame,
    *lookups: DataFrame,
    row_key: Sequence[str] = ("game_id",),
    condition: str | None = None,
) -> DataFrame:
    """Join each per-team lookup table to the games twice, prefixing its columns with ``home_`` and ``away_``.

    The join key is ``team_id``, plus ``season`` if the table has it. ``condition`` is an additional SQL
    predicate with ``{side}`` as a placeholder for the prefix. Skew is handled as in :func:`join_lookup`.
    """
    broadcastable = [can_broadcast(lookup) for lookup in lookups]
    hot_keys = None
    if not all(broadcastable):
        teams = games.select(
            F.explode(F.array("home_team_id", "away_team_id")).alias("team_id"),
            *row_key,
        )
        hot_keys = find_hot_keys(teams, ["team_id"], row_key)
    for lookup, is_broadcastable in zip(lookups, broadcastable):
        shared_cols = ["season"] if "season" in lookup.columns else []
        for side in SIDES:
            prefixed = lookup.toDF(
                *[
                    name if name in shared_cols else f"{side}_{name}"
                    for name in lookup.columns
                ]
            )
            predicate = F.expr(condition.format(side=side)) if condition else None
            team_key = [f"{side}_team_id"]
            games = _salted_join(
                games,
                prefixed,
                [*team_key, *shared_cols],
                row_key,
                None if is_broadcastable else hot_keys,
                team_key,
                predicate,
            )
    return games


def _salted_join(
    df: DataFrame,
    lookup: DataFrame,
    join_key: Sequence[str],
    row_key: Sequence[str],
    hot_keys: HotKeys | None,
    skewed_cols: Sequence[str],
    condition: Column | None = None,
) -> DataFrame:
    """Left-join ``lookup``, salting the hot keys of ``skewed_cols`` and replicating their lookup rows per salt."""
    if hot_keys:
        num_salts = math.ceil(hot_keys.largest / hot_keys.piece_rows)
        # Equal values only produce the same hash if they have the same data type.
        lookup_key = [
            F.col(name).try_cast(df.schema[name].dataType) for name in skewed_cols
        ]
        df = df.withColumn(
            "_salt",
            F.when(
                hot_keys.contain(*skewed_cols),
                F.pmod(F.hash(*row_key), F.lit(num_salts)),
            ).otherwise(0),
        )
        max_salt = F.when(hot_keys.contain(*lookup_key), num_salts - 1).otherwise(0)
        lookup = lookup.withColumn("_salt", F.explode(F.sequence(F.lit(0), max_salt)))
        join_key = [*join_key, "_salt"]
    key_aliases = {name: f"_their_{name}" for name in join_key}
    join_conditions = [
        F.expr(f"{name} = {alias}") for name, alias in key_aliases.items()
    ]
    if condition is not None:
        join_conditions.append(condition)
    return df.join(
        lookup.withColumnsRenamed(key_aliases), join_conditions, "left"
    ).drop("_salt", *key_aliases.values())
