"""Data quality checks on the raw layer that catch bad feeds before they reach a model."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchframe.columns import BOXSCORE_MEASURES, SIDES, home_away_columns
from matchframe.operators.skew import join_lookup, join_home_away_lookups
from matchframe.sources.schemas import TABLE_KEYS

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
# Quantiles have a rank error of at most 0.1%; distinct counts have an error of about 0.8% (2^14 registers).
_QUANTILE_ACCURACY = 1000
_SKETCH_BITS = 14


def _count_by_key(
    df: DataFrame, key_columns: Sequence[str], latest_columns: Sequence[str] = ()
) -> DataFrame:
    """Count rows and distinct fetches per key, taking ``latest_columns`` from the most recent fetch.

    Pre-aggregating by fetch spreads a skewed key with many fetches across all tasks.
    """
    fetch_counts = df.groupBy(*key_columns, "fetched_at", *latest_columns).agg(
        F.count("*").alias("copies")
    )
    return fetch_counts.groupBy(*key_columns).agg(
        F.sum("copies").alias("copies"),
        F.count("*").alias("fetches"),
        *[F.max_by(name, "fetched_at").alias(name) for name in latest_columns],
    )


def _build_audit_row(
    table_name: str, key_counts: DataFrame, is_orphan: Column
) -> DataFrame:
    total_rows = F.coalesce(F.sum("copies"), F.lit(0))
    total_fetches = F.coalesce(F.sum("fetches"), F.lit(0))
    return key_counts.agg(
        F.lit(table_name).alias("table_name"),
        total_rows.alias("total_rows"),
        F.count("*").alias("distinct_keys"),
        (total_rows - total_fetches).alias("repeated_rows"),
        (total_fetches - F.count("*")).alias("superseded_rows"),
        F.count_if(is_orphan).alias("orphan_keys"),
    )


def audit_keys(
    schedule: DataFrame,
    game_stats: DataFrame,
    team_stats: DataFrame,
    player_stats: DataFrame,
    teams: DataFrame,
) -> DataFrame:
    """Count duplicate rows, superseded rows and orphan keys, returning one row per raw table."""
    known_flag = F.lit(True).alias("known")
    known_teams = teams.select("team_id", known_flag)
    known_games = schedule.select("game_id").distinct().select("*", known_flag)

    games = join_home_away_lookups(
        _count_by_key(schedule, ["game_id"], home_away_columns(["team_id"])),
        known_teams,
    )
    boxscores = _count_by_key(game_stats, ["game_id"]).join(
        known_games, "game_id", "left"
    )
    audits = [
        _build_audit_row(
            "game_schedule", games, F.isnull("home_known") | F.isnull("away_known")
        ),
        _build_audit_row("game_stats", boxscores, F.isnull("known")),
    ]
    for name, df in {"team_stats": team_stats, "player_stats": player_stats}.items():
        key_counts = join_lookup(
            _count_by_key(df, TABLE_KEYS[name]),
            known_teams,
            ["team_id"],
            TABLE_KEYS[name],
        )
        audits.append(_build_audit_row(name, key_counts, F.isnull("known")))
    return reduce(DataFrame.unionByName, audits)


def find_boxscore_issues(games: DataFrame, boxscores: DataFrame) -> DataFrame:
    """Reconcile completed games with cleaned box scores and return unmatched, blank or inconsistent records."""
    is_blank = F.expr(
        " AND ".join(f"{name} = 0" for name in home_away_columns(BOXSCORE_MEASURES))
    )
    goals = boxscores.select(
        "game_id", "home_goals", "away_goals", is_blank.alias("is_blank")
    )
    issue = (
        F.when(F.isnull("is_blank"), "no_boxscore")
        .when(F.isnull("home_score"), "no_final_game")
        .when(F.col("is_blank"), "blank")
        .when(
            (F.col("home_goals") != F.col("home_score"))
            | (F.col("away_goals") != F.col("away_score")),
            "goals_differ",
        )
    )
    joined = games.select("game_id", "home_score", "away_score").join(
        goals, "game_id", "full"
    )
    issues = joined.select(
        "game_id",
        issue.alias("issue"),
        *home_away_columns(["score"]),
        *home_away_columns(["goals"]),
    )
    return issues.filter(F.col("issue").isNotNull())


def compute_boxscore_quantiles(games: DataFrame, boxscores: DataFrame) -> DataFrame:
    """Compute exact counts, min, max and approximate quantiles per season and measure, pooling home and away."""
    side_structs = [
        F.struct(
            *[
                F.col(f"{side}_{name}").cast("double").alias(name)
                for name in BOXSCORE_MEASURES
            ]
        )
        for side in SIDES
    ]
    pooled = (
        games.select("game_id", "season")
        .join(boxscores, "game_id")
        .select("season", F.inline(F.array(*side_structs)))
    )
    profiles = [
        F.struct(
            F.lit(name).alias("measure"),
            F.count(name).alias("n_values"),
            (F.count("*") - F.count(name)).alias("n_missing"),
            F.min(name).alias("min_value"),
            F.max(name).alias("max_value"),
            F.percentile_approx(
                name, list(QUANTILES.values()), _QUANTILE_ACCURACY
            ).alias("quantiles"),
        )
        for name in BOXSCORE_MEASURES
    ]
    measures = (
        pooled.groupBy("season")
        .agg(F.array(*profiles).alias("profiles"))
        .select("season", F.inline("profiles"))
    )
    return measures.withColumns(
        {name: F.get("quantiles", i) for i, name in enumerate(QUANTILES)}
    ).drop("quantiles")


def estimate_season_coverage(schedule: DataFrame, player_stats: DataFrame) -> DataFrame:
    """Estimate distinct games, teams and players per season and across all seasons.

    Totals are computed by merging the per-season HyperLogLog sketches, so the tables are scanned once.
    """
    schedule_entities = schedule.selectExpr(
        "season",
        "stack(3, 'game', game_id, 'team', home_team_id, 'team', away_team_id) AS (entity, id)",
    )
    player_entities = player_stats.selectExpr(
        "season", "'player' AS entity", "player_id AS id"
    )
    sketches = (
        schedule_entities.unionByName(player_entities)
        .filter(F.col("id").isNotNull())
        .groupBy("entity", "season")
        .agg(
            F.count("*").alias("mentions"),
            F.hll_sketch_agg("id", _SKETCH_BITS).alias("sketch"),
        )
    )
    # An unmerged sketch's estimate depends on update order. Union it with itself so that it depends only on the ids.
    sketch = F.hll_union(F.hll_union_agg("sketch"), F.hll_union_agg("sketch"))
    merged = sketches.groupingSets(
        [["entity", "season"], ["entity"]], "entity", "season"
    ).agg(
        (F.grouping("season") == 1).alias("is_total"),
        F.sum("mentions").alias("mentions"),
        F.hll_sketch_estimate(sketch).alias("approx_distinct"),
    )
    return merged.withColumn(
        "season", F.when(F.col("is_total"), "all").otherwise(F.col("season"))
    )
