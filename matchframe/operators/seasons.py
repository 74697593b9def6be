"""Season tag validation, season date ranges and season selection."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchframe.functions.dates import (
    SEPTEMBER,
    is_season_code,
    season_of,
    default_season_bounds,
)


def check_season_tags(games: DataFrame) -> DataFrame:
    """Derive each game's season with October and September cutoffs, and flag whether its tag matches the former."""
    game_date = F.col("game_date")
    derived = games.withColumns(
        {
            "derived_season": season_of(game_date),
            "september_season": season_of(game_date, SEPTEMBER),
        }
    )
    return derived.withColumn(
        "tag_matches", (F.col("season") == F.col("derived_season")).eqNullSafe(True)
    )


def get_season_bounds(games: DataFrame, seasons: DataFrame) -> DataFrame:
    """Return the first and last game date of each league's ``seasons``, or default bounds for those without games."""
    join_key = ["league_id", "season"]
    date_ranges = games.groupBy(*join_key).agg(
        F.count("game_date").alias("games"),
        F.min("game_date").alias("first"),
        F.max("game_date").alias("last"),
    )
    default_start, default_end = default_season_bounds(F.col("season"))
    valid_seasons = (
        seasons.select(join_key).distinct().filter(is_season_code(F.col("season")))
    )
    return valid_seasons.join(date_ranges, join_key, "left").select(
        *join_key,
        F.coalesce("games", F.lit(0)).alias("games"),
        F.coalesce("first", default_start).alias("start_date"),
        F.coalesce("last", default_end).alias("end_date"),
        F.isnull("first").alias("is_default"),
    )


def choose_season(
    season_stats: DataFrame, requested_season: str | None = None
) -> str | None:
    """Return the requested season if it has statistics, otherwise the maximum season, or None if there are none."""
    return season_stats.agg(
        F.coalesce(_season_if_present(requested_season), F.max("season"))
    ).first()[0]


def choose_league_seasons(season_stats: DataFrame, requested_season: str) -> DataFrame:
    """Return each league's ``chosen_season``: the requested one if it has statistics, else its latest season code."""
    latest_season = F.max(F.when(is_season_code(F.col("season")), F.col("season")))
    return season_stats.groupBy("league_id").agg(
        F.coalesce(_season_if_present(requested_season), latest_season).alias(
            "chosen_season"
        )
    )


def _season_if_present(season: str | None) -> Column:
    return F.max(F.when(F.col("season") == F.lit(season), F.col("season")))
