"""Standings and playoff seeds across all leagues and seasons."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchframe.operators.seasons import choose_league_seasons
from matchframe.operators.skew import join_lookup
from matchframe.operators.versions import top_per_group

LEAGUE_SEASON_KEY = ["league_id", "season"]
SEEDS_PER_CONFERENCE = 8
PLAYOFF_TEAMS = 2 * SEEDS_PER_CONFERENCE


def _filter_league_members(teams: DataFrame) -> DataFrame:
    return teams.filter(F.col("league_id").isNotNull())


def _points_sort_order() -> list[Column]:
    return [F.desc("pts"), F.asc("team_id")]


def get_league_team_stats(team_rates: DataFrame, teams: DataFrame) -> DataFrame:
    """Join season statistics to the teams table, keeping only teams that belong to a league."""
    return team_rates.join(_filter_league_members(teams), "team_id")


def conference_code() -> Column:
    """Return ``E`` if the conference contains "east", else ``W`` if it contains "west", else null. Ignores case."""
    conference = F.col("conference")
    return F.when(conference.rlike("(?i)east"), "E").when(
        conference.rlike("(?i)west"), "W"
    )


def assign_conferences(teams: DataFrame) -> DataFrame:
    """Add ``conference_code`` and keep only eastern and western teams."""
    return teams.withColumn("conference_code", conference_code()).dropna(
        subset="conference_code"
    )


def compute_standings(team_stats: DataFrame, places: int = PLAYOFF_TEAMS) -> DataFrame:
    """Return the top teams per league and season, ranked by points in ``standing``. Ties go to the lower team id."""
    return top_per_group(
        team_stats, LEAGUE_SEASON_KEY, _points_sort_order(), places, "standing"
    )


def compute_conference_seeds(team_stats: DataFrame) -> DataFrame:
    """Seed the top eight eastern and top eight western teams in each league and season."""
    conference_key = [*LEAGUE_SEASON_KEY, "conference_code"]
    seeded = top_per_group(
        assign_conferences(team_stats),
        conference_key,
        _points_sort_order(),
        SEEDS_PER_CONFERENCE,
        "seed",
    )
    return seeded.select(
        *LEAGUE_SEASON_KEY, "conference_code", "seed", "team_id", "pts"
    )


def compute_conference_balance(team_stats: DataFrame) -> DataFrame:
    """Count each league-season's top 16 teams by conference, and flag whether both conferences can be fully seeded."""
    # A league's top 16 are among the top 16 of their own conference, so one ranking feeds both counts.
    conference_stats = team_stats.withColumn("conference_code", conference_code())
    candidates = top_per_group(
        conference_stats,
        [*LEAGUE_SEASON_KEY, "conference_code"],
        _points_sort_order(),
        PLAYOFF_TEAMS,
        "seed",
    )
    ranked = compute_standings(candidates, places=3 * PLAYOFF_TEAMS)

    code = F.col("conference_code")
    is_top = F.col("standing") <= PLAYOFF_TEAMS
    is_seeded = F.col("seed") <= SEEDS_PER_CONFERENCE
    top_east = F.count_if(is_top & (code == "E"))
    top_west = F.count_if(is_top & (code == "W"))
    seeded_east = F.count_if(is_seeded & (code == "E"))
    seeded_west = F.count_if(is_seeded & (code == "W"))
    return ranked.groupBy(*LEAGUE_SEASON_KEY).agg(
        top_east.alias("top_east"),
        top_west.alias("top_west"),
        F.count_if(is_top & code.isNull()).alias("top_other"),
        ((top_east == SEEDS_PER_CONFERENCE) & (top_west == SEEDS_PER_CONFERENCE)).alias(
            "is_balanced"
        ),
        seeded_east.alias("seeded_east"),
        seeded_west.alias("seeded_west"),
        (seeded_east + seeded_west == PLAYOFF_TEAMS).alias("has_bracket"),
    )


def find_teams_missing_stats(team_stats: DataFrame, teams: DataFrame) -> DataFrame:
    """Find teams with no statistics for a season in which other teams in their league have them."""
    team_seasons = team_stats.groupBy("team_id").agg(
        F.collect_set("season").alias("own_seasons")
    )
    league_teams = _filter_league_members(teams).join(team_seasons, "team_id", "left")
    league_seasons = (
        league_teams.select("league_id", F.explode("own_seasons").alias("season"))
        .groupBy("league_id")
        .agg(F.collect_set("season").alias("league_seasons"))
    )
    missing_seasons = F.array_except(
        "league_seasons", F.coalesce("own_seasons", F.array())
    )
    return join_lookup(league_teams, league_seasons, ["league_id"], ["team_id"]).select(
        "league_id",
        F.explode(missing_seasons).alias("season"),
        "team_id",
        "team_name",
        "conference",
    )


def get_season_stats_with_fallback(
    team_stats: DataFrame, requested_season: str
) -> DataFrame:
    """Return each league's statistics for the requested season, or for its latest season with ``is_fallback`` set."""
    joined = join_lookup(
        team_stats,
        choose_league_seasons(team_stats, requested_season),
        ["league_id"],
        ["team_id"],
    )
    season_stats = joined.filter(F.col("season") == F.col("chosen_season")).drop(
        "chosen_season"
    )
    return season_stats.withColumn("is_fallback", F.col("season") != requested_season)
