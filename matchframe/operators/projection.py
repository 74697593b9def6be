"""Project final standings from the home win probabilities of the remaining games."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchframe.operators import standings
from matchframe.operators.features import get_season_rates

POINTS_PER_WIN = 2


def compute_expected_points(
    games: DataFrame, team_rates: DataFrame, season: str | None
) -> DataFrame:
    """Return current and projected final points for each team that has ``season`` stats or appears in ``games``.

    ``games`` must include the home team's ``win_probability``; ties are not modelled. Probabilities are summed as
    decimals so that teams with the same probabilities get identical totals regardless of summation order.
    """
    home_prob_sql = "CAST(win_probability AS DECIMAL(19, 18))"
    team_win_probs = games.selectExpr(
        f"stack(2, home_team_id, 0 + {home_prob_sql}, away_team_id, 1 - {home_prob_sql}) AS (team_id, chance)"
    )
    remaining_totals = team_win_probs.groupBy("team_id").agg(
        F.count("*").alias("games_left"),
        F.sum("chance").cast("double").alias("expected_wins"),
    )
    teams = (
        get_season_rates(team_rates, season)
        .select("team_id", "pts")
        .join(remaining_totals, "team_id", "full")
        .fillna(0)
    )
    return teams.withColumns(
        {
            "season": F.lit(season).cast("string"),
            "projected_pts": F.col("pts") + POINTS_PER_WIN * F.col("expected_wins"),
        }
    )


def project_standings(expected_points: DataFrame, teams: DataFrame) -> DataFrame:
    """Add each team's league to :func:`compute_expected_points` output, plus conference and seed for projected qualifiers."""
    final_points = expected_points.select(
        "team_id", "season", F.col("projected_pts").alias("pts")
    )
    seeds = standings.compute_conference_seeds(
        standings.get_league_team_stats(final_points, teams)
    )
    points_with_league = expected_points.join(
        teams.select("team_id", "league_id"), "team_id", "left"
    )
    return points_with_league.join(
        seeds.select("team_id", "conference_code", "seed"), "team_id", "left"
    ).select(
        "team_id",
        *standings.LEAGUE_SEASON_KEY,
        "pts",
        "games_left",
        "expected_wins",
        "projected_pts",
        "conference_code",
        F.col("seed").alias("projected_seed"),
    )
