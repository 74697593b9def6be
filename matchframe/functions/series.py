"""Exact win probabilities for a best-of-seven series, as closed-form column expressions."""

from math import comb

from pyspark.sql import Column
from pyspark.sql import functions as F

# The host of each game in a series: H is the team with home advantage.
VENUES = "HHAAHAH"
WINS_NEEDED = 4
SERIES_LENGTHS = range(WINS_NEEDED, len(VENUES) + 1)
# The playoff edge added to a single game's win probability, and the bounds used to clamp the result.
EDGE, FLOOR, CEILING = 0.05, 0.05, 0.95


def game_win_probabilities(
    home_host_prob: Column, away_host_prob: Column, edge_to: str = "seed"
) -> tuple[Column, Column]:
    """Return the home-game and away-game win probabilities of the team with home advantage.

    Each input column is the win probability of that game's host. The playoff edge is applied to the team with
    home advantage in all seven games (``"seed"``) or to the host of each game (``"host"``).
    """
    if edge_to == "seed":
        adjusted_away_prob = F.greatest(away_host_prob - EDGE, F.lit(FLOOR))
    elif edge_to == "host":
        adjusted_away_prob = F.least(away_host_prob + EDGE, F.lit(CEILING))
    else:
        raise ValueError(f"edge_to must be 'seed' or 'host', not {edge_to!r}")
    return F.least(home_host_prob + EDGE, F.lit(CEILING)), 1 - adjusted_away_prob


def series_win_probability_in(
    num_games: int, prob_h_sql: str, prob_a_sql: str
) -> Column:
    """Return the probability of winning the series in exactly ``num_games`` games.

    ``prob_h_sql`` and ``prob_a_sql`` are SQL expressions for the team's single-game win probability at venues H and A.
    It must win the last game and three earlier ones, which gives a sum of products of one binomial term per venue.
    """
    prior_venues = VENUES[: num_games - 1]
    games_h = prior_venues.count("H")
    games_a = prior_venues.count("A")
    win_splits = [(wins, WINS_NEEDED - 1 - wins) for wins in range(WINS_NEEDED)]
    terms = [
        f"{_binomial_pmf_sql(games_h, wins_h, prob_h_sql)} * {_binomial_pmf_sql(games_a, wins_a, prob_a_sql)}"
        for wins_h, wins_a in win_splits
        if wins_h <= games_h and wins_a <= games_a
    ]
    last_game_prob_sql = prob_h_sql if VENUES[num_games - 1] == "H" else prob_a_sql
    return F.expr(f"({' + '.join(terms)}) * ({last_game_prob_sql})")


def _binomial_pmf_sql(num_games: int, wins: int, prob_sql: str) -> str:
    return " * ".join(
        [
            str(comb(num_games, wins)),
            *[f"({prob_sql})"] * wins,
            *[f"(1 - ({prob_sql}))"] * (num_games - wins),
        ]
    )
