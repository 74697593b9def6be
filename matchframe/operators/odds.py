"""Compute series odds from single-game win probabilities."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchframe.functions.numbers import is_probability
from matchframe.functions.series import (
    SERIES_LENGTHS,
    WINS_NEEDED,
    game_win_probabilities,
    series_win_probability_in,
)

PAIR_KEY = ["home_team_id", "away_team_id", "season"]
HOST_PROBABILITY_COLUMNS = ["p_home_hosts", "p_away_hosts"]
EVEN_PROBABILITY = 0.5
# Compare probabilities to 12 decimal places so that floating-point error never breaks a tie.
_COMPARISON_SCALE = 1e12


def get_pair_probabilities(quotes: DataFrame) -> DataFrame:
    """Return each team's probability of winning at home, for both orderings of every quoted pair.

    Uses the latest quote if ``quotes`` has ``fetched_at``; missing or invalid probabilities default to 0.5.
    ``is_quoted`` flags the orderings present in ``quotes``. Grouping by the unordered pair deduplicates
    quotes and combines both orderings in a single shuffle.
    """
    home_id = F.col("home_team_id")
    away_id = F.col("away_team_id")
    version = F.col("fetched_at") if "fetched_at" in quotes.columns else F.lit(0)
    probability = F.when(
        is_probability(F.col("win_probability")), F.col("win_probability")
    ).otherwise(EVEN_PROBABILITY)
    pairs = quotes.groupBy(
        "season",
        F.least(home_id, away_id).alias("low"),
        F.greatest(home_id, away_id).alias("high"),
    ).agg(
        F.max_by(probability, F.when(home_id <= away_id, version)).alias("low_hosts"),
        F.max_by(probability, F.when(home_id >= away_id, version)).alias("high_hosts"),
    )
    ordered_pairs = pairs.selectExpr(
        "season",
        """stack(2, false, low, high, low_hosts, high_hosts, true, high, low, high_hosts, low_hosts)
           AS (is_reversed, home_team_id, away_team_id, p_home_hosts, p_away_hosts)""",
    )
    distinct_pairs = ordered_pairs.filter(
        ~F.col("is_reversed") | (home_id != away_id)
    ).drop("is_reversed")
    return distinct_pairs.withColumn(
        "is_quoted", F.col("p_home_hosts").isNotNull()
    ).fillna(EVEN_PROBABILITY, HOST_PROBABILITY_COLUMNS)


def _quantize_probability(probability: Column) -> Column:
    return F.rint(probability * _COMPARISON_SCALE)


def with_series_odds(pairs: DataFrame, edge_to: str = "seed") -> DataFrame:
    """Add each team's exact series win probability, the expected length, the favourite and its most likely score.

    The home team is the favourite only if its probability exceeds 0.5. Equally likely scores resolve to the shorter series.
    """
    p_at_home, p_at_away = game_win_probabilities(
        F.col("p_home_hosts"), F.col("p_away_hosts"), edge_to
    )
    home_win_probs = {
        f"home_in_{length}": series_win_probability_in(length, "at_h", "at_a")
        for length in SERIES_LENGTHS
    }
    away_win_probs = {
        f"away_in_{length}": series_win_probability_in(length, "1 - at_h", "1 - at_a")
        for length in SERIES_LENGTHS
    }
    summary_exprs = {
        "home_win_probability": F.expr(" + ".join(home_win_probs)),
        "away_win_probability": F.expr(" + ".join(away_win_probs)),
        "avg_series_length": F.expr(
            " + ".join(f"{n} * (home_in_{n} + away_in_{n})" for n in SERIES_LENGTHS)
        ),
    }

    home_favoured = F.col("home_favoured")
    # Index i holds the probability that the favourite wins the series while losing i games.
    probs_by_games_lost = F.array(
        *[
            _quantize_probability(
                F.when(home_favoured, F.col(home_column)).otherwise(F.col(away_column))
            )
            for home_column, away_column in zip(home_win_probs, away_win_probs)
        ]
    )
    games_lost = F.array_position("by_games_lost", F.array_max("by_games_lost")) - 1
    prediction_exprs = {
        "winner_id": F.when(home_favoured, F.col("home_team_id")).otherwise(
            F.col("away_team_id")
        ),
        "home_wins": F.when(home_favoured, WINS_NEEDED).otherwise(games_lost),
        "away_wins": F.when(home_favoured, games_lost).otherwise(WINS_NEEDED),
    }
    return (
        pairs.withColumns({"at_h": p_at_home, "at_a": p_at_away})
        .withColumns({**home_win_probs, **away_win_probs})
        .withColumns(summary_exprs)
        .withColumn(
            "home_favoured",
            _quantize_probability(F.col("home_win_probability"))
            > _quantize_probability(F.lit(EVEN_PROBABILITY)),
        )
        .withColumn("by_games_lost", probs_by_games_lost)
        .withColumns(prediction_exprs)
        .drop(
            "at_h",
            "at_a",
            "home_favoured",
            "by_games_lost",
            *home_win_probs,
            *away_win_probs,
        )
    )
