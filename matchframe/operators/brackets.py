"""Playoff brackets as a table: 15 series per league and season, linked by a fixed mapping of feeder series."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchframe.columns import SIDES
from matchframe.operators.odds import (
    EVEN_PROBABILITY,
    HOST_PROBABILITY_COLUMNS,
    PAIR_KEY,
    with_series_odds,
)
from matchframe.operators.skew import join_lookup, join_home_away_lookups
from matchframe.operators.standings import (
    LEAGUE_SEASON_KEY,
    PLAYOFF_TEAMS,
    SEEDS_PER_CONFERENCE,
)

SERIES_KEY = [*LEAGUE_SEASON_KEY, "round_no", "series_id"]
ROUNDS = range(1, 5)
CONFERENCES = ("E", "W")

# (round, series) -> the two series of the previous round whose winners meet in it.
FEEDER_SERIES = {
    (2, "E1"): ("E1", "E4"),
    (2, "E2"): ("E2", "E3"),
    (2, "W1"): ("W1", "W4"),
    (2, "W2"): ("W2", "W3"),
    (3, "E"): ("E1", "E2"),
    (3, "W"): ("W1", "W2"),
    (4, "F"): ("E", "W"),
}
TITLE_ODDS_COLUMNS = ["win_round_1", "win_round_2", "win_conference", "win_title"]


def _get_first_round_seeds(series_id: str) -> list[str]:
    """Return the seeds that meet in a first-round series, e.g. ``E2`` and ``E7`` for series ``E2``."""
    conference = series_id[0]
    seed = int(series_id[1:])
    return [series_id, f"{conference}{SEEDS_PER_CONFERENCE + 1 - seed}"]


def _get_eligible_seeds(round_no: int, series_id: str) -> list[str]:
    """Return the seeds that can reach a series, in top-to-bottom bracket order."""
    if round_no == 1:
        return _get_first_round_seeds(series_id)
    return [
        seed
        for feeder in FEEDER_SERIES[round_no, series_id]
        for seed in _get_eligible_seeds(round_no - 1, feeder)
    ]


_BRACKET_SEED_ORDER = _get_eligible_seeds(4, "F")


def _get_complete_playoff_fields(seeds: DataFrame) -> DataFrame:
    """Return one row per league-season that has all 16 seeds, collected into ``field`` in bracket order."""
    position = F.array_position(
        F.lit(_BRACKET_SEED_ORDER), F.concat("conference_code", "seed")
    ).alias("line")
    entrants = F.sort_array(
        F.collect_list(F.struct(position, "team_id", "conference_code", "seed", "pts"))
    )
    return (
        seeds.groupBy(*LEAGUE_SEASON_KEY)
        .agg(entrants.alias("field"))
        .filter(F.size("field") == PLAYOFF_TEAMS)
    )


def draw(seeds: DataFrame) -> DataFrame:
    """Create the 15 open series for each league-season with two full conferences; the better seed is at home."""
    first_round_rows = [
        f"1, '{_BRACKET_SEED_ORDER[position]}', field[{position}].team_id, field[{position + 1}].team_id"
        for position in range(0, PLAYOFF_TEAMS, 2)
    ]
    series_rows = [
        *first_round_rows,
        *[
            f"{round_no}, '{series_id}', NULL, NULL"
            for round_no, series_id in FEEDER_SERIES
        ],
    ]
    return _get_complete_playoff_fields(seeds).selectExpr(
        *LEAGUE_SEASON_KEY,
        f"stack({len(series_rows)}, {', '.join(series_rows)}) AS (round_no, series_id, home_team_id, away_team_id)",
        "0L AS home_wins",
        "0L AS away_wins",
        "CAST(NULL AS bigint) AS winner_id",
        "false AS completed",
    )


def enumerate_possible_games(seeds: DataFrame) -> DataFrame:
    """Return every home/away pairing of seeded teams: at most 16 x 15 per league-season."""
    home_teams, away_teams = (
        seeds.select(*LEAGUE_SEASON_KEY, F.col("team_id").alias(f"{side}_team_id"))
        for side in SIDES
    )
    return home_teams.join(away_teams, LEAGUE_SEASON_KEY).filter(
        F.col("home_team_id") != F.col("away_team_id")
    )


def next_pairings(brackets: DataFrame, points: DataFrame) -> DataFrame:
    """Return the teams for each series whose two feeders in ``brackets`` are completed with a winner.

    ``points`` has ``pts`` per team and season. The team with more points is at home, with ties going to the higher id.
    If either team's points are missing, the winner of the first feeder is at home.
    """
    map_entries = [
        f"'{round_no - 1}:{feeder}', named_struct('series_id', '{series_id}', 'is_first', {feeder == feeders[0]})"
        for (round_no, series_id), feeders in FEEDER_SERIES.items()
        for feeder in feeders
    ]
    next_series = F.try_element_at(
        F.expr(f"map({', '.join(map_entries)})"),
        F.concat_ws(":", "round_no", "series_id"),
    )
    winners = (
        brackets.withColumn("target", next_series)
        .filter(F.col("completed") & F.col("target").isNotNull())
        .groupBy(
            *LEAGUE_SEASON_KEY,
            (F.col("round_no") + 1).alias("round_no"),
            F.col("target.series_id").alias("series_id"),
        )
        .agg(
            F.max(F.when(F.col("target.is_first"), F.col("winner_id"))).alias(
                "home_team_id"
            ),
            F.max(F.when(~F.col("target.is_first"), F.col("winner_id"))).alias(
                "away_team_id"
            ),
        )
        .dropna(subset=["home_team_id", "away_team_id"])
    )
    winners_with_points = join_home_away_lookups(
        winners, points.select("team_id", "season", "pts"), row_key=LEAGUE_SEASON_KEY
    )
    return _assign_home_advantage(winners_with_points).select(
        *SERIES_KEY, "home_team_id", "away_team_id"
    )


def _assign_home_advantage(pairings: DataFrame) -> DataFrame:
    """After round 1, swap home and away if the away team has more points, or equal points and a higher id."""
    home = F.col("home_team_id")
    away = F.col("away_team_id")
    points_diff = F.col("away_pts") - F.col("home_pts")
    should_swap = (F.col("round_no") > 1) & (
        (points_diff > 0) | ((points_diff == 0) & (away > home))
    )
    return pairings.withColumns(
        {
            "home_team_id": F.when(should_swap, away).otherwise(home),
            "away_team_id": F.when(should_swap, home).otherwise(away),
        }
    )


def fill_open_series(brackets: DataFrame, pairings: DataFrame) -> DataFrame:
    """Update open series with the teams from :func:`next_pairings` and flag the updated rows as ``filled``."""
    advancing_teams = pairings.select(
        *SERIES_KEY, F.struct("home_team_id", "away_team_id").alias("arrivals")
    )
    should_fill = ~F.col("completed") & F.col("arrivals").isNotNull()
    team_columns = {
        name: F.when(should_fill, F.col("arrivals")[name]).otherwise(F.col(name))
        for name in ("home_team_id", "away_team_id")
    }
    return (
        brackets.join(advancing_teams, SERIES_KEY, "left")
        .withColumns({**team_columns, "filled": should_fill})
        .drop("arrivals")
    )


def decide_series(
    series: DataFrame, probabilities: DataFrame, edge_to: str = "seed"
) -> DataFrame:
    """Mark each series as won by its favourite. Pairs missing from :func:`odds.get_pair_probabilities` get even odds."""
    series_with_probabilities = join_lookup(
        series,
        probabilities.select(*PAIR_KEY, *HOST_PROBABILITY_COLUMNS),
        PAIR_KEY,
        LEAGUE_SEASON_KEY,
    ).fillna(EVEN_PROBABILITY, HOST_PROBABILITY_COLUMNS)
    return with_series_odds(series_with_probabilities, edge_to).withColumn(
        "completed", F.lit(True)
    )


def get_ready_series(
    brackets: DataFrame, round_no: int, points: DataFrame
) -> DataFrame:
    """Return a round's open series that have both teams after advancing the winners of their feeders."""
    series = brackets.filter((F.col("round_no") == round_no) & ~F.col("completed"))
    if round_no > 1:
        series = fill_open_series(
            series,
            next_pairings(brackets.filter(F.col("round_no") == round_no - 1), points),
        )
    return series.dropna(subset=["home_team_id", "away_team_id"]).select(
        brackets.columns
    )


def play_round(
    brackets: DataFrame,
    round_no: int,
    points: DataFrame,
    probabilities: DataFrame,
    edge_to: str = "seed",
) -> DataFrame:
    """Decide and return one round's series from :func:`get_ready_series`."""
    return decide_series(
        get_ready_series(brackets, round_no, points), probabilities, edge_to
    ).select(brackets.columns)


def get_round_status(brackets: DataFrame) -> DataFrame:
    """Return whether each round of each bracket is complete and whether it can be played next."""
    counts = brackets.groupBy(*LEAGUE_SEASON_KEY, "round_no").agg(
        F.count("*").alias("series_count"),
        F.count_if("completed").alias("completed_count"),
    )
    is_complete = F.col("series_count") == F.col("completed_count")
    previous_round_window = (
        Window.partitionBy(*LEAGUE_SEASON_KEY).orderBy("round_no").rangeBetween(-1, -1)
    )
    is_unblocked = F.count_if(~is_complete).over(previous_round_window) == 0
    return counts.withColumns(
        {"round_complete": is_complete, "playable": ~is_complete & is_unblocked}
    )


def compute_title_odds(
    seeds: DataFrame, probabilities: DataFrame, edge_to: str = "seed"
) -> DataFrame:
    """Compute each playoff team's exact probability of winning each round, over all possible bracket outcomes.

    With bracket positions numbered 0 to 15, positions ``i`` and ``i XOR d`` can only meet in the
    round given by the highest set bit of ``d``. A team wins a round if it won the previous one and beats
    whichever opponent also advanced. The work per bracket is constant: 16 teams, 15 opponents each.
    """
    num_opponents = PLAYOFF_TEAMS - 1
    matchups = (
        _get_complete_playoff_fields(seeds)
        .selectExpr("*", "posexplode(field) AS (line, team)")
        .selectExpr("*", f"explode(sequence(1, {num_opponents})) AS distance")
        .selectExpr(
            *LEAGUE_SEASON_KEY,
            "line",
            "team",
            "distance",
            "length(bin(distance)) AS round_no",
            "field[least(line, line ^ distance)] AS upper",
            "field[greatest(line, line ^ distance)] AS lower",
        )
        .selectExpr(
            "* EXCEPT (upper, lower)",
            "upper.team_id AS home_team_id",
            "upper.pts AS home_pts",
            "lower.team_id AS away_team_id",
            "lower.pts AS away_pts",
        )
    )
    matchup_odds = decide_series(
        _assign_home_advantage(matchups), probabilities, edge_to
    ).selectExpr(
        "*",
        "if(home_team_id = team.team_id, home_win_probability, away_win_probability) AS beats",
    )
    bracket_odds = matchup_odds.groupBy(*LEAGUE_SEASON_KEY).agg(
        F.sort_array(
            F.collect_list(F.struct("line", "distance", "beats", "team"))
        ).alias("meetings"),
        F.array_repeat(F.lit(1.0), PLAYOFF_TEAMS).alias("qualified"),
    )
    for round_index, (previous_column, odds_column) in enumerate(
        zip(["qualified", *TITLE_ODDS_COLUMNS], TITLE_ODDS_COLUMNS)
    ):
        win_probability_sql = f"""transform({previous_column}, (alive, line) -> alive * least(1D, aggregate(
            sequence({2**round_index}, {2 ** (round_index + 1) - 1}), 0D,
            (total, d) -> total + {previous_column}[line ^ d] * meetings[line * {num_opponents} + d - 1].beats)))"""
        bracket_odds = bracket_odds.withColumn(odds_column, F.expr(win_probability_sql))
    odds_with_teams = bracket_odds.withColumn(
        "team", F.expr("filter(meetings, meeting -> meeting.distance = 1).team")
    )
    return odds_with_teams.select(
        *LEAGUE_SEASON_KEY, F.inline(F.arrays_zip("team", *TITLE_ODDS_COLUMNS))
    ).select(
        *LEAGUE_SEASON_KEY,
        "team.team_id",
        "team.conference_code",
        "team.seed",
        *TITLE_ODDS_COLUMNS,
    )
