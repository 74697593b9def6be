"""Playoff queries: standings, brackets and series odds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchframe.columns import home_away_columns
from matchframe.operators import brackets, cleaning, odds, reports, standings
from matchframe.operators.standings import LEAGUE_SEASON_KEY
from matchframe.plans import playoffs
from matchframe.queries.defaults import SEASON
from matchframe.sources.dataset import read_table, read_tables
from matchframe.sources.workspace import Workspace


def _load_team_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.compute_team_rates(read_table(spark, data_dir, "team_stats"))


def _load_league_team_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return standings.get_league_team_stats(
        _load_team_rates(spark, data_dir), read_table(spark, data_dir, "teams")
    )


def _load_pair_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    return odds.get_pair_probabilities(read_table(spark, data_dir, "matchup_odds"))


def league_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 16 teams by points for each league and season."""
    return standings.compute_standings(_load_league_team_stats(spark, data_dir)).select(
        *LEAGUE_SEASON_KEY,
        "standing",
        "team_id",
        "team_name",
        "conference",
        "division",
        "games_played",
        "wins",
        "pts"
    )


def conference_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the known teams eligible for an eastern or western seed in each season, with their points."""
    eligible_teams = standings.assign_conferences(
        _load_league_team_stats(spark, data_dir)
    )
    return eligible_teams.select(
        *LEAGUE_SEASON_KEY,
        "team_id",
        "conference",
        "division",
        "conference_code",
        "pts"
    )


def conference_seeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eight seeds per conference (eastern and western) for each league and season."""
    return standings.compute_conference_seeds(_load_league_team_stats(spark, data_dir))


def conference_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each league-season's top 16 split evenly by conference, and whether a bracket can be built."""
    return standings.compute_conference_balance(
        _load_league_team_stats(spark, data_dir)
    )


def missing_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the teams excluded from the standings because their season stats are missing."""
    return standings.find_teams_missing_stats(
        *read_tables(spark, data_dir, "team_stats", "teams")
    )


def resolve_season(
    spark: SparkSession, data_dir: str, season: str = SEASON
) -> DataFrame:
    """Return each league's team stats for ``season``, falling back to its latest season if there are none."""
    season_stats = standings.get_season_stats_with_fallback(
        _load_league_team_stats(spark, data_dir), season
    )
    return season_stats.select(
        "team_id", *LEAGUE_SEASON_KEY, "is_fallback", "games_played", "wins", "pts"
    )


def series_odds(spark: SparkSession, data_dir: str, edge_to: str = "seed") -> DataFrame:
    """Compute the exact odds, expected length and most likely score of a best-of-seven series per quoted matchup."""
    return odds.with_series_odds(
        _load_pair_probabilities(spark, data_dir).filter("is_quoted"), edge_to
    ).select(
        "season",
        *home_away_columns(["team_id"]),
        *home_away_columns(["win_probability"]),
        "avg_series_length",
        "winner_id",
        *home_away_columns(["wins"])
    )


def title_odds(spark: SparkSession, data_dir: str, edge_to: str = "seed") -> DataFrame:
    """Compute each playoff team's exact probability of winning each round and the title."""
    return brackets.compute_title_odds(
        conference_seeds(spark, data_dir),
        _load_pair_probabilities(spark, data_dir),
        edge_to,
    )


def playoff_bracket_setup(
    spark: SparkSession, data_dir: str, season: str | None = None
) -> DataFrame:
    """Build and save each league's bracket for one or all seasons, and return the series with team names."""
    initial_brackets = playoffs.draw_brackets(
        Workspace.fresh(spark, "playoffs"),
        _load_league_team_stats(spark, data_dir),
        season,
    )
    brackets_with_names = reports.with_team_names(
        initial_brackets,
        read_table(spark, data_dir, "teams"),
        row_key=LEAGUE_SEASON_KEY,
    )
    return brackets_with_names.select(
        *initial_brackets.columns,
        *home_away_columns(["team_name"]),
        *home_away_columns(["team_abbrev"])
    )


def playoff_projection(
    spark: SparkSession, data_dir: str, season: str | None = None
) -> DataFrame:
    """Project each bracket through the final using the quoted odds, with the favourite winning each series."""
    seeds = conference_seeds(spark, data_dir)
    probabilities = _load_pair_probabilities(spark, data_dir)
    projected_brackets = playoffs.project_brackets(
        Workspace.fresh(spark, "playoffs"), seeds, probabilities, season
    ).drop(*odds.HOST_PROBABILITY_COLUMNS)
    return reports.with_winner_names(
        projected_brackets, read_table(spark, data_dir, "teams")
    ).drop("winner_abbrev")


def playoff_round_resume(
    spark: SparkSession, data_dir: str, round_no: int = 2, season: str | None = None
) -> DataFrame:
    """Return a copy of the saved brackets after resolving ``round_no`` and any undecided series in the previous round."""
    workspace = Workspace.fresh(spark, "playoffs")
    table = workspace.table("playoffs/brackets")
    table.write(read_table(spark, data_dir, "playoff_brackets"))
    decided_series = playoffs.play_round(
        workspace,
        round_no,
        _load_team_rates(spark, data_dir),
        _load_pair_probabilities(spark, data_dir),
        season,
    )
    decided_flags = decided_series.select(
        *brackets.SERIES_KEY, F.lit(True).alias("decided_now")
    )
    return (
        table.read()
        .join(decided_flags, brackets.SERIES_KEY, "left")
        .fillna(False, "decided_now")
    )


def advance_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved brackets with the winners of completed series advanced to the next round."""
    saved_brackets = read_table(spark, data_dir, "playoff_brackets")
    updated_brackets = brackets.fill_open_series(
        saved_brackets,
        brackets.next_pairings(saved_brackets, _load_team_rates(spark, data_dir)),
    )
    return updated_brackets.select(
        *brackets.SERIES_KEY, *home_away_columns(["team_id"]), "completed", "filled"
    )


def round_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which rounds of each saved bracket are complete and which can be played next."""
    return brackets.get_round_status(read_table(spark, data_dir, "playoff_brackets"))


def series_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return status labels for each saved series, one with team names and one with abbreviations."""
    labelled_series = reports.with_series_labels(
        *read_tables(spark, data_dir, "playoff_brackets", "teams")
    )
    return labelled_series.select(*brackets.SERIES_KEY, "label", "short_label")


def champions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the champion of each saved bracket whose final is decided."""
    return reports.get_champions(
        *read_tables(spark, data_dir, "playoff_brackets", "teams")
    )
