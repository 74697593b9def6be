"""Human-readable prediction and bracket reports: picks, team names and formatted text."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchframe.columns import SIDES
from matchframe.functions.dates import format_file_timestamp
from matchframe.functions.numbers import is_probability, round_tenth
from matchframe.operators.history import with_row_number
from matchframe.operators.skew import join_lookup, join_home_away_lookups
from matchframe.operators.versions import get_latest_records

# Teams table column -> prefix added to the team id when the value is missing.
PLACEHOLDERS = {"team_name": "Team ", "team_abbrev": "T"}
UNDECIDED_TEAM_LABEL = "TBD"
PREDICTION_COLUMNS = [
    "predicted_winner",
    "win_probability",
    "predicted_home_score",
    "predicted_away_score",
    "predicted_total",
]


def _names_or_placeholders(prefix: str) -> dict[str, Column]:
    team_id = F.col(f"{prefix}team_id").cast("string")
    return {
        prefix + name: F.coalesce(prefix + name, F.concat(F.lit(text), team_id))
        for name, text in PLACEHOLDERS.items()
    }


def _name_or_tbd(name_col: str) -> Column:
    return F.coalesce(name_col, F.lit(UNDECIDED_TEAM_LABEL))


def with_team_names(
    df: DataFrame, teams: DataFrame, row_key: Sequence[str] = ("game_id",)
) -> DataFrame:
    """Add home and away team names and abbreviations: ``Team 7`` and ``T7`` if unknown, null for a null id."""
    joined = join_home_away_lookups(
        df, teams.select("team_id", *PLACEHOLDERS), row_key=row_key
    )
    return joined.withColumns(
        {**_names_or_placeholders("home_"), **_names_or_placeholders("away_")}
    )


def get_latest_forecasts(forecasts: DataFrame) -> DataFrame:
    """Return the latest forecast for each game and model."""
    return get_latest_records(forecasts, ["game_id", "model_name"], ["run_ts"])


def get_valid_forecasts(forecasts: DataFrame) -> DataFrame:
    """Filter :func:`get_latest_forecasts` to valid probabilities, without falling back to older runs."""
    return get_latest_forecasts(forecasts).filter(
        is_probability(F.col("win_probability"))
    )


def get_latest_runs(forecasts: DataFrame) -> DataFrame:
    """Return the deduplicated rows of the latest run for each league and model."""
    group_key = ["league_id", "model_name"]
    latest_runs = forecasts.groupBy(*group_key).agg(F.max("run_ts").alias("last_run"))
    latest_rows = join_lookup(forecasts, latest_runs, group_key, ["game_id"]).filter(
        F.col("run_ts") == F.col("last_run")
    )
    return latest_rows.drop("last_run").distinct()


def build_run_catalog(forecasts: DataFrame) -> DataFrame:
    """Summarize the coverage of each model run and flag each model's latest run."""
    runs = forecasts.groupBy("model_name", "run_ts").agg(
        format_file_timestamp(F.col("run_ts")).alias("file_timestamp"),
        F.count("*").alias("games"),
        F.count_distinct("league_id").alias("leagues"),
        F.min("game_date").alias("first_date"),
        F.max("game_date").alias("last_date"),
    )
    return runs.withColumn(
        "is_latest",
        F.col("run_ts") == F.max("run_ts").over(Window.partitionBy("model_name")),
    )


def is_home_pick(probability_col: str = "win_probability") -> Column:
    """Return whether the home team is the predicted winner (probability of at least 0.5)."""
    return F.col(probability_col) >= 0.5


def with_picks(predictions: DataFrame) -> DataFrame:
    """Add the pick and its probability, round both scores to 0.1 and total the rounded scores."""
    home_probability = F.col("win_probability")
    rounded_scores = {
        f"predicted_{side}_score": round_tenth(f"predicted_{side}_score")
        for side in SIDES
    }
    return predictions.withColumns(rounded_scores).withColumns(
        {
            "predicted_winner": F.when(is_home_pick(), "home").otherwise("away"),
            "predicted_total": F.col("predicted_home_score")
            + F.col("predicted_away_score"),
            "away_win_probability": 1 - home_probability,
            "winner_probability": F.when(is_home_pick(), home_probability).otherwise(
                1 - home_probability
            ),
        }
    )


def with_pick_names(picks: DataFrame, teams: DataFrame) -> DataFrame:
    """Add the names of both teams and of the predicted winner."""
    winner_name = F.when(is_home_pick(), F.col("home_team_name")).otherwise(
        F.col("away_team_name")
    )
    return with_team_names(picks, teams).withColumn("winner_name", winner_name)


def _format_matchup() -> Column:
    return F.concat(
        _name_or_tbd("away_team_name"), F.lit(" @ "), _name_or_tbd("home_team_name")
    )


def _format_decimal(value: Column, decimal_places: int) -> Column:
    """Format an already rounded number as a string, preserving nulls."""
    return F.when(value.isNotNull(), F.format_string(f"%.{decimal_places}f", value))


def with_report_lines(
    picks: DataFrame, teams: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Add report text columns to each pick, and a ``line_no`` ordered by date within its group."""
    named_picks = with_pick_names(
        with_row_number(picks, by, ["game_date", "game_id"], "line_no"), teams
    )
    home, away, winner = (
        _name_or_tbd(name)
        for name in ("home_team_name", "away_team_name", "winner_name")
    )
    home_goals, away_goals = (
        _format_decimal(F.col(f"predicted_{side}_score"), 1) for side in SIDES
    )
    home_permille = F.rint(F.col("win_probability") * 1000)
    winner_pct = _format_decimal(
        F.when(is_home_pick(), home_permille).otherwise(1000 - home_permille) / 10, 1
    )
    return named_picks.withColumns(
        {
            "matchup": _format_matchup(),
            "score_line": F.concat(
                away, F.lit(" "), away_goals, F.lit(" - "), home_goals, F.lit(" "), home
            ),
            "winner_line": F.concat(
                winner, F.lit(" ("), winner_pct, F.lit("% probability)")
            ),
            "total_line": F.concat(
                _format_decimal(F.col("predicted_total"), 1), F.lit(" goals")
            ),
        }
    )


def build_daily_slates(
    picks: DataFrame, teams: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Return one row per group and day with the day number, game count, home pick count and matchups."""
    day_key = [*by, "game_date"]
    sorted_matchups = F.sort_array(
        F.collect_list(F.struct("game_id", _format_matchup().alias("text")))
    )
    slates = (
        with_team_names(picks, teams)
        .groupBy(*day_key)
        .agg(
            F.count("*").alias("games"),
            F.count_if(is_home_pick()).alias("home_picks"),
            F.array_join(sorted_matchups["text"], "; ").alias("matchups"),
        )
    )
    # Run the window over the keys only, to avoid shuffling all of a large league's matchup text to one task.
    numbered_days = (
        picks.select(day_key)
        .distinct()
        .withColumn(
            "day_no", F.row_number().over(Window.partitionBy(*by).orderBy("game_date"))
        )
    )
    return numbered_days.join(slates, day_key)


def build_favourite_report(scored_games: DataFrame, teams: DataFrame) -> DataFrame:
    """Report each game's favourite and its formatted win probability. The home team is favoured only above 0.5."""
    home_probability = F.col("win_probability")
    favourite_pct = (
        F.rint(F.greatest(home_probability, 1 - home_probability) * 10_000) / 100
    )
    return with_team_names(scored_games, teams).select(
        "game_id",
        "game_date",
        F.col("home_team_name").alias("home_team"),
        F.col("away_team_name").alias("away_team"),
        F.when(home_probability > 0.5, F.col("home_team_name"))
        .otherwise(F.col("away_team_name"))
        .alias("predicted_winner"),
        F.concat(_format_decimal(favourite_pct, 2), F.lit("%")).alias(
            "win_probability_text"
        ),
        home_probability.alias("home_win_probability"),
        (1 - home_probability).alias("away_win_probability"),
    )


def _format_series_label(name_col: str, winner_first: bool) -> Column:
    home = _name_or_tbd(f"home_{name_col}")
    away = _name_or_tbd(f"away_{name_col}")
    score = F.concat_ws("-", "home_wins", "away_wins")
    away_win_score = (
        F.concat_ws("-", "away_wins", "home_wins") if winner_first else score
    )
    status = (
        F.when(F.col("completed"), "No winner determined")
        .when(F.isnull("home_team_id") | F.isnull("away_team_id"), "Waiting for teams")
        .otherwise("Prediction pending")
    )
    is_undecided = ~F.col("completed") | F.isnull("winner_id")
    return (
        F.when(
            is_undecided,
            F.format_string(
                "Series %s: %s vs %s - %s", "series_id", home, away, status
            ),
        )
        .when(
            F.col("winner_id") == F.col("home_team_id"),
            F.format_string("%s defeats %s, %s", home, away, score),
        )
        .otherwise(F.format_string("%s defeats %s, %s", away, home, away_win_score))
    )


def with_series_labels(
    brackets: DataFrame, teams: DataFrame, winner_first: bool = False
) -> DataFrame:
    """Add status text to each series: ``label`` uses team names and ``short_label`` uses abbreviations.

    Scores list the home team's wins first, or the winner's if ``winner_first`` is set.
    """
    named_brackets = with_team_names(brackets, teams, row_key=["league_id", "season"])
    return named_brackets.withColumns(
        {
            "label": _format_series_label("team_name", winner_first),
            "short_label": _format_series_label("team_abbrev", winner_first),
        }
    )


def with_winner_names(series: DataFrame, teams: DataFrame) -> DataFrame:
    """Add ``winner_name`` and ``winner_abbrev`` to bracket rows."""
    winners = series.withColumn("team_id", F.col("winner_id"))
    joined = join_lookup(
        winners,
        teams.select("team_id", *PLACEHOLDERS),
        ["team_id"],
        ["league_id", "season"],
    )
    renames = {"team_name": "winner_name", "team_abbrev": "winner_abbrev"}
    return (
        joined.withColumns(_names_or_placeholders(""))
        .withColumnsRenamed(renames)
        .drop("team_id")
    )


def get_champions(brackets: DataFrame, teams: DataFrame) -> DataFrame:
    """Return the winner of every bracket whose final is decided."""
    finals = brackets.filter(
        "round_no = 4 AND series_id = 'F' AND completed AND winner_id IS NOT NULL"
    )
    return with_winner_names(finals, teams).select(
        "league_id",
        "season",
        *[
            F.col(f"winner_{suffix}").alias(f"champion_{suffix}")
            for suffix in ("id", "name", "abbrev")
        ],
    )
