"""Build the team game log and compute rolling form metrics from it."""

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchframe.columns import FORM_MEASURES, SIDES
from matchframe.operators.history import SkewAwareWindow
from matchframe.operators.versions import top_per_group

RECENT_GAMES = 10
GAME_ORDER = ["game_date", "game_id"]
FORM_INPUTS = ["win", "team_score", "opponent_score"]
_EXCLUDED_LOG_COLUMNS = ("status", "venue", "total_score", "score_diff")
_FORM_TOLERANCE = 1e-9


def build_team_game_log(games: DataFrame, measures: Sequence[str] = ()) -> DataFrame:
    """Unpivot each completed game into two rows, one per team, in a single pass over ``games``.

    For each of ``measures``, the ``home_`` and ``away_`` columns become ``<measure>`` and
    ``opponent_<measure>``. Game-level columns such as date and season are preserved.
    """

    def build_side_struct(side: str, opponent_side: str) -> str:
        fields = [
            f"{side}_team_id AS team_id",
            f"{side == 'home'} AS is_home",
            f"{opponent_side}_team_id AS opponent_id",
            f"{side}_score AS team_score",
            f"{opponent_side}_score AS opponent_score",
            "home_win AS win" if side == "home" else "1 - home_win AS win",
            *[f"{side}_{name} AS {name}" for name in measures],
            *[f"{opponent_side}_{name} AS opponent_{name}" for name in measures],
        ]
        return f"struct({', '.join(fields)})"

    shared_columns = [
        name
        for name in games.columns
        if not name.startswith(("home_", "away_")) and name not in _EXCLUDED_LOG_COLUMNS
    ]
    return games.selectExpr(
        *shared_columns,
        f"inline(array({build_side_struct('home', 'away')}, {build_side_struct('away', 'home')}))",
    )


def pivot_by_side(game_log: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Pivot :func:`build_team_game_log` output back to one row per game, with home and away ``measures``."""
    source_columns = {
        "team_id": "team_id",
        "score": "team_score",
        "win": "win",
        **{name: name for name in measures},
    }
    pivot_exprs = [
        F.expr(f"max(if(is_home = {side == 'home'}, {source}, NULL)) AS {side}_{name}")
        for side in SIDES
        for name, source in source_columns.items()
    ]
    # Repartition first: a game's two rows are in different partitions, so partial aggregation would only widen them.
    return (
        game_log.repartition("game_id")
        .groupBy("game_id", "game_date", "season")
        .agg(*pivot_exprs)
        .drop("away_win")
    )


def get_season_participants(games: DataFrame) -> DataFrame:
    """Return the teams with a completed game in each league and season, with home and away game counts."""
    return (
        build_team_game_log(games)
        .groupBy("league_id", "season", "team_id")
        .agg(
            F.count_if("is_home").alias("home_games"),
            F.count_if(~F.col("is_home")).alias("away_games"),
        )
    )


def form_aggregates() -> dict[str, Column]:
    """Return the form aggregates for the game log: wins (a tie counts as 0.5) and mean goals for and against."""
    return {
        "last_n_wins": F.sum("win"),
        "last_n_goals_scored": F.avg("team_score"),
        "last_n_goals_conceded": F.avg("opponent_score"),
    }


def validate_window_size(recent_games: int) -> None:
    if recent_games < 1:
        raise ValueError(f"a window needs at least one game, not {recent_games}")


def with_rolling_form(
    game_log: DataFrame, recent_games: int = RECENT_GAMES
) -> DataFrame:
    """Add each team's in-season rolling form to the game log, including the current game."""
    validate_window_size(recent_games)
    history = SkewAwareWindow(
        game_log, ["team_id", "season"], GAME_ORDER, lookback=recent_games - 1
    )
    window = history.trailing(FORM_INPUTS)
    aggregates = {"games_in_window": F.count("win"), **form_aggregates()}
    return history.with_columns(
        {name: expr.over(window) for name, expr in aggregates.items()}
    )


def compute_rolling_means(
    games: DataFrame, measures: Sequence[str], recent_games: int = 5
) -> DataFrame:
    """Compute ``<measure>_last_<n>_avg`` per team and game, across seasons and including the current game.

    Measures without both a home and an away column in ``games`` are skipped. Null values count toward
    the window size but are excluded from the mean.
    """
    validate_window_size(recent_games)
    available_measures = [
        name
        for name in measures
        if all(f"{side}_{name}" in games.columns for side in SIDES)
    ]
    game_log = build_team_game_log(games, available_measures).select(
        "team_id", *GAME_ORDER, *available_measures
    )
    history = SkewAwareWindow(
        game_log, ["team_id"], GAME_ORDER, lookback=recent_games - 1
    )
    window = history.trailing(available_measures)
    means = {
        f"{name}_last_{recent_games}_avg": F.avg(name).over(window)
        for name in available_measures
    }
    return history.with_columns(means).select("game_id", "team_id", "game_date", *means)


def get_recent_games(game_log: DataFrame, num_games: int) -> DataFrame:
    """Return each team's latest ``num_games`` games, ranked newest first in ``games_ago``."""
    return top_per_group(
        game_log,
        ["team_id"],
        [F.desc(name) for name in GAME_ORDER],
        num_games,
        "games_ago",
    )


def compute_latest_form(
    game_log: DataFrame, as_of: date | None = None, recent_games: int = RECENT_GAMES
) -> DataFrame:
    """Compute each team's form over its most recent games across seasons, up to and including ``as_of``."""
    validate_window_size(recent_games)
    filtered_log = game_log.filter(F.col("game_date") <= as_of) if as_of else game_log
    aggregates = {
        "games_in_window": F.count("*"),
        "last_game_date": F.max("game_date"),
        **form_aggregates(),
    }
    return (
        get_recent_games(filtered_log, recent_games)
        .groupBy("team_id")
        .agg(*[expr.alias(name) for name, expr in aggregates.items()])
    )


def diff_form_tables(old_form: DataFrame, new_form: DataFrame) -> DataFrame:
    """Return the row-level changes between two form tables, labelled by ``change_type``.

    The types are ``insert``, ``update``, ``delete`` and the rare ``rescore``, where a game's score was
    corrected but offsetting corrections left the form unchanged. Deletes contain the old values, and
    ``old_season`` identifies the season the row is currently stored under.
    """
    join_key = ["game_id", "team_id"]
    value_columns = ["season", "game_date", *FORM_MEASURES, *FORM_INPUTS]
    joined = old_form.select(*join_key, F.struct(*value_columns).alias("old")).join(
        new_form.select(*join_key, F.struct(*value_columns).alias("new")),
        join_key,
        "full",
    )

    def any_changed(columns: Iterable[str]) -> Column:
        return (
            F.greatest(
                *[
                    F.abs(F.col(f"old.{name}") - F.col(f"new.{name}"))
                    for name in columns
                ]
            )
            > _FORM_TOLERANCE
        )

    is_rescheduled = (F.col("old.season") != F.col("new.season")) | (
        F.col("old.game_date") != F.col("new.game_date")
    )
    change_type = (
        F.when(F.isnull("old"), "insert")
        .when(F.isnull("new"), "delete")
        .when(is_rescheduled | any_changed(FORM_MEASURES), "update")
        .when(any_changed(FORM_INPUTS), "rescore")
    )
    changes = joined.withColumns(
        {"change_type": change_type, "row": F.coalesce("new", "old")}
    ).dropna(subset="change_type")
    return changes.select(
        *join_key, "change_type", "row.*", F.col("old.season").alias("old_season")
    )
