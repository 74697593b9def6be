"""Feature tables for model training and scoring, with one row per game and stats for both teams."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchframe.columns import (
    FIXTURE_COLUMNS,
    FORM_MEASURES,
    POSTGAME_FEATURES,
    PREGAME_FEATURES,
    TEAM_RATES,
    home_away_columns,
)
from matchframe.functions.dates import to_utc_date
from matchframe.operators import cleaning, form, rollups
from matchframe.operators.history import SkewAwareWindow
from matchframe.operators.skew import join_lookup, join_home_away_lookups
from matchframe.operators.versions import get_latest_records

# Season stats used for the home-minus-away difference features.
RELATIVE_MEASURES = [
    "win_pct",
    "goals_per_game",
    "goals_against_per_game",
    "powerplay_pct",
    "penalty_kill_pct",
    "shots_per_game",
    "shots_allowed",
]
RELATIVE_FEATURES = [f"rel_{name}" for name in RELATIVE_MEASURES]


def compute_game_form(
    games: DataFrame, recent_games: int = form.RECENT_GAMES
) -> DataFrame:
    """Compute both teams' in-season rolling form for each completed game, including that game."""
    return form.pivot_by_side(
        form.with_rolling_form(form.build_team_game_log(games), recent_games),
        FORM_MEASURES,
    )


def build_postgame_table(
    games: DataFrame,
    boxscores: DataFrame,
    team_rates: DataFrame,
    recent_games: int = form.RECENT_GAMES,
) -> DataFrame:
    """Join each completed game with final season stats, form and its box score, filling missing values with 0.

    These 56 features use post-game data and leak the target. Use :func:`build_pregame_table`
    for forecasting models.
    """
    # The form window already partitions the log by team and season, so joining the stats here avoids reshuffling it.
    game_log = form.with_rolling_form(form.build_team_game_log(games), recent_games)
    game_log = join_lookup(
        game_log,
        team_rates.select("team_id", "season", *TEAM_RATES),
        ["team_id", "season"],
        ["game_id"],
    )
    feature_table = form.pivot_by_side(game_log, [*TEAM_RATES, *FORM_MEASURES]).join(
        boxscores, "game_id", "left"
    )
    return feature_table.fillna(0, POSTGAME_FEATURES).selectExpr(
        *FIXTURE_COLUMNS,
        "home_score",
        "away_score",
        "season",
        "home_score + away_score AS total_score",
        "home_score - away_score AS score_diff",
        "home_win",
        *POSTGAME_FEATURES,
    )


def build_pregame_table(
    games: DataFrame, boxscores: DataFrame, recent_games: int = form.RECENT_GAMES
) -> DataFrame:
    """Return each completed game with its result and 32 zero-filled features computed from prior games only.

    Season stats are running totals that reset each season, while rolling form spans seasons. Both
    windows share one shuffle by team.
    """
    form.validate_window_size(recent_games)
    history = SkewAwareWindow(
        rollups.build_game_log_with_counts(games, boxscores),
        ["team_id"],
        form.GAME_ORDER,
        lookback=recent_games,
    )
    form_window = history.trailing(form.FORM_INPUTS, include_current=False)
    season_window = history.running(
        rollups.COUNT_COLUMNS, per=["season"], include_current=False
    )
    pregame_log = history.with_columns(
        {
            **{
                name: expr.over(form_window)
                for name, expr in form.form_aggregates().items()
            },
            **{name: F.sum(name).over(season_window) for name in rollups.COUNT_COLUMNS},
        }
    )
    team_stats = cleaning.with_record_rates(rollups.with_season_stats(pregame_log))
    feature_table = form.pivot_by_side(
        team_stats, [*TEAM_RATES, *FORM_MEASURES]
    ).fillna(0, PREGAME_FEATURES)
    return feature_table.selectExpr(
        *FIXTURE_COLUMNS,
        "season",
        "home_score",
        "away_score",
        "home_win",
        *PREGAME_FEATURES,
    )


def compute_head_to_head(
    games: DataFrame, as_of: date, days_ahead: int = 7
) -> DataFrame:
    """Compute prior head-to-head stats for completed and upcoming games from :func:`cleaning.get_latest_games`.

    Stats cover both venues and all seasons, from the current home team's perspective; a tie counts as half a win.
    Upcoming games only use results up to ``as_of``. Running totals per team pair avoid a self-join.
    """
    home_id = F.col("home_team_id")
    away_id = F.col("away_team_id")
    is_final = cleaning.is_final()
    eligible_games = games.filter(
        (is_final & cleaning.is_playable()) | cleaning.is_upcoming(as_of, days_ahead)
    )

    def select_for_lower_id(if_home: Column, if_away: Column) -> Column:
        return F.when(home_id < away_id, if_home).otherwise(if_away)

    outcome_exprs = {
        "meetings": F.lit(1),
        "low_wins": select_for_lower_id(cleaning.home_win(), 1 - cleaning.home_win()),
        "low_goals": select_for_lower_id(F.col("home_score"), F.col("away_score")),
        "high_goals": select_for_lower_id(F.col("away_score"), F.col("home_score")),
        "day": F.col("game_date"),
    }
    scope_filters = {"all": is_final, "known": is_final & (F.col("game_date") <= as_of)}
    agg_inputs = {
        f"{scope}_{name}": F.when(scope_filters[scope], expr)
        for scope in scope_filters
        for name, expr in outcome_exprs.items()
    }
    pair_key = {"low": F.least(home_id, away_id), "high": F.greatest(home_id, away_id)}
    columns = {"is_upcoming": ~is_final, **pair_key, **agg_inputs}
    history = SkewAwareWindow(
        eligible_games.withColumns(columns).select(*FIXTURE_COLUMNS, *columns),
        list(pair_key),
        form.GAME_ORDER,
    )
    date_columns = [f"{scope}_day" for scope in scope_filters]
    prior_window = history.running(
        [name for name in agg_inputs if name not in date_columns],
        include_current=False,
        maxima=date_columns,
    )
    totals = history.with_columns(
        {
            name: (F.max if name in date_columns else F.sum)(name).over(prior_window)
            for name in agg_inputs
        }
    )

    h2h = {
        name: F.expr(f"if(is_upcoming, known_{name}, all_{name})")
        for name in outcome_exprs
    }
    return totals.select(
        *FIXTURE_COLUMNS,
        "is_upcoming",
        h2h["meetings"].alias("meetings"),
        h2h["day"].alias("last_meeting_date"),
        select_for_lower_id(h2h["low_wins"], h2h["meetings"] - h2h["low_wins"]).alias(
            "h2h_wins"
        ),
        (
            select_for_lower_id(h2h["low_goals"], h2h["high_goals"]) / h2h["meetings"]
        ).alias("h2h_goals_scored"),
        (
            select_for_lower_id(h2h["high_goals"], h2h["low_goals"]) / h2h["meetings"]
        ).alias("h2h_goals_conceded"),
    ).fillna(0)


def get_season_rates(team_rates: DataFrame, season: str | None) -> DataFrame:
    """Return one row per team with its stats for ``season``."""
    return team_rates.filter(F.col("season") == F.lit(season)).drop("season")


def build_team_profiles(
    games: DataFrame,
    team_rates: DataFrame,
    season: str | None,
    as_of: date,
    recent_games: int = form.RECENT_GAMES,
) -> DataFrame:
    """Build one row per team with its ``season`` stats and its form on ``as_of``. Either may be null."""
    current_form = form.compute_latest_form(
        form.build_team_game_log(games), as_of, recent_games
    ).select("team_id", *FORM_MEASURES)
    return get_season_rates(team_rates, season).join(current_form, "team_id", "full")


def build_scoring_table(
    fixtures: DataFrame, profiles: DataFrame, fill_nulls: bool = True
) -> DataFrame:
    """Join :func:`build_team_profiles` output to fixtures for both teams, zero-filling if ``fill_nulls`` is set."""
    feature_table = join_home_away_lookups(fixtures, profiles).selectExpr(
        *fixtures.columns, *PREGAME_FEATURES
    )
    return feature_table.fillna(0, PREGAME_FEATURES) if fill_nulls else feature_table


def relative_features() -> dict[str, Column]:
    """Return the home-minus-away difference for each of :data:`RELATIVE_MEASURES`, or 0 if either side is null."""
    return {
        f"rel_{name}": F.expr(f"coalesce(home_{name} - away_{name}, 0)")
        for name in RELATIVE_MEASURES
    }


def build_relative_table(
    fixtures: DataFrame, team_rates: DataFrame, rosters: DataFrame, season: str | None
) -> DataFrame:
    """Build home-minus-away features and both teams' roster features for each fixture from ``season`` stats."""
    roster_columns = home_away_columns(
        name for name in rosters.columns if name not in ("team_id", "season")
    )
    feature_table = join_home_away_lookups(
        fixtures.select(FIXTURE_COLUMNS),
        get_season_rates(team_rates, season),
        get_season_rates(rosters, season),
    )
    feature_table = feature_table.withColumns(
        {"season": F.lit(season).cast("string"), **relative_features()}
    )
    return feature_table.fillna(0, roster_columns).select(
        *FIXTURE_COLUMNS, "season", *RELATIVE_FEATURES, *roster_columns
    )


def join_team_stats_as_of(games: DataFrame, team_stats: DataFrame) -> DataFrame:
    """As-of join each game to both teams' latest official season stats fetched before the game date (UTC).

    Only the last fetch of a day can match, so stats are deduplicated to one version per team, season and day
    regardless of polling frequency. A version is valid from the day after its fetch through the day of the next.
    """
    key = ["team_id", "season"]
    daily_snapshots = get_latest_records(
        team_stats.withColumn("known_after", to_utc_date(F.col("fetched_at"))),
        [*key, "known_after"],
    )
    versions = cleaning.with_record_rates(
        daily_snapshots.fillna(0, ["games_played", "wins", "pts"])
    ).select(
        *key,
        "known_after",
        F.lead("known_after")
        .over(Window.partitionBy(*key).orderBy("known_after"))
        .alias("known_until"),
        F.col("fetched_at").alias("stats_at"),
        "games_played",
        "pts",
        "win_pct",
    )
    validity_condition = "game_date > {side}_known_after AND game_date <= coalesce({side}_known_until, game_date)"
    joined = join_home_away_lookups(games, versions, condition=validity_condition)
    return joined.select(
        *FIXTURE_COLUMNS,
        "season",
        *home_away_columns(["stats_at", "games_played", "pts", "win_pct"]),
    )
