"""Change detection between consecutive prediction runs, for consumers that only need incremental updates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchframe.functions.numbers import is_probability
from matchframe.operators.reports import is_home_pick
from matchframe.operators.skew import join_lookup

MIN_PROBABILITY_SHIFT = 0.05
_FIXTURE_COLUMNS = ["game_date", "home_team_id", "away_team_id"]


def find_revisions(
    predictions: DataFrame,
    runs: DataFrame,
    run_col: str,
    group_cols: Sequence[str] = (),
    min_shift: float = MIN_PROBABILITY_SHIFT,
) -> DataFrame:
    """Compare each run with the previous one per ``group_cols`` (e.g. model and league); return one row per change.

    ``runs`` is a materialized table of each group's runs, ordered by ``run_col``, with the run date in ``as_of``.
    It includes runs with no predictions. ``predictions`` has one row per run and ``game_id``; exact duplicates are
    allowed. List the most granular column of ``group_cols`` last, as that one is salted. A game's ``change`` is the
    first of these that applies:

    * ``added``: the game is not in the previous run, or there is no previous run;
    * ``expired``: the game was removed and its date has passed;
    * ``withdrawn``: the game was otherwise removed, because it was decided early or moved out of the forecast window;
    * ``rescheduled``: its date or one of its teams changed;
    * ``pick_changed``: the other side is favoured, or only one of the runs has a probability from 0 to 1;
    * ``odds_moved``: the probability differs by ``min_shift`` or more.

    The date and teams are the latest known values. Rows are shuffled by run and game, so large groups cause no skew.
    """
    if min_shift <= 0:
        raise ValueError("min_shift must be above 0")
    run_window = Window.partitionBy(*group_cols).orderBy(run_col)
    runs_with_next = runs.select(
        *group_cols,
        run_col,
        F.lead(F.struct(run_col, "as_of")).over(run_window).alias("next_run"),
    )
    has_valid_probability = is_probability(F.col("win_probability"))
    prediction_struct = F.struct(
        F.struct(*_FIXTURE_COLUMNS).alias("fixture"),
        F.when(has_valid_probability, F.col("win_probability")).alias("chance"),
        F.when(has_valid_probability, is_home_pick()).alias("pick"),
    )

    # Emit each prediction twice: as the current value for its own run and as the previous value for the next run.
    df = join_lookup(
        predictions, runs_with_next, [*reversed(group_cols), run_col], ["game_id"]
    )
    df = df.withColumn("is_now", F.explode(F.lit([True, False]))).filter(
        "is_now OR next_run IS NOT NULL"
    )
    is_current = F.col("is_now")
    current = F.col("now")
    previous = F.col("before")
    comparison_run = (
        F.when(is_current, F.col(run_col))
        .otherwise(F.col("next_run")[run_col])
        .alias(run_col)
    )
    pairs = df.groupBy(*group_cols, comparison_run, "game_id").agg(
        F.max(F.when(is_current, prediction_struct)).alias("now"),
        F.max(F.when(~is_current, prediction_struct)).alias("before"),
        F.max(F.when(~is_current, F.col("next_run.as_of"))).alias("as_of"),
    )

    def has_changed(field: str) -> Column:
        return ~current[field].eqNullSafe(previous[field])

    change_type = (
        F.when(previous.isNull(), "added")
        .when(
            current.isNull() & (previous["fixture"]["game_date"] < F.col("as_of")),
            "expired",
        )
        .when(current.isNull(), "withdrawn")
        .when(has_changed("fixture"), "rescheduled")
        .when(has_changed("pick"), "pick_changed")
        .when(F.abs(current["chance"] - previous["chance"]) >= min_shift, "odds_moved")
    )
    return pairs.select(
        *group_cols,
        run_col,
        "game_id",
        change_type.alias("change"),
        *[
            F.coalesce(current, previous)["fixture"][name].alias(name)
            for name in _FIXTURE_COLUMNS
        ],
        previous["fixture"]["game_date"].alias("game_date_before"),
        current["chance"].alias("win_probability"),
        previous["chance"].alias("win_probability_before"),
    ).dropna(subset="change")
