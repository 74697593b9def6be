"""The scoring table for upcoming games, updated incrementally from the schedule stream.

The as-of date determines which games are upcoming and which results count towards form. It may advance between
any two batches, or while a stream is stopped, but must never decrease.
"""

from collections.abc import Callable
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from matchframe.columns import FIXTURE_COLUMNS, FORM_MEASURES
from matchframe.functions.dates import week_start
from matchframe.operators import cleaning, features
from matchframe.operators.form import RECENT_GAMES
from matchframe.sources import schemas
from matchframe.sources.workspace import Workspace, materialize
from matchframe.streaming.changes import Feed, aggregate_game_states
from matchframe.streaming.results import FormTable
from matchframe.streaming.runner import StreamStorage

_UPCOMING_GAMES_SCHEMA = f"{schemas.FIXTURE_SCHEMA}, home_score bigint, away_score bigint, status string, fetched_at timestamp, week string"


def _explode_schedule_changes(changes: DataFrame) -> DataFrame:
    return changes.select("game_id", "sign", F.inline("listing"))


class LiveFixtures:
    """Maintains the table of upcoming, unfinished games.

    The table is partitioned by week. A batch rewrites only the partitions its games move into or out of, and reads
    scan only the requested weeks, so neither cost grows with the number of seasons.
    """

    def __init__(self, workspace: Workspace, name: str = "fixtures"):
        self.folder = StreamStorage(workspace, name)
        self._ahead = self.folder.table("ahead", _UPCOMING_GAMES_SCHEMA, ["week"])

    def start(
        self,
        schedule: DataFrame,
        get_today: Callable[[], date],
        every: str | None = None,
    ) -> StreamingQuery:
        """Start consuming a raw schedule stream, calling ``get_today`` for each batch's as-of date."""
        return self.folder.follow(
            self.states(schedule), lambda *args: self.take_in(*args, get_today()), every
        )

    def states(self, schedule: DataFrame) -> DataFrame:
        """Build the :func:`aggregate_game_states` stream whose changes :meth:`take_in` expects."""
        listing = F.struct(*[name for name in self._ahead.columns if name != "game_id"])
        with_week = cleaning.parse_scores(schedule).withColumn(
            "week", week_start(F.col("game_date")).cast("string")
        )
        return aggregate_game_states(
            listing=Feed(
                with_week, ["fetched_at"], F.when(self._is_followed(), listing)
            )
        )

    def take_in(self, changes: DataFrame, batch_id: int, as_of: date) -> None:
        """Apply a batch's changes for the date ``as_of``. Safe to replay, even on a later date."""
        upcoming = _explode_schedule_changes(changes).filter(
            F.col("game_date") >= as_of
        )
        self._ahead.upsert(
            ["game_id"],
            added=upcoming.filter("sign > 0"),
            removed=upcoming.filter("sign < 0"),
        )

    def read(self, profiles: DataFrame, as_of: date, days_ahead: int = 7) -> DataFrame:
        """Return upcoming games with their ``fetched_at`` and both teams' profiles.

        ``profiles`` is the materialized output of :func:`features.build_team_profiles`.
        """
        upcoming_games = self._between(
            as_of, as_of + timedelta(days=days_ahead)
        ).filter(~cleaning.is_final())
        return features.build_scoring_table(
            upcoming_games.select(*FIXTURE_COLUMNS, "fetched_at"), profiles
        )

    def _is_followed(self) -> Column:
        return cleaning.is_playable() & ~cleaning.is_final()

    def _between(self, start_date: date, end_date: date) -> DataFrame:
        self._ahead.recover()
        offsets = range(-start_date.weekday(), (end_date - start_date).days + 1, 7)
        games = self._ahead.read_partitions(
            [str(start_date + timedelta(days=offset)) for offset in offsets]
        )
        return games.filter(F.col("game_date").between(start_date, end_date))


class LiveScoringTable(LiveFixtures):
    """Maintains upcoming games together with each team's form, so a refresh never scans the result history.

    Form includes results up to the as-of date. A future-dated result stays in the upcoming games table until the
    first batch on or after its date applies it. Form is committed atomically with that batch's ID and date.
    """

    def __init__(
        self,
        workspace: Workspace,
        name: str = "scoring",
        recent_games: int = RECENT_GAMES,
    ):
        super().__init__(workspace, name)
        self._form = FormTable(self.folder, recent_games)

    def take_in(self, changes: DataFrame, batch_id: int, as_of: date) -> None:
        last_batch_id, applied_through = self._progress(as_of)
        if last_batch_id != batch_id:
            cutoff = F.when(F.col("sign") < 0, applied_through).otherwise(as_of)
            deltas = _explode_schedule_changes(changes).filter(
                cleaning.is_final() & (F.col("game_date") <= cutoff)
            )
            pending_results = self._results_after(applied_through, as_of).join(
                changes, "game_id", "left_anti"
            )
            self._form.adjust(
                materialize(deltas.unionByName(pending_results)),
                batch_id,
                f"{batch_id}_{as_of}",
            )
            _, applied_through = self._progress(as_of)
        super().take_in(changes, batch_id, applied_through)

    def read(self, profiles: DataFrame, as_of: date, days_ahead: int = 7) -> DataFrame:
        """Return upcoming games with their teams' form on ``as_of``. ``profiles`` needs only season statistics."""
        _, applied_through = self._progress(as_of)
        form = self._form.read(
            self._results_after(applied_through, as_of)
            if applied_through < as_of
            else None
        )
        full_profiles = profiles.drop(*FORM_MEASURES).join(
            form.select("team_id", *FORM_MEASURES), "team_id", "full"
        )
        return super().read(materialize(full_profiles), as_of, days_ahead)

    def _is_followed(self) -> Column:
        return cleaning.is_playable()

    def _progress(self, as_of: date) -> tuple[int | None, date]:
        """Return the ID of the last batch that changed the form, and the date through which it applied results."""
        if (change_id := self._form.recover()) is None:
            return None, as_of
        batch_id, day = change_id.split("_")
        if as_of < date.fromisoformat(day):
            raise ValueError(
                f"the form already counts results up to {day}, and can't go back to {as_of}"
            )
        return int(batch_id), date.fromisoformat(day)

    def _results_after(self, applied_through: date, as_of: date) -> DataFrame:
        pending_results = self._between(
            applied_through + timedelta(days=1), as_of
        ).filter(cleaning.is_final())
        return pending_results.withColumn("sign", F.lit(1))
