"""Refresh the upcoming week's predictions as schedule rows arrive."""

from collections.abc import Callable, Mapping
from datetime import date
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchframe.models import forests
from matchframe.models.model import GameModel
from matchframe.operators import reports
from matchframe.operators.revisions import MIN_PROBABILITY_SHIFT, find_revisions
from matchframe.sources import schemas
from matchframe.sources.constants import create_literal_df, create_empty_df
from matchframe.sources.files import FilePath
from matchframe.sources.tables import Table
from matchframe.sources.workspace import Workspace, scratch_scope
from matchframe.streaming.scoring import LiveFixtures, LiveScoringTable

_SNAPSHOT_SCHEMA = (
    f"{schemas.FIXTURE_SCHEMA}, fetched_at timestamp, predicted_winner string, win_probability double, "
    "predicted_home_score double, predicted_away_score double, predicted_total double"
)
_SECONDS_BETWEEN_DAY_CHECKS = 60


class LivePredictions:
    """Writes one snapshot of predictions for upcoming games per refresh.

    With ``follow_form``, team form is updated from the same stream, so a result affects subsequent predictions
    for both teams. This mode runs as a separate stream with its own state.

    Snapshots are keyed by batch ID and date, so a refresh replayed after a restart overwrites its own snapshot.
    """

    def __init__(self, workspace: Workspace, follow_form: bool = False):
        table_cls, name = (
            (LiveScoringTable, "predictions_with_form")
            if follow_form
            else (LiveFixtures, "predictions")
        )
        self._games = table_cls(workspace, name)
        self._folder = self._games.folder
        self._snapshots = FilePath(workspace.spark, self._folder.path("snapshots"))

    def run(
        self,
        schedule: DataFrame,
        get_profiles: Callable[[], DataFrame],
        models: Mapping[str, GameModel],
        get_today: Callable[[], date],
        days_ahead: int = 7,
        every: str | None = None,
    ) -> None:
        """Refresh when rows arrive or the date advances: once, or at an interval such as ``"1 hour"`` until stopped.

        Each refresh calls ``get_profiles`` for the materialized output of :func:`features.build_team_profiles`, and
        ``get_today`` for the date, which must not decrease. With ``follow_form``, profiles need only season statistics.
        """
        refresh_lock = Lock()

        def publish_snapshot(batch_id: int, as_of: date) -> None:
            upcoming_games = self._games.read(get_profiles(), as_of, days_ahead)
            self._snapshot(batch_id, as_of).write(
                reports.with_picks(forests.predict(upcoming_games, models.values()))
            )

        def process_batch(changes: DataFrame, batch_id: int) -> None:
            with refresh_lock:
                as_of = get_today()
                self._games.take_in(changes, batch_id, as_of)
                publish_snapshot(batch_id, as_of)

        query = self._folder.follow(self._games.states(schedule), process_batch, every)
        terminated = False
        try:
            while not terminated:
                terminated = query.awaitTermination(_SECONDS_BETWEEN_DAY_CHECKS)
                with refresh_lock, scratch_scope():
                    for batch_id, published_on in self.refreshes()[-1:]:
                        if published_on < (as_of := get_today()):
                            publish_snapshot(batch_id, as_of)
        finally:
            query.stop()

    def refreshes(self) -> list[tuple[int, date]]:
        """Return the batch ID and date of each committed snapshot, oldest first."""
        committed = [
            name
            for name in self._snapshots.names()
            if (self._snapshots / name / "_SUCCESS").exists()
        ]
        parts = [name.removeprefix("refresh=").split("_") for name in committed]
        return sorted(
            (int(batch_id), date.fromisoformat(day)) for batch_id, day in parts
        )

    def read(self) -> DataFrame:
        """Return the latest snapshot."""
        refreshes = self.refreshes()
        return (
            self._snapshot(*refreshes[-1]).read()
            if refreshes
            else create_empty_df(self._snapshots.spark, _SNAPSHOT_SCHEMA)
        )

    def changes(
        self,
        since: tuple[int, date] | None = None,
        min_shift: float = MIN_PROBABILITY_SHIFT,
    ) -> DataFrame:
        """Compare the latest snapshot with an earlier one using :func:`find_revisions`.

        ``since`` is an entry of :meth:`refreshes` and defaults to the previous refresh.
        """
        refreshes = self.refreshes()
        spark = self._snapshots.spark
        if since is not None and since not in refreshes:
            raise ValueError(f"there is no finished snapshot {since}")
        compared = dict(enumerate([since, refreshes[-1]] if since else refreshes[-2:]))
        predictions = create_empty_df(spark, f"{_SNAPSHOT_SCHEMA}, refresh int")
        for index, refresh in compared.items():
            predictions = predictions.union(
                self._snapshot(*refresh).read().withColumn("refresh", F.lit(index))
            )
        run_dates = [
            {"refresh": index, "as_of": str(as_of)}
            for index, (_, as_of) in compared.items()
        ]
        runs = create_literal_df(spark, run_dates, "refresh int, as_of date")
        revisions = find_revisions(predictions, runs, "refresh", min_shift=min_shift)
        return revisions.filter(F.col("refresh") == len(compared) - 1).drop("refresh")

    def _snapshot(self, batch_id: int, as_of: date) -> Table:
        return self._folder.table(
            f"snapshots/refresh={batch_id}_{as_of}", _SNAPSHOT_SCHEMA
        )
