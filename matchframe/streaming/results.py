"""Tables updated incrementally from the stream of results: standings, form and forecast accuracy.

Each batch applies its signed deltas to the stored totals without rescanning the game history.
Applying deltas is not idempotent, so each table records the ID of the last batch it applied.
Standings and form are partitioned into :meth:`StreamStorage.buckets`, and a batch rewrites only the affected ones.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from matchframe.columns import FORM_MEASURES
from matchframe.functions.dates import week_start
from matchframe.functions.numbers import is_probability
from matchframe.operators import cleaning, form, rollups
from matchframe.operators.history import with_row_number
from matchframe.operators.reports import is_home_pick
from matchframe.operators.skew import join_lookup
from matchframe.operators.standings import LEAGUE_SEASON_KEY
from matchframe.sources import schemas
from matchframe.sources.workspace import Workspace, materialize
from matchframe.streaming.changes import Feed, aggregate_game_states
from matchframe.streaming.runner import StreamStorage

FORM_BUFFER_GAMES = 10
_SCORELINE_COLUMNS = ["home_team_id", "away_team_id", "home_score", "away_score"]


def _bucket(key: str, buckets: int) -> Column:
    return F.pmod(F.hash(key), F.lit(buckets)).cast("string")


def _build_result_feed(schedule: DataFrame, columns: Sequence[str | Column]) -> Feed:
    """Build a feed from a raw schedule, with ``columns`` for completed games and a null record for all others."""
    record = F.when(cleaning.is_final() & cleaning.is_playable(), F.struct(*columns))
    return Feed(cleaning.parse_scores(schedule), ["fetched_at"], record)


def _explode_result_changes(changes: DataFrame) -> DataFrame:
    return changes.select("game_id", "sign", F.inline("result"))


def _build_team_game_log(games: DataFrame) -> DataFrame:
    return form.build_team_game_log(games.withColumn("home_win", cleaning.home_win()))


def _apply_deltas(
    stored: DataFrame, deltas: DataFrame, key: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Add signed deltas to the stored totals. A key is dropped when its first measure, a count, reaches 0."""
    rows = stored.select(*key, *measures, F.lit(1).alias("sign")).unionByName(
        deltas.select(*key, *measures, "sign")
    )
    totals = rows.groupBy(*key).agg(
        *[F.sum(F.col("sign") * F.col(name)).alias(name) for name in measures]
    )
    return totals.filter(F.col(measures[0]) > 0)


class LiveStandings:
    """Maintains each team's record, points and rank per league and season."""

    def __init__(self, workspace: Workspace, buckets: int | None = None):
        self._folder = StreamStorage(workspace, "standings")
        self._bucket = F.concat_ws(
            "_", "season", _bucket("league_id", self._folder.buckets(buckets))
        )
        count_columns = [
            "games_played",
            "wins",
            "losses",
            "ot_losses",
            "pts",
            "goals_for",
            "goals_against",
        ]
        counts_ddl = schemas.to_ddl(dict.fromkeys(count_columns, "bigint"))
        schema = f"league_id bigint, season string, team_id bigint, {counts_ddl}, standing int, bucket string"
        self._table = self._folder.table("table", schema, ["bucket"])

    def start(self, schedule: DataFrame, every: str | None = None) -> StreamingQuery:
        states = aggregate_game_states(
            result=_build_result_feed(
                schedule, [*LEAGUE_SEASON_KEY, *_SCORELINE_COLUMNS]
            )
        )
        return self._folder.follow(states, self._apply, every)

    def read(self) -> DataFrame:
        return self._table.read_or_empty().drop("bucket")

    def _apply(self, changes: DataFrame, batch_id: int) -> None:
        if self._table.recover() == batch_id:
            return
        game_log = rollups.with_record_counts(
            _build_team_game_log(_explode_result_changes(changes))
        ).withColumn("bucket", self._bucket)
        buckets = self._table.partitions_of(game_log)
        key = ["bucket", *LEAGUE_SEASON_KEY, "team_id"]
        records = materialize(
            _apply_deltas(
                self._table.read_partitions(buckets),
                game_log,
                key,
                rollups.RECORD_COUNT_COLUMNS,
            )
        )
        with_points = records.withColumn("pts", rollups.standings_points()).withColumn(
            "deficit", -F.col("pts")
        )
        self._table.rewrite(
            with_row_number(
                with_points, LEAGUE_SEASON_KEY, ["deficit", "team_id"], "standing"
            ),
            buckets,
            batch_id,
        )


class FormTable:
    """Stores each team's form over its most recent games across seasons, updated as results are added or retracted.

    A retraction moves an older game back into the window, so each team buffers ``reserve`` extra games.
    Only teams that exhaust this buffer are backfilled from the ledger, which holds the full change log.
    """

    _GAME = [*form.GAME_ORDER, *form.FORM_INPUTS]

    def __init__(
        self,
        folder: StreamStorage,
        recent_games: int,
        reserve: int = FORM_BUFFER_GAMES,
        buckets: int | None = None,
    ):
        form.validate_window_size(recent_games)
        self._window = recent_games
        self._depth = recent_games + reserve
        self._bucket = _bucket("team_id", folder.buckets(buckets))
        self._ledger = folder.table(
            "ledger",
            f"{schemas.FIXTURE_SCHEMA}, home_score bigint, away_score bigint, sign int, batch bigint",
            ["batch"],
        )
        self._table = folder.table(
            "table",
            f"team_id bigint, games_in_window bigint, last_game_date date, {schemas.to_ddl(FORM_MEASURES)}, games bigint, "
            "recent array<struct<game_date: date, game_id: bigint, win: double, "
            "team_score: bigint, opponent_score: bigint>>, bucket string",
            ["bucket"],
        )

    def recover(self) -> int | str | None:
        """Complete any interrupted update and return the last committed ``change_id``."""
        return self._table.recover()

    def adjust(self, games: DataFrame, batch_id: int, change_id: int | str) -> None:
        """Add a batch's results with ``sign`` 1 and retract those with -1. An empty batch writes nothing."""
        self._ledger.write_partitions(games.withColumn("batch", F.lit(batch_id)))
        game_log = _build_team_game_log(games)
        buckets = self._table.partitions_of(game_log.withColumn("bucket", self._bucket))
        teams = self._advance(self._table.read_partitions(buckets), game_log)
        if not games.filter(F.col("sign") < 0).isEmpty():
            teams = self._refill(materialize(teams))
        self._table.rewrite(
            self._with_form(teams).withColumn("bucket", self._bucket),
            buckets,
            change_id,
        )

    def read(self, pending_results: DataFrame | None = None) -> DataFrame:
        """Return the stored form, applying any ``pending_results`` (``sign`` 1) without persisting them."""
        teams = self._table.read_or_empty()
        if pending_results is not None:
            teams = self._with_form(
                self._advance(teams, _build_team_game_log(pending_results))
            )
        return teams.drop("games", "recent", "bucket")

    def _newest(self, game_log: DataFrame) -> DataFrame:
        """Collect each team's latest games into the array ``recent``, newest first."""
        recent = F.sort_array(F.collect_list(F.struct(*self._GAME)), asc=False)
        return (
            form.get_recent_games(game_log, self._depth)
            .groupBy("team_id")
            .agg(recent.alias("recent"))
        )

    def _advance(self, stored: DataFrame, game_log: DataFrame) -> DataFrame:
        """Return each team's updated ``games`` count and its latest games, up to the first possible gap."""
        buffered = stored.select("team_id", F.inline("recent"))
        retained = buffered.join(
            game_log.filter(F.col("sign") < 0), ["team_id", "game_id"], "left_anti"
        )
        candidates = self._newest(
            retained.unionByName(
                game_log.filter(F.col("sign") > 0).select(buffered.columns)
            )
        )

        # Games older than a team's oldest buffered game may have been evicted.
        cutoff = F.when(
            F.col("games") > F.size("recent"), F.try_element_at("recent", F.lit(-1))
        )
        counts = (
            stored.select(
                "team_id",
                "games",
                cutoff["game_date"].alias("from_date"),
                cutoff["game_id"].alias("from_id"),
            )
            .unionByName(
                game_log.select("team_id", F.col("sign").alias("games")),
                allowMissingColumns=True,
            )
            .groupBy("team_id")
            .agg(
                F.sum("games").alias("games"),
                *[F.max(name).alias(name) for name in ("from_date", "from_id")],
            )
            .filter(F.col("games") > 0)
        )
        contiguous_games = F.expr(
            """filter(coalesce(recent, array()), game ->
                   from_id IS NULL OR (game.game_date, game.game_id) >= (from_date, from_id))"""
        )
        return counts.join(candidates, "team_id", "left").select(
            "team_id", "games", contiguous_games.alias("recent")
        )

    def _refill(self, teams: DataFrame) -> DataFrame:
        needs_backfill = F.size("recent") < F.least("games", F.lit(self._window))
        underfilled = teams.filter(needs_backfill).select("team_id", "games")
        if underfilled.isEmpty():
            return teams
        history = join_lookup(
            _build_team_game_log(self._ledger.read()),
            materialize(underfilled),
            ["team_id"],
            ["game_id"],
        )
        net_results = (
            history.dropna(subset="games")
            .groupBy("team_id", *self._GAME)
            .agg(F.sum("sign").alias("sign"))
        )
        return teams.filter(~needs_backfill).unionByName(
            underfilled.join(
                self._newest(net_results.filter(F.col("sign") > 0)), "team_id"
            )
        )

    def _with_form(self, teams: DataFrame) -> DataFrame:
        window_games = F.slice("recent", 1, self._window)

        def sum_field(name: str) -> Column:
            return F.aggregate(
                window_games, F.lit(0.0), lambda acc, game: acc + game[name]
            )

        return teams.withColumns(
            {
                "games_in_window": F.size(window_games).cast("bigint"),
                "last_game_date": F.get("recent", 0)["game_date"],
                "last_n_wins": sum_field("win"),
                "last_n_goals_scored": sum_field("team_score") / F.size(window_games),
                "last_n_goals_conceded": sum_field("opponent_score")
                / F.size(window_games),
            }
        )


class LiveForm:
    """Maintains each team's form over its most recent completed games, with no date cutoff."""

    def __init__(
        self,
        workspace: Workspace,
        recent_games: int = form.RECENT_GAMES,
        reserve: int = FORM_BUFFER_GAMES,
        buckets: int | None = None,
    ):
        self._folder = StreamStorage(workspace, "form")
        self._form = FormTable(self._folder, recent_games, reserve, buckets)

    def start(self, schedule: DataFrame, every: str | None = None) -> StreamingQuery:
        states = aggregate_game_states(
            result=_build_result_feed(schedule, ["game_date", *_SCORELINE_COLUMNS])
        )
        return self._folder.follow(states, self._apply, every)

    def read(self) -> DataFrame:
        return self._form.read()

    def _apply(self, changes: DataFrame, batch_id: int) -> None:
        if self._form.recover() != batch_id:
            self._form.adjust(_explode_result_changes(changes), batch_id, batch_id)


class LiveAccuracy:
    """Maintains each model's weekly pick accuracy from streams of forecasts and results."""

    def __init__(self, workspace: Workspace):
        self._folder = StreamStorage(workspace, "accuracy")
        self._table = self._folder.table(
            "table",
            "model_name string, week_start date, games bigint, correct bigint, accuracy double",
        )

    def start(
        self, forecasts: DataFrame, schedule: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        pick = F.when(
            is_probability(F.col("win_probability")),
            F.struct("model_name", is_home_pick().alias("picks_home")),
        )
        outcome = [
            week_start(F.col("game_date")).alias("week_start"),
            cleaning.home_win().alias("home_win"),
        ]
        states = aggregate_game_states(
            forecast=Feed(forecasts, ["run_ts"], pick, per="model_name"),
            result=_build_result_feed(schedule, outcome),
        )
        return self._folder.follow(states, self._apply, every)

    def read(self) -> DataFrame:
        return self._table.read_or_empty()

    def _apply(self, changes: DataFrame, batch_id: int) -> None:
        if self._table.recover() == batch_id:
            return
        decided_games = changes.select("sign", "forecast", F.inline("result")).filter(
            F.col("home_win") != 0.5
        )
        is_correct = F.col("picks_home") == (F.col("home_win") == 1)
        deltas = decided_games.select("*", F.inline("forecast")).withColumns(
            {"games": F.lit(1), "correct": is_correct.cast("int")}
        )
        totals = _apply_deltas(
            self._table.read_or_empty(),
            deltas,
            ["model_name", "week_start"],
            ["games", "correct"],
        )
        self._table.rewrite(
            totals.withColumn("accuracy", F.col("correct") / F.col("games")),
            change_id=batch_id,
        )
