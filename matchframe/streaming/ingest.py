"""Streaming ingestion of API responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from matchframe.columns import BOXSCORE_MEASURES, home_away_columns, home_away_types
from matchframe.functions.dates import to_utc_date, week_start
from matchframe.operators.cleaning import is_final
from matchframe.plans.collect import RAW_SOURCES
from matchframe.session import run_concurrently
from matchframe.sources import payloads, schemas
from matchframe.sources.tables import Table
from matchframe.sources.workspace import Workspace
from matchframe.streaming.changes import Feed, aggregate_game_states
from matchframe.streaming.runner import StreamStorage


class LiveGames:
    """Maintains the ``games``, ``boxscores`` and ``finals`` (final games joined with their box scores) tables.

    The tables are partitioned by fetch week. A game's fetches are close together in time,
    so a batch rewrites only the last few weekly partitions and leaves older ones untouched.
    """

    def __init__(self, workspace: Workspace):
        self._folder = StreamStorage(workspace, "ingest")
        self._quarantine = StreamStorage(workspace, "ingest_rejects")
        measures_ddl = schemas.to_ddl(home_away_types(BOXSCORE_MEASURES))
        partition_by = ["fetched_week"]
        self.games = self._folder.table(
            "games", f"{schemas.GAME_SCHEMA}, fetched_week string", partition_by
        )
        self.boxscores = self._folder.table(
            "boxscores",
            f"game_id bigint, {measures_ddl}, fetched_week string",
            partition_by,
        )
        self.finals = self._folder.table(
            "finals",
            f"{schemas.GAME_SCHEMA}, has_boxscore boolean, {measures_ddl}, fetched_week string",
            partition_by,
        )
        self.rejects = self._quarantine.table(
            "table", f"{schemas.INPUT_TABLES['api_responses']}, reason string"
        )

    def start(
        self, responses: DataFrame, every: str | None = None
    ) -> list[StreamingQuery]:
        """Start two queries: one updates the tables, the other appends invalid responses to ``rejects``."""
        fetched_week = week_start(to_utc_date(F.col("fetched_at"))).cast("string")

        def build_feed(name: str, columns: list[str]) -> Feed:
            source = RAW_SOURCES[name]
            record = F.struct(*[column for column in columns if column != "game_id"])
            return Feed(
                source.flatten(responses).withColumn("fetched_week", fetched_week),
                source.version,
                record,
            )

        states = aggregate_game_states(
            listing=build_feed("game_schedule", self.games.columns),
            boxscore=build_feed("game_stats", self.boxscores.columns),
        )
        rejected = payloads.judge_responses(responses).dropna(subset="reason")
        return [
            self._folder.follow(states, self._apply, every),
            self._quarantine.start(
                rejected.writeStream.format("parquet").option(
                    "path", self.rejects.path
                ),
                every,
            ),
        ]

    def read(self) -> DataFrame:
        """Return one row per game that is currently final; the measures are null until its box score arrives."""
        return self.finals.read_or_empty().drop("status", "venue", "fetched_week")

    def _apply(self, changes: DataFrame, _: int) -> None:
        listings = changes.select(
            "game_id", "sign", F.get("boxscore", 0).alias("box"), F.inline("listing")
        )
        measures = [
            f"box.{name} AS {name}" for name in home_away_columns(BOXSCORE_MEASURES)
        ]
        updates = [
            (self.games, listings),
            (self.boxscores, changes.select("game_id", "sign", F.inline("boxscore"))),
            (
                self.finals,
                listings.filter(is_final()).selectExpr(
                    "*", "box IS NOT NULL AS has_boxscore", *measures
                ),
            ),
        ]

        def upsert(update: tuple[Table, DataFrame]) -> None:
            table, deltas = update
            table.upsert(
                ["game_id"],
                added=deltas.filter(F.col("sign") > 0),
                removed=deltas.filter(F.col("sign") < 0),
            )

        run_concurrently(self._folder.workspace.spark, upsert, updates)
