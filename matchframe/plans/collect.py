"""Ingest landed responses and archived files into the raw layer."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchframe.functions.dates import to_utc_date
from matchframe.operators import cleaning
from matchframe.operators.key_sets import KeySet
from matchframe.operators.versions import (
    get_latest_records,
    signed_difference,
    union_batches,
)
from matchframe.session import run_concurrently
from matchframe.sources import payloads
from matchframe.sources.constants import create_empty_df
from matchframe.sources.csv_files import parse_archived_schedules
from matchframe.sources.schemas import TABLE_KEYS, WORKSPACE_TABLES
from matchframe.sources.tables import Table
from matchframe.sources.workspace import Workspace, materialize

QUARANTINE_TABLE = "quarantine/responses"


@dataclass(frozen=True)
class RawSource:
    """Configuration for a table of the latest row per ``key``: its flatten function and payload position columns.

    If a key can move between seasons, the ``any_season`` table holds its latest row regardless of the season filter.
    """

    table: str
    flatten: Callable[[DataFrame], DataFrame]
    key: list[str]
    position: tuple[str, ...] = ()
    any_season: str | None = None

    @property
    def version(self) -> list[str]:
        """Ordering columns for deduplication; the greatest row is kept. Stored rows have nulls, so they lose ties."""
        return ["fetched_at", "response_id", *self.position]


def _with_partition_column(rows: DataFrame, table: str) -> DataFrame:
    """Add ``fetched_month`` if the table is partitioned by it."""
    _, partition_by = WORKSPACE_TABLES[table]
    if "fetched_month" not in partition_by:
        return rows
    return rows.withColumn(
        "fetched_month",
        F.trunc(to_utc_date(F.col("fetched_at")), "month").cast("string"),
    )


_PLAYER_SEASON_KEY = ["player_id", "season"]
RAW_SOURCES = {
    "teams": RawSource(
        "raw/teams", payloads.flatten_teams, TABLE_KEYS["teams"], ("entry_no",)
    ),
    "game_schedule": RawSource(
        "raw/game_schedule",
        payloads.flatten_schedule,
        ["game_id"],
        ("date_no", "game_no"),
        "landed/listings",
    ),
    "game_stats": RawSource(
        "landed/boxscores", payloads.flatten_boxscores, ["game_id"]
    ),
    "team_stats": RawSource(
        "raw/team_stats", payloads.flatten_team_stats, TABLE_KEYS["team_stats"]
    ),
    "roster_entries": RawSource(
        "landed/roster_entries",
        payloads.roster_entries,
        TABLE_KEYS["player_stats"],
        ("entry_no",),
    ),
    "player_figures": RawSource(
        "landed/player_figures", payloads.player_figures, _PLAYER_SEASON_KEY
    ),
    "verdicts": RawSource("landed/verdicts", payloads.judge_responses, ["response_id"]),
}


def get_latest_source_rows(
    name: str, responses: DataFrame, stored: DataFrame | None = None
) -> DataFrame:
    """Return a source's latest row per key across the responses and any ``stored`` rows."""
    source = RAW_SOURCES[name]
    rows = source.flatten(responses).dropna(subset=source.key)
    if stored is not None:
        rows = rows.unionByName(cleaning.parse_scores(stored), allowMissingColumns=True)
    return _with_partition_column(
        get_latest_records(rows, source.key, source.version), source.table
    )


def load_collected_tables(workspace: Workspace) -> dict[str, DataFrame]:
    """Read the five raw tables and the ``rejects`` table."""
    paths = {
        **{name: f"raw/{name}" for name in TABLE_KEYS},
        "rejects": QUARANTINE_TABLE,
    }
    return {name: workspace.table(path).read() for name, path in paths.items()}


def quarantine_responses(workspace: Workspace, responses: DataFrame) -> DataFrame:
    """Write invalid responses to quarantine with their payload and rejection reason, and return them."""
    # The validation results feed both sides of a join; materialize them so payloads are parsed only once.
    rejects = payloads.rejects(materialize(payloads.judge_responses(responses)))
    return workspace.table(QUARANTINE_TABLE).write(
        _with_partition_column(rejects, QUARANTINE_TABLE)
    )


def collect(
    workspace: Workspace,
    responses: DataFrame,
    seasons: Sequence[str] | None = None,
    stored: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Build the five raw tables and the rejects table, and return row counts per table and league.

    ``stored`` maps table names to existing rows that the responses are merged into. Without ``seasons``,
    the tables are overwritten. Otherwise, those seasons are updated as in :func:`update` and the others
    are preserved. ``game_stats`` only contains box scores of final games.
    """
    stored = _split_by_source(stored or {})

    def rebuild_source(name: str) -> None:
        source = RAW_SOURCES[name]
        rows = workspace.table(source.table).write(
            get_latest_source_rows(name, responses, stored.get(name))
        )
        if source.any_season:
            workspace.table(source.any_season).write(
                _with_partition_column(rows, source.any_season)
            )

    if seasons is None:
        run_concurrently(workspace.spark, rebuild_source, RAW_SOURCES)
        _derive(workspace)
    else:
        update(workspace, responses, seasons, stored)
    tables = load_collected_tables(workspace)
    leagues = union_batches(
        {name: rows.select("league_id") for name, rows in tables.items()}, "table_name"
    )
    return leagues.groupBy("table_name", "league_id").agg(
        F.count("*").alias("row_count")
    )


def _split_by_source(stored: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Copy ``stored``, also mapping any ``player_stats`` rows to the two sources that table is derived from."""
    if "player_stats" not in stored:
        return dict(stored)
    players = stored["player_stats"]
    return {
        **stored,
        "roster_entries": players,
        "player_figures": players.withColumn("has_figures", F.lit(True)),
    }


def upsert_stored_rows(workspace: Workspace, stored: Mapping[str, DataFrame]) -> None:
    """Idempotently upsert rows that have no source responses, one per key, into the matching raw tables.

    The row with the later ``fetched_at`` is kept. Subsequent collections treat these rows like any other landed rows.
    """
    rows_by_source = _split_by_source(stored)
    derived_targets = {
        "game_stats": replace(RAW_SOURCES["game_stats"], table="raw/game_stats"),
        "player_stats": replace(
            RAW_SOURCES["roster_entries"], table="raw/player_stats"
        ),
    }

    def upsert_target(target: tuple[str, RawSource]) -> None:
        name, source = target
        table = workspace.table(source.table)
        rows = create_empty_df(workspace.spark, table.schema).unionByName(
            rows_by_source[name], allowMissingColumns=True
        )
        rows = _with_partition_column(rows, source.table).select(table.columns)
        target_tables = {
            path: workspace.table(path)
            for path in (source.any_season, source.table)
            if path
        }
        for target_table in target_tables.values():
            target_table.recover()
        if any(target_table.exists() for target_table in target_tables.values()):
            _merge_source(workspace, source, rows)
            return
        # Initial load: there is nothing to merge with, so write all rows directly.
        for path, target_table in target_tables.items():
            rows = target_table.write(_with_partition_column(rows, path))

    targets = [
        (name, source)
        for name, source in [*RAW_SOURCES.items(), *derived_targets.items()]
        if name in rows_by_source
    ]
    run_concurrently(workspace.spark, upsert_target, targets)


def bootstrap_raw_table(workspace: Workspace, name: str, stored: DataFrame) -> None:
    """Initialize a raw table from rows stored without their responses, keeping the latest row per key."""
    table = workspace.table(f"raw/{name}")
    latest_rows = (
        get_latest_records(stored, TABLE_KEYS[name])
        if "fetched_at" in stored.columns
        else stored
    )
    empty_df = create_empty_df(workspace.spark, table.schema)
    rows = empty_df.unionByName(
        cleaning.parse_scores(latest_rows), allowMissingColumns=True
    )
    table.write(_with_partition_column(rows, f"raw/{name}"))


def upsert_responses(
    workspace: Workspace, name: str, responses: DataFrame
) -> DataFrame:
    """Upsert responses into one source's table, and return the inserted and updated rows with their ``merge_action``.

    Only changed partitions are rewritten. The resulting table is the same regardless of batching,
    arrival order or duplicate delivery.
    """
    return _merge_source(
        workspace, RAW_SOURCES[name], get_latest_source_rows(name, responses)
    ).dropna(subset="merge_action")


def update(
    workspace: Workspace,
    responses: DataFrame,
    seasons: Sequence[str] | None = None,
    stored: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Merge a batch of responses into the raw and rejects tables; return row counts per source and merge action.

    The tables then match a single :func:`collect` of all batches so far, regardless of order. Replaying a batch is
    safe, and required after an interruption. With ``seasons``, other seasons are unchanged. A game's season comes from
    its latest listing in any batch, and rows without a season are always merged. So a game that moves into ``seasons``
    is deleted from its old season, and one that moves out of them is deferred until its new season is collected.
    """

    def upsert_source(name: str) -> DataFrame:
        rows = get_latest_source_rows(name, responses, (stored or {}).get(name))
        return _merge_source(workspace, RAW_SOURCES[name], rows, seasons)

    merge_results = dict(
        zip(RAW_SOURCES, run_concurrently(workspace.spark, upsert_source, RAW_SOURCES))
    )
    _derive(workspace, merge_results, seasons)
    actions = union_batches(
        {name: rows.select("merge_action") for name, rows in merge_results.items()},
        "table_name",
    )
    return (
        actions.dropna()
        .groupBy("table_name", "merge_action")
        .agg(F.count("*").alias("row_count"))
    )


def _merge_source(
    workspace: Workspace,
    source: RawSource,
    rows: DataFrame,
    seasons: Sequence[str] | None = None,
) -> DataFrame:
    """Merge a batch with one row per key into the source's tables using :func:`_upsert_rows`."""
    table = workspace.table(source.table)
    if source.any_season:
        all_seasons_table = workspace.table(source.any_season)
        batch_keys = KeySet(
            _upsert_rows(
                all_seasons_table,
                source,
                _with_partition_column(rows, source.any_season),
            ).select(source.key)
        )
        return _upsert_rows(
            table, source, batch_keys.pick(all_seasons_table.read()), seasons
        )
    if seasons is not None and "season" in table.columns:
        rows = rows.filter(F.col("season").isin(list(seasons)) | F.isnull("season"))
    return _upsert_rows(table, source, rows)


def _upsert_rows(
    table: Table,
    source: RawSource,
    rows: DataFrame,
    seasons: Sequence[str] | None = None,
) -> DataFrame:
    """Upsert new and newer rows, and return all input rows with a ``merge_action``, which is null for skipped rows.

    Only existing rows whose keys are in the batch are joined. With ``seasons``, a newer row from another season isn't
    written, and its key is deleted and marked ``withdrawn`` if the existing row was in one of ``seasons``.
    """
    table.recover()
    existing_rows = table.read_or_empty()
    if table.exists():
        rows = materialize(rows)
        existing_rows = KeySet(rows.select(source.key)).pick(existing_rows)
    version = F.struct(*source.version)
    existing_metadata = F.struct(version.alias("version"), *table.partition_by).alias(
        "stored"
    )
    rows = rows.join(
        existing_rows.select(*source.key, existing_metadata), source.key, "left"
    )
    action = F.when(F.isnull("stored"), "inserted").when(
        version > F.col("stored.version"), "updated"
    )
    if seasons is not None:
        is_in_scope, was_in_scope = (
            F.col(name).isin(list(seasons)) for name in ("season", "stored.season")
        )
        action = F.when(is_in_scope, action).when(
            was_in_scope & action.isNotNull(), "withdrawn"
        )
    merge_result = materialize(rows.withColumn("merge_action", action))
    changes = merge_result.dropna(subset="merge_action")
    replaced_rows = changes.dropna(subset="stored").withColumns(
        {column: F.col("stored")[column] for column in table.partition_by}
    )
    table.upsert(
        source.key,
        added=changes.filter(F.col("merge_action") != "withdrawn"),
        removed=replaced_rows,
    )
    return merge_result.drop("stored")


def _derive(
    workspace: Workspace,
    merge_results: Mapping[str, DataFrame] | None = None,
    seasons: Sequence[str] | None = None,
) -> None:
    """Refresh the derived tables, either in full or incrementally for the keys in ``merge_results``.

    Keys of skipped rows are included, so replaying an interrupted batch completes the refresh. Most polled keys are
    unchanged, so only partitions containing a changed row are rewritten.
    """

    def read_source(name: str) -> DataFrame:
        return workspace.table(RAW_SOURCES[name].table).read()

    def build_game_stats(key_filter: Callable[[DataFrame], DataFrame]) -> DataFrame:
        final_games = key_filter(read_source("game_schedule")).filter(
            cleaning.is_final()
        )
        return key_filter(read_source("game_stats")).join(
            final_games, "game_id", "semi"
        )

    def build_player_stats(key_filter: Callable[[DataFrame], DataFrame]) -> DataFrame:
        return payloads.join_player_stats(
            key_filter(read_source("roster_entries")),
            key_filter(read_source("player_figures")),
        )

    def build_rejects(key_filter: Callable[[DataFrame], DataFrame]) -> DataFrame:
        return payloads.rejects(key_filter(read_source("verdicts")))

    # Table -> (build function, primary key, upstream sources, columns joining source rows to the rows they affect).
    derived_tables = {
        "raw/game_stats": (
            build_game_stats,
            ["game_id"],
            ["game_schedule", "game_stats"],
            ["game_id"],
        ),
        "raw/player_stats": (
            build_player_stats,
            TABLE_KEYS["player_stats"],
            ["roster_entries", "player_figures"],
            _PLAYER_SEASON_KEY,
        ),
        QUARANTINE_TABLE: (
            build_rejects,
            ["response_id"],
            ["verdicts"],
            payloads.REQUEST_COLUMNS,
        ),
    }

    def refresh_table(name: str) -> None:
        table, (build_rows, primary_key, source_names, join_key) = (
            workspace.table(name),
            derived_tables[name],
        )
        if merge_results is None:
            table.write(build_rows(lambda rows: rows))
            return
        affected_keys = union_batches(
            {source: merge_results[source].select(join_key) for source in source_names},
            "source",
        ).select(join_key)
        key_filter = KeySet(affected_keys).pick
        if seasons is not None and build_rows is build_game_stats:
            out_of_scope_games = key_filter(read_source("game_schedule")).filter(
                ~F.col("season").isin(list(seasons))
            )
            key_filter = KeySet(
                materialize(affected_keys.join(out_of_scope_games, join_key, "anti"))
            ).pick
        table.recover()
        changes = materialize(
            signed_difference(key_filter(table.read_or_empty()), build_rows(key_filter))
        )
        table.upsert(
            primary_key,
            added=changes.filter("sign > 0"),
            removed=changes.filter("sign < 0"),
        )

    run_concurrently(workspace.spark, refresh_table, derived_tables)


def pending_requests(
    workspace: Workspace, responses: DataFrame, seasons: Sequence[str] | None = None
) -> DataFrame:
    """Write and return the requests that the next collection must make, with their failed attempt counts.

    Required requests cover every final game's box score, every team's statistics and roster for each season whose
    schedule its league requested, and every rostered player's statistics. A valid response from any league
    satisfies a request.
    """
    endpoint = F.col("endpoint")
    key_cols = ["endpoint", "league_id", "season", "subject_id"]
    league_seasons = (
        responses.filter(endpoint == "schedule")
        .select("league_id", "season")
        .dropna()
        .distinct()
    )
    teams = (
        get_latest_source_rows("teams", responses)
        .select("league_id", "team_id")
        .join(league_seasons, "league_id")
    )
    final_games = get_latest_source_rows("game_schedule", responses).filter(
        cleaning.is_final()
    )
    players = payloads.roster_entries(responses).dropna(subset="season")
    required_requests = (
        final_games.select(F.lit("boxscore"), "league_id", "season", "game_id")
        .union(
            teams.select(
                F.explode(F.lit(["team_stats", "roster"])),
                "league_id",
                "season",
                "team_id",
            )
        )
        .union(
            players.select(
                F.lit("player_stats"), "league_id", "season", "player_id"
            ).distinct()
        )
        .toDF(*key_cols)
    )
    if seasons is not None:
        required_requests = required_requests.filter(
            F.col("season").isin(list(seasons))
        )

    subject_id = F.expr(
        "CASE endpoint WHEN 'boxscore' THEN game_id WHEN 'player_stats' THEN player_id ELSE team_id END"
    )
    request_key = F.struct(
        "endpoint",
        "subject_id",
        F.when(endpoint != "boxscore", F.col("season")).alias("season"),
    )
    validation_results = payloads.judge_responses(responses).withColumn(
        "subject_id", subject_id
    )
    attempts = validation_results.groupBy(request_key.alias("request")).agg(
        F.count("*").alias("attempts"),
        F.count("reason").alias("failed_attempts"),
        F.max("fetched_at").alias("last_attempt_at"),
    )
    requests_with_attempts = required_requests.withColumn("request", request_key).join(
        attempts, "request", "left"
    )
    pending = requests_with_attempts.filter(
        F.col("attempts").eqNullSafe(F.col("failed_attempts"))
    ).fillna(0, "failed_attempts")
    return workspace.save(
        "reports/pending_requests",
        pending.select(*key_cols, "failed_attempts", "last_attempt_at"),
    )


def import_archive(workspace: Workspace, files: DataFrame) -> DataFrame:
    """Load archived schedules into one table, quarantine invalid lines, and return each line's validation result."""
    lines = materialize(parse_archived_schedules(files))
    is_valid = F.isnull("reject_reason")
    outputs = {
        "raw/archived_schedule": lines.filter(is_valid).drop("reject_reason", "line"),
        "quarantine/archived_lines": lines.filter(~is_valid).select(
            "file_id", "line_no", "league_id", "reject_reason", "line"
        ),
    }
    run_concurrently(
        workspace.spark, lambda name: workspace.save(name, outputs[name]), outputs
    )
    return lines.drop("line")
