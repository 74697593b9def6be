"""Ingestion queries for landed API responses and archived files."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchframe.operators import seasons as season_rules
from matchframe.operators.cleaning import parse_scores
from matchframe.operators.versions import union_batches
from matchframe.plans import collect, feed_audit, lineage
from matchframe.sources import payloads
from matchframe.sources.csv_files import parse_archived_schedules
from matchframe.sources.dataset import read_table, read_tables
from matchframe.sources.schemas import TABLE_KEYS
from matchframe.sources.workspace import Workspace, scratch_scope


def flatten_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each team directory response into one row per team."""
    return payloads.flatten_teams(read_table(spark, data_dir, "api_responses"))


def flatten_schedule(
    spark: SparkSession,
    data_dir: str,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Flatten each schedule response into one row per game, optionally filtered to a date range."""
    return payloads.flatten_schedule(
        read_table(spark, data_dir, "api_responses"), start, end
    )


def flatten_boxscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract ten measures per side from each box score response."""
    return payloads.flatten_boxscores(read_table(spark, data_dir, "api_responses"))


def flatten_team_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract eleven season stats from each team stats response."""
    return payloads.flatten_team_stats(read_table(spark, data_dir, "api_responses"))


def flatten_player_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each roster response into one row per entry, with the player's season stats."""
    return payloads.flatten_player_stats(read_table(spark, data_dir, "api_responses"))


def rejected_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid responses and return each with its rejection reason and refetch flag."""
    rejected = collect.quarantine_responses(
        Workspace.fresh(spark, "rejects"), read_table(spark, data_dir, "api_responses")
    )
    return rejected.select(
        "response_id", "endpoint", "league_id", "reason", "needs_refetch"
    )


def collect_raw_tables(
    spark: SparkSession, data_dir: str, seasons: Sequence[str] | None = None
) -> DataFrame:
    """Build the raw layer from API responses only and return row counts per table and league."""
    return collect.collect(
        Workspace.fresh(spark, "collect"),
        read_table(spark, data_dir, "api_responses"),
        seasons,
    )


def incremental_collection(
    spark: SparkSession, data_dir: str, batches: int = 3
) -> DataFrame:
    """Ingest the API responses in batches and list every row of the resulting tables by key."""
    responses = read_table(spark, data_dir, "api_responses")
    workspace = Workspace.fresh(spark, "collect")
    for batch_index in range(batches):
        with scratch_scope():
            collect.update(
                workspace,
                responses.filter(
                    F.pmod(F.hash("response_id"), F.lit(batches)) == batch_index
                ),
            )
    key_columns = {**TABLE_KEYS, "rejects": ["response_id"]}
    extra_columns = {
        "game_schedule": ["status"],
        "player_stats": ["games"],
        "rejects": ["needs_refetch"],
    }
    rows_by_table = {
        name: df.select(
            F.concat_ws("/", *key_columns[name]).alias("row_key"),
            "league_id",
            "response_id",
            *extra_columns.get(name, [])
        )
        for name, df in collect.load_collected_tables(workspace).items()
    }
    return union_batches(rows_by_table, "table_name")


def entry_fates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each entry of the valid responses to its ingestion outcome: kept, superseded, pending or missing a key."""
    return lineage.trace_entries(
        Workspace.fresh(spark, "trace"), read_table(spark, data_dir, "api_responses")
    )


def feed_field_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count parseable values per payload field and day, and flag possible schema drift in the feed."""
    return feed_audit.audit_feed(
        Workspace.fresh(spark, "feed"), read_table(spark, data_dir, "api_responses")
    )


def pending_requests(
    spark: SparkSession, data_dir: str, seasons: Sequence[str] | None = None
) -> DataFrame:
    """Return the required box score, team stats, roster and player stats requests that have no valid response yet."""
    responses = read_table(spark, data_dir, "api_responses")
    return collect.pending_requests(
        Workspace.fresh(spark, "requests"), responses, seasons
    )


def schedule_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert schedule responses into a copy of the stored schedule; return each game's current row and merge action."""
    stored_schedule, responses = read_tables(
        spark, data_dir, "game_schedule", "api_responses"
    )
    workspace = Workspace.fresh(spark, "upsert")
    collect.bootstrap_raw_table(workspace, "game_schedule", stored_schedule)
    merge_actions = collect.upsert_responses(
        workspace, "game_schedule", responses
    ).select("game_id", "merge_action")
    merged = (
        workspace.table("raw/game_schedule")
        .read()
        .join(merge_actions, "game_id", "left")
    )
    return merged.select(
        *stored_schedule.columns,
        F.coalesce("merge_action", F.lit("kept")).alias("merge_action")
    )


def season_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last game date of each stored or requested season, per league."""
    stored_schedule, responses = read_tables(
        spark, data_dir, "game_schedule", "api_responses"
    )
    requested_seasons = responses.filter(F.col("endpoint") == "schedule").select(
        "league_id", "season"
    )
    games = collect.get_latest_source_rows("game_schedule", responses, stored_schedule)
    return season_rules.get_season_bounds(
        games,
        requested_seasons.union(stored_schedule.select(requested_seasons.columns)),
    )


def import_schedule_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archived schedule files into one typed table, tagging invalid lines with a rejection reason."""
    return collect.import_archive(
        Workspace.fresh(spark, "archive"), read_table(spark, data_dir, "schedule_files")
    )


def schedule_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the schedule records from the archive, the stored table and the API responses.

    Duplicates are kept, ``source`` identifies each row's origin, and columns missing from a source are null.
    """
    files, stored_schedule, responses = read_tables(
        spark, data_dir, "schedule_files", "game_schedule", "api_responses"
    )
    batches = {
        "archive": parse_archived_schedules(files).filter(F.isnull("reject_reason")),
        "stored": parse_scores(stored_schedule),
        "landed": payloads.flatten_schedule(responses),
    }
    return union_batches(batches, "source").select("source", *stored_schedule.columns)
