"""Record-level lineage for every entry returned by the API, explaining why any row is absent from the raw layer.

Unparseable responses are quarantined. This module covers the entries within parseable responses.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchframe.operators.cleaning import is_final
from matchframe.operators.skew import join_lookup
from matchframe.operators.versions import get_latest_records, union_batches
from matchframe.plans.collect import RAW_SOURCES
from matchframe.sources import payloads
from matchframe.sources.workspace import Workspace, materialize, scratch_scope

# Source -> the source that must contain a matching row: a final game, or a player's stats.
_COUNTERPART_SOURCES = {
    "game_stats": "game_schedule",
    "roster_entries": "player_figures",
}
_VERSION_COLUMNS = ["fetched_at", "response_id", "position"]


def trace_entries(workspace: Workspace, responses: DataFrame) -> DataFrame:
    """Write and return the outcome of each entry in the valid ``responses`` for a single ingestion run.

    An entry is identified by ``source``, ``response_id`` and ``position`` (its 1-based payload array indices).
    ``row_key`` is its raw-layer key, and ``current_response_id`` is the response with the latest entry for that key.
    ``fate`` is the first matching outcome:

    * ``no_key``: an ID or season in the key is missing or unparseable, indicating a bad feed or request;
    * ``superseded``: a newer entry has the same key;
    * ``waiting``: a box score whose game is not final, or a roster entry whose player has no stats;
    * ``kept``.
    """
    with scratch_scope():
        entries_by_source = {
            name: _extract_entries(name, responses)
            for name in RAW_SOURCES
            if name != "verdicts"
        }
        entries = materialize(union_batches(entries_by_source, "source"))
        latest_entries = materialize(
            get_latest_records(
                entries.dropna(subset="row_key"),
                ["row_key", "source"],
                _VERSION_COLUMNS,
            )
        )
        satisfied_dependencies = latest_entries.filter("vouches").selectExpr(
            "row_key AS needed_key", "source AS needed", "true AS is_met"
        )
        current_versions = join_lookup(
            latest_entries,
            satisfied_dependencies,
            ["needed_key", "needed"],
            ["row_key"],
        ).select(
            "row_key",
            "source",
            F.struct(*_VERSION_COLUMNS).alias("current"),
            (F.isnotnull("needed") & F.isnull("is_met")).alias("waits"),
        )
        outcome = (
            F.when(F.isnull("row_key"), "no_key")
            .when(F.struct(*_VERSION_COLUMNS) != F.col("current"), "superseded")
            .when(F.col("waits"), "waiting")
            .otherwise("kept")
        )
        lineage = join_lookup(
            entries,
            materialize(current_versions),
            ["row_key", "source"],
            ["response_id", "position"],
        ).select(
            "source",
            "league_id",
            "response_id",
            F.array_join(F.col("position").cast("array<string>"), "/").alias(
                "position"
            ),
            "row_key",
            outcome.alias("fate"),
            F.col("current.response_id").alias("current_response_id"),
        )
        return workspace.save("reports/entry_fates", lineage)


def _format_key(source_name: str | None) -> Column:
    """Format a source's key as a slash-delimited string, or null if any key column is null or no source is given."""
    if source_name is None:
        return F.lit(None).cast("string")
    key_values = F.array(
        *[F.col(name).cast("string") for name in RAW_SOURCES[source_name].key]
    )
    return F.when(F.forall(key_values, F.isnotnull), F.array_join(key_values, "/"))


def _extract_entries(source_name: str, responses: DataFrame) -> DataFrame:
    source = RAW_SOURCES[source_name]
    required_source = _COUNTERPART_SOURCES.get(source_name)
    flatten = (
        payloads.flatten_rosters if source_name == "roster_entries" else source.flatten
    )
    satisfies_dependency = {
        "game_schedule": is_final(),
        "player_figures": F.col("has_figures"),
    }.get(source_name, F.lit(False))
    return flatten(responses).select(
        *payloads.RESPONSE_COLUMNS,
        F.array(*source.position).cast("array<int>").alias("position"),
        _format_key(source_name).alias("row_key"),
        F.lit(required_source).cast("string").alias("needed"),
        _format_key(required_source).alias("needed_key"),
        satisfies_dependency.alias("vouches"),
    )
