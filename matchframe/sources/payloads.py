"""Flatten landed JSON responses from the league API into typed rows.

Output is not deduplicated: every row carries its response ID and position in the payload, so that downstream
steps can identify the latest record. Numbers are declared as variants and parsed afterwards, because the
API quotes them inconsistently. All but the player and reject functions also support streaming DataFrames.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchframe.columns import (
    BOXSCORE_MEASURES,
    GOALIE_MEASURES,
    SIDES,
    SKATER_MEASURES,
    TEAM_MEASURES,
)
from matchframe.functions.dates import parse_day
from matchframe.functions.documents import is_json, is_json_object, parse_object
from matchframe.functions.numbers import json_integer, json_measure, parse_whole
from matchframe.operators.skew import join_lookup
from matchframe.operators.versions import get_latest_records

# Maps measure columns to their API field names, where the two differ.
API_FIELD_NAMES = {
    "powerplay_goals": "powerPlayGoals",
    "powerplay_opportunities": "powerPlayOpportunities",
    "faceoff_win_pct": "faceOffWinPercentage",
    "blocks": "blocked",
    "games_played": "gamesPlayed",
    "ot_losses": "ot",
    "goals_per_game": "goalsPerGame",
    "goals_against_per_game": "goalsAgainstPerGame",
    "powerplay_pct": "powerPlayPercentage",
    "penalty_kill_pct": "penaltyKillPercentage",
    "shots_per_game": "shotsPerGame",
    "shots_allowed": "shotsAllowed",
    "plus_minus": "plusMinus",
    "save_pct": "savePercentage",
    "goals_against_avg": "goalAgainstAverage",
}
RESPONSE_COLUMNS = ["response_id", "league_id", "fetched_at"]
REQUEST_COLUMNS = ["endpoint", "league_id", "season", "team_id", "game_id", "player_id"]


def _build_struct_ddl(measures: dict[str, str]) -> str:
    return (
        "struct<"
        + ", ".join(f"{API_FIELD_NAMES.get(name, name)}: variant" for name in measures)
        + ">"
    )


_SCHEDULE_SIDE_SCHEMA = "struct<team: struct<id: variant>, score: variant>"
_BOXSCORE_SIDE_SCHEMA = f"struct<teamStats: struct<teamSkaterStats: {_build_struct_ddl(BOXSCORE_MEASURES)}>>"
PAYLOAD_SCHEMAS = {
    "teams": """struct<teams: array<struct<
        id: variant, name: string, abbreviation: string,
        conference: struct<name: string>, division: struct<name: string>, firstYearOfPlay: string>>>""",
    "schedule": f"""struct<dates: array<struct<date: string, games: array<struct<
        gamePk: variant, teams: struct<home: {_SCHEDULE_SIDE_SCHEMA}, away: {_SCHEDULE_SIDE_SCHEMA}>,
        status: struct<abstractGameState: string>, venue: struct<name: string>>>>>>""",
    "boxscore": f"struct<teams: struct<home: {_BOXSCORE_SIDE_SCHEMA}, away: {_BOXSCORE_SIDE_SCHEMA}>>",
    "team_stats": f"""struct<teams: array<struct<teamStats: array<struct<
        splits: array<struct<stat: {_build_struct_ddl(TEAM_MEASURES)}>>>>>>>""",
    "roster": """struct<roster: array<struct<
        person: struct<id: variant, fullName: string>,
        position: struct<name: string, type: string, code: string>>>>""",
    "player_stats": "struct<stats: array<struct<splits: array<struct<season: string, stat: map<string, variant>>>>>>",
}


def documents(responses_df: DataFrame, endpoint: str) -> DataFrame:
    """Parse an endpoint's payloads into the ``document`` column, dropping any that are not valid JSON objects."""
    parsed = parse_object(F.col("payload"), PAYLOAD_SCHEMAS[endpoint])
    return responses_df.filter(F.col("endpoint") == endpoint).withColumn(
        "document", F.explode(parsed)
    )


def _extract_measures(
    stat: Column, measures: dict[str, str], prefix: str = ""
) -> list[Column]:
    return [
        json_measure(stat[API_FIELD_NAMES.get(name, name)], data_type).alias(
            prefix + name
        )
        for name, data_type in measures.items()
    ]


def _explode_with_position(
    rows: DataFrame, array_column: str, element_column: str, number: str
) -> DataFrame:
    """Explode an array into one row per element, with its 1-based position in the column named by ``number``."""
    return rows.select(
        "*", F.posexplode(array_column).alias(number, element_column)
    ).withColumn(number, F.col(number) + 1)


def flatten_teams(responses: DataFrame) -> DataFrame:
    """Return one row per team in each ``teams`` response, with its conference and division."""
    return _explode_with_position(
        documents(responses, "teams"), "document.teams", "team", "entry_no"
    ).select(
        "response_id",
        "entry_no",
        "league_id",
        "fetched_at",
        json_integer(F.col("team.id")).alias("team_id"),
        F.col("team.name").alias("team_name"),
        F.col("team.abbreviation").alias("team_abbrev"),
        F.col("team.conference.name").alias("conference"),
        F.col("team.division.name").alias("division"),
        parse_whole(F.col("team.firstYearOfPlay"), "int").alias("first_year"),
    )


def flatten_schedule(
    responses: DataFrame, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Return one row per listed game, optionally filtered to dates from ``start`` to ``end`` inclusive."""
    dates_df = _explode_with_position(
        documents(responses, "schedule"), "document.dates", "day", "date_no"
    )
    dates_df = dates_df.withColumn("game_date", parse_day(F.col("day.date")))
    if start:
        dates_df = dates_df.filter(F.col("game_date") >= start)
    if end:
        dates_df = dates_df.filter(F.col("game_date") <= end)
    return _explode_with_position(dates_df, "day.games", "game", "game_no").select(
        "response_id",
        "date_no",
        "game_no",
        "league_id",
        "fetched_at",
        json_integer(F.col("game.gamePk")).alias("game_id"),
        "game_date",
        *[
            json_integer(F.col(f"game.teams.{side}.team.id")).alias(f"{side}_team_id")
            for side in SIDES
        ],
        *[
            json_measure(F.col(f"game.teams.{side}.score")).alias(f"{side}_score")
            for side in SIDES
        ],
        F.col("game.status.abstractGameState").alias("status"),
        F.coalesce("game.venue.name", F.lit("")).alias("venue"),
        F.coalesce("season", F.lit("unknown")).alias("season"),
    )


def flatten_boxscores(responses: DataFrame) -> DataFrame:
    """Return one row per box score response, with ten measures per side. Missing or unparseable measures are 0."""
    measures = [
        measure
        for side in SIDES
        for measure in _extract_measures(
            F.col(f"document.teams.{side}.teamStats.teamSkaterStats"),
            BOXSCORE_MEASURES,
            f"{side}_",
        )
    ]
    return documents(responses, "boxscore").select(
        *RESPONSE_COLUMNS, "game_id", *measures
    )


def _get_first_played_split(document: Column) -> Column:
    """Return the stats from a team document's first split with games played, or null if there is none."""
    splits = F.get(F.get(document["teams"], 0)["teamStats"], 0)["splits"]
    return F.get(
        F.filter(splits, lambda split: json_measure(split["stat"]["gamesPlayed"]) > 0),
        0,
    )["stat"]


def flatten_team_stats(responses: DataFrame) -> DataFrame:
    """Return one row of season stats per team response that has a split with games played."""
    # Explode instead of filtering, so that Spark does not evaluate the split lookup twice.
    stat = F.explode(
        F.array_compact(F.array(_get_first_played_split(F.col("document"))))
    )
    stats_df = documents(responses, "team_stats").withColumn("stat", stat)
    return stats_df.select(
        *RESPONSE_COLUMNS,
        "team_id",
        "season",
        *_extract_measures(F.col("stat"), TEAM_MEASURES),
    )


def player_figures(responses: DataFrame) -> DataFrame:
    """Return one row of season stats per parseable player response. ``has_figures`` flags whether it had any."""
    splits = F.get("document.stats", 0)["splits"]
    stat = F.get(F.filter(splits, lambda split: split["season"] == F.col("season")), 0)[
        "stat"
    ]
    stats_df = documents(responses, "player_stats").withColumn("stat", stat)
    return stats_df.select(
        *RESPONSE_COLUMNS,
        "player_id",
        "season",
        (F.size("stat") > 0).alias("has_figures"),
        *_extract_measures(
            F.col("stat"), {"games": "bigint", **SKATER_MEASURES, **GOALIE_MEASURES}
        ),
    )


def flatten_rosters(responses: DataFrame) -> DataFrame:
    """Return one row per roster entry. ``player_id`` is null unless it is a non-zero integer."""
    return _explode_with_position(
        documents(responses, "roster"), "document.roster", "entry", "entry_no"
    ).select(
        *RESPONSE_COLUMNS,
        "entry_no",
        "team_id",
        "season",
        F.nullifzero(json_integer(F.col("entry.person.id"))).alias("player_id"),
        F.coalesce("entry.person.fullName", F.lit("")).alias("player_name"),
        *[
            F.coalesce(f"entry.position.{field}", F.lit("")).alias(f"position_{field}")
            for field in ("name", "type", "code")
        ],
    )


def roster_entries(responses: DataFrame) -> DataFrame:
    """Return the roster entries with a non-null ``player_id``."""
    return flatten_rosters(responses).filter(F.isnotnull("player_id"))


def flatten_player_stats(responses: DataFrame) -> DataFrame:
    """Return one row per roster entry whose player's latest response for the season contains stats."""
    latest_stats_df = get_latest_records(
        player_figures(responses),
        ["player_id", "season"],
        ["fetched_at", "response_id"],
    )
    return join_player_stats(roster_entries(responses), latest_stats_df)


def join_player_stats(entries: DataFrame, stats_df: DataFrame) -> DataFrame:
    """Join roster entries to current stats, dropping those without any. Measures for the other role are null."""
    measures_df = stats_df.drop(*RESPONSE_COLUMNS)
    players_df = join_lookup(
        entries,
        measures_df,
        ["player_id", "season"],
        ["team_id", "response_id", "entry_no"],
    )
    is_goalie = F.col("position_type").eqNullSafe("Goalie")
    return players_df.filter("has_figures").select(
        "response_id",
        "entry_no",
        "league_id",
        "fetched_at",
        "player_id",
        "player_name",
        "team_id",
        "position_name",
        "position_type",
        "season",
        "position_code",
        "games",
        *[F.when(~is_goalie, F.col(name)).alias(name) for name in SKATER_MEASURES],
        *[F.when(is_goalie, F.col(name)).alias(name) for name in GOALIE_MEASURES],
    )


def judge_responses(responses: DataFrame) -> DataFrame:
    """Validate responses, adding a reject ``reason`` that is null if valid. Only rejected rows keep their payload."""
    payload = F.col("payload")
    team_document = F.get(parse_object(payload, PAYLOAD_SCHEMAS["team_stats"]), 0)
    reject_reason = (
        F.when(payload.isNull() | payload.rlike(r"\A[ \t\r\n]*+\z"), "empty")
        .when(
            ~is_json_object(payload),
            F.when(is_json(payload), "not_object").otherwise("malformed"),
        )
        .when(
            F.col("endpoint") == "team_stats",
            F.when(_get_first_played_split(team_document).isNull(), "no_stats"),
        )
    )
    return responses.withColumn("reason", reject_reason).withColumn(
        "payload", F.when(F.col("reason").isNotNull(), payload)
    )


def rejects(validated_df: DataFrame) -> DataFrame:
    """Return the rejected responses. ``needs_refetch`` is false if the same request also has a valid response."""
    requests_df = validated_df.withColumn("request", F.struct(*REQUEST_COLUMNS))
    successful_df = (
        requests_df.filter(F.col("reason").isNull())
        .select("request", F.lit(True).alias("answered"))
        .distinct()
    )
    rejected_df = join_lookup(
        requests_df.filter(F.col("reason").isNotNull()),
        successful_df,
        ["request"],
        ["response_id"],
    )
    return rejected_df.select(
        *validated_df.columns, F.col("answered").isNull().alias("needs_refetch")
    )
