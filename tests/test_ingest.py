import json
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from matchframe.operators.versions import signed_difference
from matchframe.plans import collect, lineage
from matchframe.session import run_concurrently
from matchframe.sources import payloads
from matchframe.sources.workspace import Workspace
from tests.builders import (
    SEASON,
    make_boxscore_response,
    make_df,
    game,
    timestamp_at_hour,
    make_schedule_entry,
    get_physical_plan,
    make_response,
    make_schedule_response,
)
from tests.compare import assert_rows_equal
from tests.work import measured_work


def test_schedule_parses_ids_strictly_and_scores_leniently(spark):
    rows = [
        make_schedule_response(
            1,
            make_schedule_entry(7, "4.9"),
            make_schedule_entry("8", "n/a"),
            {},
            season=None,
        ),
        make_schedule_response(2, make_schedule_entry(9), on="TBD"),
    ]
    responses = make_df(spark, "api_responses", rows)
    columns = ["game_no", "game_id", "home_score", "status", "venue", "season"]
    assert_rows_equal(
        payloads.flatten_schedule(
            responses, start=date(2025, 3, 2), end=date(2025, 3, 2)
        ).select(columns),
        [
            (1, 7, 4, "Final", "", "unknown"),
            (2, None, 0, "Final", "", "unknown"),
            (3, None, 0, None, "", "unknown"),
        ],
    )
    assert_rows_equal(
        payloads.flatten_schedule(responses).filter("game_id = 9").select("game_date"),
        [(None,)],
    )


def test_malformed_array_element_does_not_affect_other_entries(spark):
    # These payloads are intentionally malformed.
    splits = ["n/a", {"season": SEASON, "stat": {"gamesPlayed": 3, "games": 2}}]
    rows = [
        make_schedule_response(
            1,
            make_schedule_entry(7),
            7,
            make_schedule_entry("8", "4"),
            make_schedule_entry(9.0),
        ),
        make_response(
            2,
            "teams",
            {"teams": [{"id": 1}, "x", {"id": 2, "name": 5, "firstYearOfPlay": 1990}]},
        ),
        make_response(
            3, "team_stats", {"teams": [{"teamStats": [{"splits": splits}]}]}, team_id=1
        ),
        make_response(4, "roster", {"roster": [{"person": {"id": 5}}, 0]}, team_id=1),
        make_response(
            5, "player_stats", {"stats": [{"splits": splits}, []]}, player_id=5
        ),
    ]
    responses = make_df(spark, "api_responses", rows)
    games = payloads.flatten_schedule(responses).select(
        "game_no", "game_id", "home_score"
    )
    assert_rows_equal(games, [(1, 7, 3), (2, None, 0), (3, None, 4), (4, None, 3)])
    teams = payloads.flatten_teams(responses).select(
        "entry_no", "team_id", "team_name", "first_year"
    )
    assert_rows_equal(
        teams, [(1, 1, None, None), (2, None, None, None), (3, 2, "5", 1990)]
    )
    assert_rows_equal(
        payloads.flatten_team_stats(responses).select("games_played"), [(3,)]
    )
    assert_rows_equal(
        payloads.flatten_player_stats(responses).select("player_id", "games"), [(5, 2)]
    )
    assert payloads.judge_responses(responses).dropna(subset="reason").isEmpty()


@pytest.mark.parametrize(
    "extra",
    ['"x": 1, "x": 2', '"frame_seal": "a"', '"frame_seal": 1, "body": [], "flaw": "x"'],
)
def test_unknown_keys_do_not_drop_rows(spark, extra):
    # These payloads are intentionally malformed.
    def add_extra_keys(row: dict) -> dict:
        return {**row, "payload": f" \n{{{extra}, {row['payload'][1:]}"}

    splits = [
        "n/a",
        7,
        {"stat": 0},
        {"season": SEASON, "stat": {"gamesPlayed": 3, "games": "2", "goals": 1e1}},
    ]
    rows = [
        make_response(
            1,
            "schedule",
            {
                "dates": [
                    [],
                    {
                        "date": "2025-03-02",
                        "games": [
                            make_schedule_entry(7),
                            7,
                            make_schedule_entry(8, "4"),
                        ],
                    },
                ]
            },
        ),
        make_response(
            2,
            "teams",
            {
                "teams": [
                    {"id": 1},
                    True,
                    {"id": 2, "name": 'a "b" \\ 7: é', "division": 5},
                ]
            },
        ),
        make_response(
            3,
            "team_stats",
            {"teams": [{"teamStats": [{"splits": splits}, 1]}, 1]},
            team_id=1,
        ),
        make_response(
            4,
            "roster",
            {"roster": [0, {"person": {"id": 5, "fullName": ""}, "position": []}]},
            team_id=1,
        ),
        make_response(
            5, "player_stats", {"stats": [{"splits": splits}, None, 1]}, player_id=5
        ),
        make_boxscore_response(6, 7, {"shots": 30, "hits": "4.5", "pim": {"minor": 2}}),
    ]
    responses = make_df(spark, "api_responses", [add_extra_keys(row) for row in rows])
    games = payloads.flatten_schedule(responses).select(
        "date_no", "game_no", "game_id", "home_team_id", "home_score"
    )
    assert_rows_equal(games, [(2, 1, 7, 1, 3), (2, 2, None, None, 0), (2, 3, 8, 1, 4)])
    teams = payloads.flatten_teams(responses).select(
        "entry_no", "team_id", "team_name", "division"
    )
    assert_rows_equal(
        teams,
        [(1, 1, None, None), (2, None, None, None), (3, 2, 'a "b" \\ 7: é', None)],
    )
    assert_rows_equal(
        payloads.flatten_team_stats(responses).select("games_played"), [(3,)]
    )
    players = payloads.flatten_player_stats(responses).select(
        "entry_no", "player_id", "games", "goals"
    )
    assert_rows_equal(players, [(2, 5, 2, 10)])
    assert_rows_equal(
        payloads.flatten_boxscores(responses).select(
            "home_shots", "home_hits", "home_pim"
        ),
        [(30, 4, 0)],
    )
    assert payloads.judge_responses(responses).dropna(subset="reason").isEmpty()


def test_per_entry_parsing_preserves_types_and_precision(spark):
    # These entries are intentionally malformed.
    entries = [
        json.dumps(json.dumps(make_schedule_entry(1))),
        '{"gamePk": 1, "gamePk": 2, "venue": {"name": {"en": "a:", "seats": [1, true]}}}',
        '{"gamePk": "3", "teams": {"home": {"score": {"a": {"b": 1, "b": 2}}}, "away": {"score": 5}}}',
        '{"gamePk": 9223372036854775807, "teams": {"home": {"score": 9007199254740993.5}, "away": [{"score": 5}]}}',
        '{"gamePk": 5.0, "teams": {"home": {"score": 1e400}}, "venue": {"name": "\\u007b\\n"}, "x": "\\ud800"}',
    ]
    payload = f'{{"dates": [{{"games": [{", ".join(entries)}]}}, {{"games": {json.dumps(json.dumps([make_schedule_entry(6)]))}}}]}}'
    games = payloads.flatten_schedule(
        make_df(spark, "api_responses", [make_response(1, "schedule", payload)])
    )
    assert_rows_equal(
        games.select("game_no", "game_id", "home_score", "away_score", "venue"),
        [
            (1, None, 0, 0, ""),
            (2, 2, 0, 0, '{"en":"a:","seats":[1,true]}'),
            (3, None, 0, 5, ""),
            (4, 2**63 - 1, 2**53 + 1, 0, ""),
            (5, None, 0, 0, "{\n"),
        ],
    )


@pytest.mark.parametrize(
    "name", ["teams", "schedule", "boxscores", "team_stats", "player_stats"]
)
def test_per_entry_parsing_matches_whole_payload_parsing(spark, tiny_dir, name):
    responses = spark.read.parquet(f"{tiny_dir}/api_responses.parquet")
    flatten = getattr(payloads, f"flatten_{name}")
    # A value that doesn't match the wrapper schema forces the slower per-entry parsing path.
    mismatched_payload = F.regexp_replace(
        "payload", r'\A\s*\{\s*"', '{"frame_seal": [], "'
    )
    assert flatten(responses).count() > 0
    assert_rows_equal(
        flatten(responses.withColumn("payload", mismatched_payload)), flatten(responses)
    )


def test_magnitude_limit_applies_only_to_quoted_numbers(spark):
    scores = {
        2 * 10**9: 2 * 10**9,
        "2000000000": 0,
        -3e9 - 0.9: -3 * 10**9,
        2**63 - 1: 2**63 - 1,
        2**63: 0,
        1e30: 0,
    }
    rows = [
        make_schedule_response(
            1,
            *[
                make_schedule_entry(game_id, score)
                for game_id, score in enumerate(scores)
            ],
        ),
        make_boxscore_response(
            2,
            1,
            {"shots": 10**9, "faceOffWinPercentage": 1e30, "hits": True, "pim": [1]},
        ),
    ]
    responses = make_df(spark, "api_responses", rows)
    assert_rows_equal(
        payloads.flatten_schedule(responses).select("game_id", "home_score"),
        list(enumerate(scores.values())),
    )
    boxscores = payloads.flatten_boxscores(responses).select(
        "home_shots", "home_faceoff_win_pct", "home_hits", "home_pim"
    )
    assert_rows_equal(boxscores, [(10**9, 1e30, 0, 0)])


def test_player_stats_use_latest_valid_response_for_season(spark):
    def make_stats_response(response_id: int, games: int) -> dict:
        splits = [
            {"season": "19992000", "stat": {"games": 99}},
            {"season": SEASON, "stat": {"games": games, "wins": "2"}},
        ]
        return make_response(
            response_id, "player_stats", {"stats": [{"splits": splits}]}, player_id=5
        )

    roster = [
        {"person": {"id": 5}, "position": {"type": "Goalie"}},
        {"person": {"id": 5}},
        {"person": {"id": 6}},
    ]
    rows = [
        make_response(1, "roster", {"roster": roster}, team_id=1),
        make_stats_response(2, games=3),
        make_stats_response(3, games=4),
        # Intentionally truncated.
        make_response(4, "player_stats", '{"stats": [', player_id=5),
    ]
    players = payloads.flatten_player_stats(make_df(spark, "api_responses", rows))
    assert_rows_equal(
        players.select("entry_no", "games", "goals", "wins"),
        [(1, 4, None, 2), (2, 4, 0, None)],
    )


def test_quarantine_keeps_payloads_and_tracks_refetch_status(spark, workspace):
    # The invalid payloads are synthetic.
    rows = [
        make_response(1, "boxscore", " \n", game_id=1),
        make_response(2, "boxscore", {}, game_id=1),
        make_response(3, "boxscore", "<html>", game_id=2),
        make_response(4, "teams", "[]"),
        make_response(5, "team_stats", {"teams": []}, team_id=1),
    ]
    collect.quarantine_responses(workspace, make_df(spark, "api_responses", rows))
    assert_rows_equal(
        spark.read.parquet(workspace.path("quarantine/responses")).select(
            "payload", "reason", "needs_refetch"
        ),
        [
            (" \n", "empty", False),
            ("<html>", "malformed", True),
            ("[]", "not_object", True),
            ('{"teams": []}', "no_stats", True),
        ],
    )


def test_lineage_reports_outcome_for_every_entry(spark, workspace):
    stats_payload = {"stats": [{"splits": [{"season": SEASON, "stat": {"games": 1}}]}]}
    rows = [
        make_schedule_response(
            1, make_schedule_entry(7), make_schedule_entry(8), make_schedule_entry("9")
        ),
        make_schedule_response(
            2, make_schedule_entry(8), make_schedule_entry(8, status="Postponed")
        ),
        *[
            make_boxscore_response(response_id, game_id, {})
            for response_id, game_id in [(3, 7), (4, 8), (5, None)]
        ],
        make_response(
            6,
            "roster",
            {"roster": [{"person": {"id": player_id}} for player_id in (7, 6, 0)]},
            team_id=1,
        ),
        make_response(7, "player_stats", stats_payload, player_id=7),
        make_response(8, "teams", {"teams": [{"id": 7}]}),
        make_response(
            9, "teams", {"teams": [{"id": 7}]}, fetched_at=timestamp_at_hour(0)
        ),
        # Intentionally truncated.
        make_response(10, "teams", '{"teams": [{"id": 7}'),
    ]
    assert_rows_equal(
        lineage.trace_entries(workspace, make_df(spark, "api_responses", rows)).drop(
            "league_id"
        ),
        [
            ("game_schedule", 1, "1/1", "7", "kept", 1),
            ("game_schedule", 1, "1/2", "8", "superseded", 2),
            ("game_schedule", 1, "1/3", None, "no_key", None),
            ("game_schedule", 2, "1/1", "8", "superseded", 2),
            ("game_schedule", 2, "1/2", "8", "kept", 2),
            ("game_stats", 3, "", "7", "kept", 3),
            ("game_stats", 4, "", "8", "waiting", 4),
            ("game_stats", 5, "", None, "no_key", None),
            ("roster_entries", 6, "1", f"7/1/{SEASON}", "kept", 6),
            ("roster_entries", 6, "2", f"6/1/{SEASON}", "waiting", 6),
            ("roster_entries", 6, "3", None, "no_key", None),
            ("player_figures", 7, "", f"7/{SEASON}", "kept", 7),
            ("teams", 8, "1", "7", "kept", 8),
            ("teams", 9, "1", "7", "superseded", 8),
        ],
    )


def test_request_is_pending_until_any_league_has_valid_response(spark, workspace):
    # The invalid payloads are synthetic.
    rows = [
        make_response(1, "teams", {"teams": [{"id": 1}]}, season=None),
        make_schedule_response(
            2,
            make_schedule_entry(7),
            make_schedule_entry(8),
            make_schedule_entry(9, status="Live"),
        ),
        make_response(3, "schedule", "<html>", season="20232024"),
        make_boxscore_response(4, 7, {}, league_id=2, season=None),
        *[
            make_response(response_id, "boxscore", "", game_id=8)
            for response_id in (5, 6)
        ],
        make_response(
            7,
            "roster",
            {
                "roster": [
                    {"person": {"id": player_id}} for player_id in (5, 5, 6, 0, "4")
                ]
            },
            team_id=1,
        ),
        make_response(8, "player_stats", {}, player_id=6),
        make_response(9, "player_stats", {}, player_id=5, season="20232024"),
        make_response(10, "team_stats", {"teams": []}, team_id=1),
    ]
    pending = collect.pending_requests(workspace, make_df(spark, "api_responses", rows))
    assert_rows_equal(
        pending.withColumn("last_attempt_at", F.hour("last_attempt_at")),
        [
            ("boxscore", 1, SEASON, 8, 2, 6),
            ("team_stats", 1, SEASON, 1, 1, 10),
            ("team_stats", 1, "20232024", 1, 0, None),
            ("roster", 1, "20232024", 1, 0, None),
            ("player_stats", 1, SEASON, 5, 0, None),
        ],
    )


def test_collecting_selected_seasons_is_idempotent(spark, workspace):
    rows = [
        make_schedule_response(
            1, make_schedule_entry(1), make_schedule_entry(2, status="Live")
        ),
        make_schedule_response(2, make_schedule_entry(3), season="20202021"),
        make_boxscore_response(3, 1, {}),
        make_boxscore_response(4, 2, {}),
        make_response(5, "teams", {"teams": [{"id": 1}, {"id": 1}, {}]}, season=None),
    ]
    for _ in range(2):
        counts = collect.collect(
            workspace, make_df(spark, "api_responses", rows), seasons=[SEASON]
        )
        assert_rows_equal(
            counts, [("game_schedule", 1, 2), ("game_stats", 1, 1), ("teams", 1, 1)]
        )


def test_collecting_one_season_preserves_others_and_uses_latest_listing(
    spark, workspace
):
    first_batch = [
        make_schedule_response(1, make_schedule_entry(1), season="20202021"),
        make_boxscore_response(2, 1, {"shots": 9}),
    ]
    collect.collect(workspace, make_df(spark, "api_responses", first_batch))
    second_batch = [
        make_schedule_response(3, make_schedule_entry(2), make_schedule_entry(3)),
        make_schedule_response(
            4, make_schedule_entry(1, 7), make_schedule_entry(3), season="20202021"
        ),
        make_boxscore_response(5, 1, {"shots": 1}),
    ]
    collect.collect(
        workspace, make_df(spark, "api_responses", second_batch), seasons=[SEASON]
    )
    tables = collect.load_collected_tables(workspace)
    assert_rows_equal(
        tables["game_schedule"].select("game_id", "home_score"), [(1, 3), (2, 3)]
    )
    assert_rows_equal(tables["game_stats"].select("game_id", "home_shots"), [(1, 9)])


def test_season_reassignment_is_independent_of_batch_order(spark, tmp_path):
    old_batch = [
        make_schedule_response(1, make_schedule_entry(1), make_schedule_entry(3)),
        make_schedule_response(2, make_schedule_entry(2), season="20232024"),
        *[make_boxscore_response(2 + game_id, game_id, {}) for game_id in (1, 2, 3)],
    ]
    new_batch = [
        make_schedule_response(6, make_schedule_entry(1, 7), season="20232024"),
        make_schedule_response(7, make_schedule_entry(2, 8)),
    ]

    def check_batch_order(name: str) -> None:
        workspace = Workspace(spark, str(tmp_path / name))
        for batch in batch_orders[name]:
            collect.update(workspace, make_df(spark, "api_responses", batch), [SEASON])
        tables = collect.load_collected_tables(workspace)
        assert_rows_equal(
            tables["game_schedule"].select("game_id", "home_score", "season"),
            [(2, 8, SEASON), (3, 3, SEASON)],
        )
        assert_rows_equal(tables["game_stats"].select("game_id"), [(2,), (3,)])

    batch_orders = {
        "at_once": [old_batch + new_batch],
        "forward": [old_batch, new_batch],
        "backward": [new_batch, old_batch],
    }
    run_concurrently(spark, check_batch_order, batch_orders)


def test_small_batch_does_not_read_or_shuffle_earlier_seasons(spark, workspace):
    history = spark.range(100_000).select(
        F.col("id").alias("game_id"),
        F.lit("Final").alias("status"),
        F.lit("20102011").alias("season"),
        F.lit(timestamp_at_hour(-24 * 400)).alias("fetched_at"),
    )
    collect.upsert_stored_rows(
        workspace,
        {"game_schedule": history, "game_stats": history.drop("status", "season")},
    )
    batch = [
        make_schedule_response(1, make_schedule_entry(200_000)),
        make_boxscore_response(2, 200_000, {"shots": 9}),
    ]
    with measured_work(spark) as metrics:
        collect.update(workspace, make_df(spark, "api_responses", batch))
    assert 0 < metrics.rows_shuffled < 100 and 0 < metrics.rows_read < 1000
    assert workspace.table("raw/game_stats").read().count() == 100_001


def test_rerunning_interrupted_batch_completes_update(spark, workspace, monkeypatch):
    def make_stats_response(response_id: int, player_id: int, stat: dict) -> dict:
        payload = {"stats": [{"splits": [{"season": SEASON, "stat": stat}]}]}
        return make_response(response_id, "player_stats", payload, player_id=player_id)

    first_batch = [
        make_response(
            1,
            "roster",
            {"roster": [{"person": {"id": 5}}, {"person": {"id": 6}}]},
            team_id=1,
        ),
        make_stats_response(2, 6, {"games": 1}),
        *[
            make_response(3, "boxscore", "", game_id=1),
            make_response(4, "boxscore", "", game_id=9),
        ],
        *[
            make_boxscore_response(5, 2, {}),
            make_schedule_response(6, make_schedule_entry(1), make_schedule_entry(2)),
        ],
    ]
    second_batch = [
        make_stats_response(7, 5, {"games": 4}),
        make_stats_response(8, 6, {}),
        make_boxscore_response(9, 1, {}),
    ]
    second_batch = make_df(
        spark,
        "api_responses",
        [
            *second_batch,
            make_schedule_response(10, make_schedule_entry(2, status="Postponed")),
        ],
    )
    collect.update(workspace, make_df(spark, "api_responses", first_batch))
    with monkeypatch.context() as patch:
        patch.setattr(collect, "_derive", lambda *_: None)
        collect.update(workspace, second_batch)
    collect.update(workspace, second_batch)
    tables = collect.load_collected_tables(workspace)
    assert_rows_equal(tables["player_stats"].select("player_id", "games"), [(5, 4)])
    assert_rows_equal(tables["game_stats"].select("game_id"), [(1,)])
    assert_rows_equal(
        tables["rejects"].select("response_id", "needs_refetch"),
        [(3, False), (4, True)],
    )


def test_new_boxscores_do_not_rewrite_unaffected_month_partitions(spark, workspace):
    def list_january_files() -> set[Path]:
        return set(Path(workspace.root).glob("*/*/fetched_month=2025-01-01/*.parquet"))

    february = timestamp_at_hour(24 * 40)
    march = timestamp_at_hour(24 * 70)
    initial_batch = [
        make_schedule_response(1, make_schedule_entry(1), make_schedule_entry(2)),
        make_boxscore_response(2, 1, {"shots": 1}),
        make_boxscore_response(3, 2, {"shots": 2}, fetched_at=february),
    ]
    collect.collect(workspace, make_df(spark, "api_responses", initial_batch))
    files_before = list_january_files()
    collect.update(
        workspace,
        make_df(
            spark,
            "api_responses",
            [make_boxscore_response(4, 2, {"shots": 3}, fetched_at=march)],
        ),
    )
    assert list_january_files() == files_before and {"game_stats", "boxscores"} <= {
        path.parts[-3] for path in files_before
    }
    stored = (
        workspace.table("raw/game_stats")
        .read()
        .select("game_id", "home_shots", "fetched_month")
    )
    assert_rows_equal(stored, [(1, 1, "2025-01-01"), (2, 3, "2025-03-01")])


def get_modified_dirs(workspace: Workspace, batch: list[dict]) -> set[str]:
    """Merge a batch and return the table and partition directories whose files changed."""

    def list_files() -> set[Path]:
        return {
            path.relative_to(workspace.root)
            for path in Path(workspace.root).rglob("*.parquet")
        }

    files_before = list_files()
    collect.update(workspace, make_df(workspace.spark, "api_responses", batch))
    return {
        str(path.parent)
        for path in files_before ^ list_files()
        if path.parent.suffix != ".staged"
    }


def test_batch_rewrites_only_changed_partitions(spark, workspace):
    february = timestamp_at_hour(24 * 40)
    march = timestamp_at_hour(24 * 70)
    stats_payload = {"stats": [{"splits": [{"season": SEASON, "stat": {"games": 1}}]}]}
    # The two empty payloads are synthetic.
    initial_batch = [
        make_response(1, "teams", {"teams": [{"id": 1}]}),
        make_schedule_response(2, make_schedule_entry(1)),
        make_boxscore_response(3, 1, {"shots": 1}),
        make_response(4, "roster", {"roster": [{"person": {"id": 5}}]}, team_id=1),
        make_response(5, "player_stats", stats_payload, player_id=5),
        make_response(6, "boxscore", "", game_id=8),
        make_response(7, "boxscore", "", game_id=9, fetched_at=february),
    ]
    collect.collect(workspace, make_df(spark, "api_responses", initial_batch))
    assert get_modified_dirs(workspace, initial_batch) == set()

    poll_and_retry = [
        make_schedule_response(8, make_schedule_entry(1), fetched_at=march),
        make_boxscore_response(9, 9, {}, fetched_at=march),
    ]
    assert get_modified_dirs(workspace, poll_and_retry) == {
        f"raw/game_schedule/season={SEASON}",
        "landed/listings/fetched_month=2025-01-01",
        "landed/listings/fetched_month=2025-03-01",
        "landed/boxscores/fetched_month=2025-03-01",
        "landed/verdicts/fetched_month=2025-03-01",
        "quarantine/responses/fetched_month=2025-02-01",
    }
    tables = collect.load_collected_tables(workspace)
    assert_rows_equal(
        tables["rejects"].select("response_id", "needs_refetch"),
        [(6, True), (7, False)],
    )
    assert_rows_equal(tables["game_stats"].select("game_id", "home_shots"), [(1, 1)])


def test_signed_difference_counts_duplicates_and_is_null_and_nan_safe(spark):
    common_rows = [(1, None), (2, float("nan")), (None, 0.5)]
    before = make_df(
        spark, "id int, value double", [*common_rows, (3, 1.0), (4, 1.0), (4, 1.0)]
    )
    after = make_df(spark, "id int, value double", [*common_rows, (3, 2.0), (1, None)])
    assert_rows_equal(
        signed_difference(before, after.selectExpr("value", "id", "0 AS extra")),
        [(1, None, 1), (3, 1.0, -1), (3, 2.0, 1), (4, 1.0, -2)],
    )


def test_upserts_are_independent_of_batch_order(spark, tmp_path):
    existing_games = make_df(
        spark,
        "game_schedule",
        [
            game(1, 1, 2, 0, season="unknown", fetched_at=timestamp_at_hour(5)),
            game(2, 1, 2, 9, fetched_at=timestamp_at_hour(6)),
        ],
    )
    first_batch = [
        make_schedule_response(
            1,
            make_schedule_entry(1, 1),
            make_schedule_entry(2, 1),
            fetched_at=timestamp_at_hour(5),
        )
    ]
    second_batch = [
        make_schedule_response(
            2,
            make_schedule_entry(1, 2),
            make_schedule_entry(3, 2),
            make_schedule_entry(3, 4),
            fetched_at=timestamp_at_hour(5),
        )
    ]
    for name, batches in {
        "forward": [first_batch, second_batch],
        "backward": [second_batch, first_batch, second_batch],
    }.items():
        workspace = Workspace(spark, str(tmp_path / name))
        collect.bootstrap_raw_table(workspace, "game_schedule", existing_games)
        for batch in batches:
            collect.upsert_responses(
                workspace, "game_schedule", make_df(spark, "api_responses", batch)
            )
        games = (
            workspace.table("raw/game_schedule")
            .read()
            .select("game_id", "home_score", "season")
        )
        assert_rows_equal(games, [(1, 2, SEASON), (2, 9, SEASON), (3, 4, SEASON)])


def test_endpoint_filter_is_pushed_down_to_scan(spark, tiny_dir):
    responses = spark.read.parquet(f"{tiny_dir}/api_responses.parquet")
    assert "EqualTo(endpoint,teams)" in get_physical_plan(
        payloads.flatten_teams(responses)
    )
