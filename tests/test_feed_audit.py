"""Tests for the payload field audit. All payloads are synthetic, and many are intentionally malformed."""

import pytest

from matchframe import cli
from matchframe.plans.feed_audit import audit_feed, count_field_values
from matchframe.sources import payloads
from matchframe.sources.payload_fields import flatten_payload_values
from tests.builders import (
    make_boxscore_response,
    day,
    make_df,
    timestamp_at_hour,
    append_input_file,
    make_schedule_entry,
    make_response,
    make_schedule_response,
)
from tests.compare import assert_rows_equal
from tests.work import measured_work

HOME_STATS_PATH = "boxscore.teams.home.teamStats.teamSkaterStats"


def make_boxscore_responses(
    day_offset: int, count: int, home_stats: dict, first_id: int = 0
) -> list[dict]:
    ids = range(1000 * day_offset + first_id, 1000 * day_offset + first_id + count)
    return [
        make_boxscore_response(
            i, i, home_stats, fetched_at=timestamp_at_hour(24 * day_offset)
        )
        for i in ids
    ]


def test_invalid_value_is_reported_once_at_its_own_path(spark):
    teams_json = '\n {"teams": [7, null, {"id": 1, "id": "1", "name": 5, "conference": "{}", "x": {"y": 1}}]}'
    rows = [
        make_response(1, "teams", teams_json),
        make_response(2, "teams", teams_json[:-1]),
        make_response(3, "other", "{}"),
    ]
    assert_rows_equal(
        flatten_payload_values(make_df(spark, "api_responses", rows))[
            "path", "expected", "outcome"
        ],
        [
            ("teams", "object", "read"),
            ("teams.teams", "list", "read"),
            *[
                ("teams.teams[]", "object", outcome)
                for outcome in ("unreadable", "missing", "read")
            ],
            ("teams.teams[].id", "id", "read"),
            ("teams.teams[].id", "id", "unreadable"),
            ("teams.teams[].name", "text", "coerced"),
            ("teams.teams[].abbreviation", "text", "missing"),
            ("teams.teams[].conference", "object", "unreadable"),
            ("teams.teams[].division", "object", "missing"),
            ("teams.teams[].firstYearOfPlay", "year", "missing"),
            ("teams.teams[].x", None, None),
        ],
    )


def test_missing_and_unreadable_values_match_flattening_fallbacks(spark):
    values = [
        7,
        -7,
        7.0,
        7.5,
        2**40,
        2**70,
        "7",
        " 7 ",
        "7:",
        "1e1",
        "1e9",
        "NaN",
        "x",
        "",
        True,
        None,
        [7],
        {"a": 7},
    ]
    rows = [
        make_schedule_response(response_id, make_schedule_entry(value, value))
        for response_id, value in enumerate(values)
    ]
    responses = make_df(spark, "api_responses", rows)
    invalid_values = (
        flatten_payload_values(responses)
        .filter("outcome IN ('missing', 'unreadable')")
        .collect()
    )
    games = payloads.flatten_schedule(responses).collect()
    for field, column, fallback in [
        ("gamePk", "game_id", None),
        ("home.score", "home_score", 0),
    ]:
        fallback_ids = {row.response_id for row in games if row[column] == fallback}
        assert {
            row.response_id for row in invalid_values if row.path.endswith(field)
        } == fallback_ids
        assert 0 < len(fallback_ids) < len(values)


def test_alerts_on_renamed_or_retyped_fields_but_not_optional_fields(spark, workspace):
    baseline = {"shots": 30, "blocked": 9, "pim": 4, "old": 1}
    drifted = {"shots": "30", "blocks": 9, "pim": "4:00"}
    rows = (
        make_boxscore_responses(0, 40, baseline)
        + make_boxscore_responses(1, 29, {"old": 1})
        + make_boxscore_responses(2, 40, drifted)
    )
    audit = audit_feed(workspace, make_df(spark, "api_responses", rows))
    assert_rows_equal(
        audit.dropna(subset="alert")[
            "path", "fetched_on", "alert", "lost_share_before", "example_response_id"
        ],
        [
            (f"{HOME_STATS_PATH}.blocked", day(2), "degraded", 29 / 69, 2000),
            (f"{HOME_STATS_PATH}.pim", day(2), "degraded", 29 / 69, 2000),
            (f"{HOME_STATS_PATH}.blocks", day(2), "new_field", None, 2000),
        ],
    )


def test_incremental_audit_recomputes_only_from_since_date(
    spark, workspace, tmp_path, capsys
):
    def run_audit() -> None:
        cli.main(
            [
                "audit-feed",
                "--data",
                str(tmp_path),
                "--workspace",
                workspace.root,
                "--since",
                str(day(1)),
            ]
        )

    append_input_file(
        tmp_path,
        "api_responses",
        make_boxscore_responses(0, 40, {"shots": 1})
        + make_boxscore_responses(1, 5, {"shots": 1}),
    )
    run_audit()
    late_responses = make_boxscore_responses(
        0, 1, {"shots": 1}, first_id=500
    ) + make_boxscore_responses(1, 2, {"shots": 1}, first_id=500)
    append_input_file(
        tmp_path, "api_responses", late_responses + make_boxscore_responses(2, 40, {})
    )
    run_audit()
    shots_audit = spark.read.parquet(workspace.path("reports/feed_audit")).filter(
        f"path = '{HOME_STATS_PATH}.shots'"
    )
    assert_rows_equal(
        shots_audit["fetched_on", "n_values", "alert"],
        [(day(0), 40, None), (day(1), 7, None), (day(2), 40, "degraded")],
    )
    assert f"{HOME_STATS_PATH}.shots" in capsys.readouterr().out


def test_field_counts_shuffle_only_partial_aggregates(spark):
    responses = make_df(
        spark, "api_responses", make_boxscore_responses(0, 900, {"shots": 1})
    ).coalesce(2)
    with measured_work(spark) as metrics:
        counts = count_field_values(responses).collect()
    assert {row.n_values for row in counts} == {
        900
    } and 0 < metrics.rows_shuffled <= 2 * len(counts)


def test_audit_rejects_zero_tolerance(spark, workspace):
    with pytest.raises(ValueError, match="tolerance"):
        audit_feed(workspace, make_df(spark, "api_responses"), tolerance=0)
