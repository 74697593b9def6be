"""Tests for conversation repair. All chat turns are synthetic."""

import random
import re
from collections import defaultdict
from itertools import product
from operator import add

import pytest

from matchframe.llm.conversation_repair import repair_conversations
from matchframe.llm.repair_grammar import EditCosts, RepairParser, min_cost_repair
from tests.builders import make_df
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    LONG_TEXT,
    disable_partition_coalescing,
    with_conflicting_columns,
)
from tests.llm.repairs import reference_repair
from tests.work import measured_work

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
TURN_CODES = "suaxSUAX-"


def brute_force_repair(turn_codes: str, costs: EditCosts) -> tuple[int, str]:
    insertions = [
        (costs.insert * len(roles), "I" * len(roles), roles)
        for roles in ("", "u", "a", "ua", "au")
    ]
    choices = [insertions]
    for code in turn_codes:
        penalty, edits = costs.truncated * code.isupper(), [(costs.delete, "D", "")]
        if code != "-":
            edits += [
                (penalty, "K", code.lower()),
                *[(costs.rerole + penalty, "R", role) for role in "ua"],
            ]
        choices += [edits, insertions]
    scripts = [(0, "", "")]
    for options in choices:
        candidates = [
            tuple(map(add, script, option)) for script in scripts for option in options
        ]
        scripts = [
            script for script in candidates if re.fullmatch("s?(ua)*u?", script[2])
        ]
    return min(
        (cost, audit)
        for cost, audit, roles in scripts
        if re.fullmatch("(s?(ua)+)?", roles)
    )


def assert_matches_reference_repair(result, rows: list[tuple]) -> None:
    conversations = defaultdict(list)
    for conv_id, *fields in rows:
        conversations[conv_id].append(fields)
    expected = {
        conv_id: reference_repair(conv_rows)
        for conv_id, conv_rows in conversations.items()
    }
    assert_rows_equal(
        result.report,
        [
            (conv_id, *report, len(turns))
            for conv_id, (report, turns) in expected.items()
        ],
    )
    assert_rows_equal(
        result.turns.select("conv_id", "turn", "role", "text"),
        [
            (conv_id, turn, *row)
            for conv_id, (_, turns) in expected.items()
            for turn, row in enumerate(turns)
        ],
    )


def make_random_turn(rng: random.Random, conv_id: int | None, num_turns: int) -> tuple:
    role = rng.choice(
        ["user", "assistant"] * 4 + ["system", "tool", "User", "agent", "", None]
    )
    text = rng.choice(
        [
            f"Line {rng.randrange(num_turns)}{suffix}"
            for suffix in (".", "!", "? \n", "", ". ")
        ]
        + [" \t", None]
    )
    return conv_id, rng.choice([None, *range(-1, num_turns)]), role, text


@pytest.mark.parametrize(
    "costs", [EditCosts(), EditCosts(rerole=5, delete=1, insert=1, truncated=2)]
)
def test_parser_finds_min_cost_edit_script(costs):
    parser = RepairParser(costs)
    rng = random.Random(1)
    sequences = [
        "".join(codes)
        for length in range(4)
        for codes in product(TURN_CODES, repeat=length)
    ]
    for turn_codes in sequences + [
        "".join(rng.choices(TURN_CODES, k=4)) for _ in range(30)
    ]:
        assert min_cost_repair(parser.parse(turn_codes)) == brute_force_repair(
            turn_codes, costs
        ), turn_codes


def test_merged_spans_match_full_chart_parse():
    rng = random.Random(2)
    for length in (9, 16, 17, 45):
        turn_codes = "".join(rng.choices(TURN_CODES + "uaua", k=length))
        assert RepairParser().parse(turn_codes) == RepairParser(
            chart_rows=length
        ).parse(turn_codes)


def test_repairs_example_conversation(spark):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Hello?"),
        (1, 1, "user", "Hello?"),
        (1, 2, "user", "Hi there"),
        (1, 4, "assistant", " "),
        (1, 6, "user", "Thanks."),
        (1, 7, "assistant", "Welcome."),
        (1, 8, "user", "Bye!"),
    ]
    result = repair_conversations(make_df(spark, SCHEMA, rows))
    assert_rows_equal(result.report, [(1, 2, 1, 1, 1, 2, 11, "KKDRDKKKI", 7)])
    assert_rows_equal(
        result.turns,
        [
            (1, 0, "system", "Be brief.", "K", 0),
            (1, 1, "user", "Hello?", "K", 1),
            (1, 2, "assistant", "Hi there", "R", 2),
            (1, 3, "user", "Thanks.", "K", 6),
            (1, 4, "assistant", "Welcome.", "K", 7),
            (1, 5, "user", "Bye!", "K", 8),
            (1, 6, "assistant", "", "I", None),
        ],
    )


@pytest.mark.parametrize("segment_rows", [3, 1024])
def test_edge_case_conversations_match_reference(spark, segment_rows):
    rng = random.Random(3)
    rows = [
        make_random_turn(rng, rng.choice([None, *range(150)]), 8) for _ in range(1000)
    ]
    rows += [
        *rows[:40],
        (200, None, None, None),
        (201, 0, "user", LONG_TEXT),
        (201, 1, "user", LONG_TEXT),
    ]
    df = with_conflicting_columns(make_df(spark, SCHEMA, rows)).selectExpr(
        "*", "1 AS position", "2 AS segment"
    )
    assert_matches_reference_repair(
        repair_conversations(df.repartition(3), segment_rows=segment_rows), rows
    )


def test_skewed_conversation_is_distributed_across_tasks(spark, as_if_huge):
    rng = random.Random(4)
    rows = [make_random_turn(rng, 7, 500) for _ in range(1500)] + [
        (7, 3, "user", "Again.")
    ] * 7500
    rows += [make_random_turn(rng, conv_id % 30, 8) for conv_id in range(120)]
    with disable_partition_coalescing(spark), measured_work(spark) as metrics:
        assert_matches_reference_repair(
            repair_conversations(make_df(spark, SCHEMA, rows), segment_rows=50), rows
        )
    assert metrics.largest_task < len(rows) / 3


def test_handles_empty_input_extreme_turn_numbers_and_invalid_costs(spark):
    result = repair_conversations(make_df(spark, SCHEMA))
    assert result.report.collect() == result.turns.collect() == []
    extreme_turns_df = make_df(
        spark, SCHEMA, [(1, -(2**63), "user", "A."), (1, 2**63 - 1, "assistant", "B.")]
    )
    assert_rows_equal(
        repair_conversations(extreme_turns_df).report.select("gaps", "audit"),
        [(None, "KK")],
    )
    with pytest.raises(ValueError):
        EditCosts(insert=0)
