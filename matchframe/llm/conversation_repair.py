"""Detect defects in conversations and repair their structure with minimum-cost edits.

A full conversation is never collected in one task. Its rows are numbered and split into bounded segments that are
parsed independently. Only the parse cells, a few bytes per row, are combined; the edits are joined back to the segments.
"""

import re
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from matchframe.llm import repair_grammar as grammar
from matchframe.llm.batches import python_values
from matchframe.llm.frames import checkpoint_to_storage
from matchframe.llm.repair_grammar import (
    DELETE,
    INSERT,
    KEEP,
    EditCosts,
    RepairParser,
    min_cost_repair,
    join_spans,
)
from matchframe.operators.history import with_row_number
from matchframe.sources.workspace import create_scratch_workspace, scratch_scope

SEGMENT_ROWS = 1024
DEFECT_TYPES = ["blank", "duplicate", "truncated"]
_WHITESPACE = " \t\n\x0b\x0c\r"
_SENTENCE_ENDS = [".", "!", "?"]
_CELL_TYPE = pa.struct(
    {
        "names": pa.list_(pa.string()),
        "costs": pa.list_(pa.int64()),
        "audits": pa.list_(pa.string()),
    }
)
_PLAN_TYPE = pa.struct(
    {
        "cost": pa.int64(),
        "audits": pa.list_(pa.string()),
        "starts": pa.list_(pa.int64()),
    }
)


@dataclass(frozen=True)
class RepairResult:
    """The output of :func:`repair_conversations`.

    ``report`` has one row per ``conv_id``: the count of missing turn numbers between the minimum and maximum (``gaps``),
    row counts for each of :data:`DEFECT_TYPES`, the count of ``illegal`` role transitions, the repair ``cost``, the edit
    script with one letter per edit (``audit``), and the number of ``repaired_turns``.

    ``turns`` has the repaired conversations: ``conv_id``, a consecutive zero-based ``turn``, ``role``, ``text``, the
    ``edit`` that produced the row, and its ``source_turn``, which is null for inserted rows.
    """

    report: DataFrame
    turns: DataFrame


def repair_conversations(
    df: DataFrame, costs: EditCosts = EditCosts(), segment_rows: int = SEGMENT_ROWS
) -> RepairResult:
    """Repair each conversation so it is either empty or an optional system turn followed by user/assistant pairs.

    Only ``conv_id``, ``turn``, ``role`` and ``text`` are read, so other columns can't conflict. Roles are matched by
    first letter. A row gets the first defect that applies: ``blank`` if it is only ASCII whitespace, ``duplicate`` if
    an earlier row has the same role and text, ``truncated`` if it doesn't end in ``.``, ``!`` or ``?``. Each row is
    kept, relabelled as user or assistant, or deleted. Blanks and duplicates are always deleted, and empty turns may be
    inserted anywhere.

    Rows are ordered by turn (nulls first), role and text, so a repeated row counts as a duplicate. A null role or text
    is treated as empty, texts are read in full, and rows with a null id form one conversation. ``gaps`` is 0 if there
    are no turn numbers, and null on bigint overflow. Cost ties are broken by the first edit script in ASCII order.
    Empty input returns empty results. ``segment_rows`` does not affect the results.
    """
    if segment_rows < 1:
        raise ValueError("a segment must hold at least one row")
    segments_workspace = create_scratch_workspace(df.sparkSession)
    with scratch_scope():
        segments_df = checkpoint_to_storage(
            _build_segments(df, segment_rows).withColumn(
                "cell", _parse_shape(F.col("shape"), costs)
            ),
            segments_workspace,
        )
    plans_df = checkpoint_to_storage(_plan_repairs(segments_df, segment_rows))
    report_df = plans_df.select(
        "conv_id",
        "gaps",
        *DEFECT_TYPES,
        "illegal",
        "cost",
        F.array_join("audits", "").alias("audit"),
        "repaired_turns",
    )
    return RepairResult(report_df, _apply_edits(segments_df, plans_df))


def _build_segments(df: DataFrame, segment_rows: int) -> DataFrame:
    """Group turns by ``conv_id`` and ``segment`` into sorted ``rows``, ``initials``, ``shape`` and summary counts."""
    string_cols = [
        F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
        for name in ("role", "text")
    ]
    # A unique tiebreaker lets even identical rows be spread across tasks. Their relative order can't affect the result.
    tiebreaker = F.monotonically_increasing_id().alias("copy")
    df = df.select(
        "conv_id", F.col("turn").cast("bigint").alias("turn"), *string_cols, tiebreaker
    )
    numbered_df = with_row_number(
        df, ["conv_id"], ["turn", "role", "text", "copy"], "position"
    )
    numbered_df = numbered_df.withColumn(
        "segment", F.expr(f"(position - 1) div {segment_rows}")
    )

    def is_duplicate_within(partition_col: Column) -> Column:
        return (
            F.row_number().over(
                Window.partitionBy("conv_id", partition_col, "role", "text").orderBy(
                    "position"
                )
            )
            > 1
        )

    # Flag duplicates within each segment first, so only first occurrences are compared across segments.
    flagged_df = numbered_df.withColumn(
        "repeated_in", F.when(is_duplicate_within(F.col("segment")), F.col("segment"))
    )
    is_duplicate = F.isnotnull("repeated_in") | is_duplicate_within(
        F.col("repeated_in")
    )
    last_char = F.right(F.rtrim("text", F.lit(_WHITESPACE)), F.lit(1))
    flagged_df = flagged_df.withColumns(
        {"is_repeat": is_duplicate, "ending": last_char}
    )
    defect = (
        F.when(F.col("ending") == "", "blank")
        .when(F.col("is_repeat"), "duplicate")
        .when(~F.col("ending").isin(_SENTENCE_ENDS), "truncated")
    )
    first_char = F.left("role", F.lit(1))
    role_code = F.when(first_char.isin("s", "u", "a"), first_char).otherwise(
        grammar.OTHER
    )
    symbol = (
        F.when(defect.isNull(), role_code)
        .when(defect == "truncated", F.upper(role_code))
        .otherwise(grammar.UNUSABLE)
    )
    row = F.struct(
        "position",
        role_code.alias("initial"),
        symbol.alias("mark"),
        "turn",
        "role",
        "text",
    )
    segments_df = flagged_df.groupBy("conv_id", "segment").agg(
        F.sort_array(F.collect_list(row)).alias("rows"),
        F.min("turn").alias("first_turn"),
        F.max("turn").alias("last_turn"),
        *[F.count_if(defect == name).alias(name) for name in DEFECT_TYPES],
    )
    return segments_df.withColumns(
        {
            "initials": F.array_join("rows.initial", ""),
            "shape": F.array_join("rows.mark", ""),
            "distinct_turns": F.size(F.array_distinct(F.array_compact("rows.turn"))),
        }
    )


def _parse_shape(shape: Column, costs: EditCosts) -> Column:
    parser = RepairParser(costs)

    @F.arrow_udf(from_arrow_type(_CELL_TYPE))
    def parse(shapes: pa.Array) -> pa.Array:
        dict_array = shapes.dictionary_encode()
        cells = map(parser.parse, python_values(dict_array.dictionary))
        return pa.array(
            [(list(cell), *zip(*cell.values())) for cell in cells], _CELL_TYPE
        ).take(dict_array.indices)

    return parse(shape)


def _plan_repairs(segments_df: DataFrame, segment_rows: int) -> DataFrame:
    """Return each conversation's counts, ``cost``, and per-segment edit scripts (``audits``) and offsets (``starts``)."""
    segment_edits_pattern = re.compile(
        rf"(?:{INSERT}*[^{INSERT}]){{1,{segment_rows}}}(?:{INSERT}+\Z)?"
    )

    def build_plan(cells: list[grammar.Cell]) -> tuple[int, list[str], list[int]]:
        cost, edit_script = min_cost_repair(join_spans(cells))
        segment_edits = segment_edits_pattern.findall(edit_script)
        return (
            cost,
            segment_edits,
            list(
                accumulate(
                    (len(edits) - edits.count(DELETE) for edits in segment_edits),
                    initial=0,
                )
            ),
        )

    @F.arrow_udf(from_arrow_type(_PLAN_TYPE))
    def build_plans(cell_lists: pa.Array) -> pa.Array:
        fields = zip(*map(python_values, cell_lists.flatten().flatten()))
        cells = (
            dict(zip(names, zip(costs.tolist(), edit_scripts)))
            for names, costs, edit_scripts in fields
        )
        counts = python_values(cell_lists.value_lengths())
        return pa.array(
            [build_plan([next(cells) for _ in range(count)]) for count in counts],
            _PLAN_TYPE,
        )

    summary = F.struct("segment", "first_turn", "last_turn", "initials", "cell")
    conversations_df = segments_df.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(summary)).alias("parts"),
        F.try_subtract(F.max("last_turn"), F.min("first_turn")).alias("turn_span"),
        *[F.sum(name).alias(name) for name in ("distinct_turns", *DEFECT_TYPES)],
    )
    overlapping_segments = F.filter(
        "parts",
        lambda part, i: part["first_turn"] == F.get("parts", i - 1)["last_turn"],
    )
    distinct_turns = F.col("distinct_turns") - F.size(overlapping_segments)
    role_codes = F.array_join("parts.initials", "")
    legal_pair_count = F.regexp_count(
        role_codes, F.lit(f"(?={'|'.join(grammar.LEGAL_PAIRS)}).")
    )
    plans_df = conversations_df.select(
        "conv_id",
        F.when(distinct_turns > 0, F.col("turn_span") - distinct_turns + 1)
        .otherwise(0)
        .alias("gaps"),
        *DEFECT_TYPES,
        (F.length(role_codes) - 1 - legal_pair_count).cast("bigint").alias("illegal"),
        build_plans("parts.cell").alias("plan"),
    )
    return plans_df.select(
        "*", "plan.*", F.element_at("plan.starts", -1).alias("repaired_turns")
    ).drop("plan")


def _apply_edits(segments_df: DataFrame, plans_df: DataFrame) -> DataFrame:
    """Apply each segment's edits to its rows."""
    edits_df = plans_df.select(
        F.col("conv_id").alias("owner"),
        "repaired_turns",
        F.posexplode(
            F.arrays_zip(
                "audits", F.slice("starts", 1, F.size("audits")).alias("starts")
            )
        ),
    )
    joined_df = segments_df.join(
        edits_df,
        F.col("conv_id").eqNullSafe(F.col("owner"))
        & (F.col("segment") == F.col("pos")),
    )

    def expand_step(step: Column, row_index: Column) -> Column:
        edits = F.regexp_extract_all(step, F.lit(f"[^{DELETE}]"), 0)
        return F.transform(
            edits,
            lambda edit: F.struct(
                edit.alias("edit"), F.when(edit != INSERT, row_index).alias("at")
            ),
        )

    def with_source(turn: Column) -> Column:
        return F.struct(
            turn["edit"].alias("edit"), F.get("rows", turn["at"]).alias("source")
        )

    # Each step is one row's edit plus any insertions that precede it.
    steps = F.regexp_extract_all(
        "col.audits", F.lit(f"{INSERT}*[^{INSERT}]|{INSERT}+"), 0
    )
    output_turns = F.transform(F.flatten(F.transform(steps, expand_step)), with_source)
    turns_df = joined_df.select(
        "conv_id",
        "repaired_turns",
        "col.starts",
        F.posexplode(output_turns).alias("number", "made"),
    )
    turn = F.col("starts") + F.col("number")
    expected_role = F.when((F.col("repaired_turns") - turn) % 2 == 0, "user").otherwise(
        "assistant"
    )
    return turns_df.select(
        "conv_id",
        turn.alias("turn"),
        F.when(F.col("made.edit") == KEEP, F.col("made.source.role"))
        .otherwise(expected_role)
        .alias("role"),
        F.coalesce("made.source.text", F.lit("")).alias("text"),
        "made.edit",
        F.col("made.source.turn").alias("source_turn"),
    )
