"""Minimum-cost repair of a conversation's roles using weighted CYK parsing.

A conversation is valid if its role initials match ``(s?(ua)+)?``. The grammar is in Chomsky normal form. A
nonterminal represents spans that are repaired into a valid sequence of turns, and is named by that sequence's first
and last role; :data:`NOTHING` represents spans that are deleted entirely. A binary rule concatenates two sequences
with a valid role transition, and terminal rules keep, relabel or delete one row. An insertion derives the empty span.
Each single-row cell is closed under insertions on both sides, as is every cell built from them.

A cell holds the minimum ``(cost, audit)`` for each nonterminal, where the audit is the edit script. Equal-cost scripts
for a span are never prefixes of each other, so a span's minimum script is the concatenation of those of its parts.

Rows are encoded as a *shape* string, one character per row: ``s``, ``u``, ``a`` or :data:`OTHER` for the role, in
upper case if the text is truncated, or :data:`UNUSABLE` for a row that must be deleted.
"""

from collections.abc import Iterable, Sequence
from dataclasses import astuple, dataclass

Cell = dict[str, tuple[int, str]]

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
OTHER, UNUSABLE = "x", "-"
LEGAL_PAIRS = ("su", "ua", "au")
NOTHING = ""
NONTERMINALS = (NOTHING, "ss", "su", "sa", "uu", "ua", "au", "aa")
WHOLE_CONVERSATIONS = (NOTHING, "sa", "ua")
# (parent, left, right)
BINARY_RULES = [
    ((left + right)[:1] + (left + right)[-1:], left, right)
    for left in NONTERMINALS
    for right in NONTERMINALS
    if NOTHING in (left, right) or left[1] + right[0] in LEGAL_PAIRS
]
CHART_ROWS = 8
_CELL_CACHE_SIZE = 50_000


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit. Keeping a row is free; a ``truncated`` row adds a penalty unless it is deleted."""

    rerole: int = 2
    delete: int = 3
    insert: int = 2
    truncated: int = 1

    def __post_init__(self) -> None:
        if min(astuple(self)) < 0 or self.insert < 1:
            raise ValueError(
                "no cost may be negative, and an insertion must cost something"
            )


class RepairParser:
    """CYK parser for shape strings. A cell depends only on its span's shape, so it is cached across conversations."""

    def __init__(self, costs: EditCosts = EditCosts(), chart_rows: int = CHART_ROWS):
        self._chart_rows = chart_rows
        insertions = _insertion_closure(costs)
        self._single_rows = {
            symbol: _apply_binary_rules(
                [
                    (
                        _apply_binary_rules(
                            [(insertions, _apply_terminal_rules(symbol, costs))]
                        ),
                        insertions,
                    )
                ]
            )
            for symbol in f"sua{OTHER}SUA{OTHER.upper()}{UNUSABLE}"
        }
        self._cells = dict(self._single_rows)

    def parse(self, shape: str) -> Cell:
        """Return the root cell, building a full chart per ``chart_rows`` rows and merging with :func:`join_spans`."""
        starts = range(0, len(shape), self._chart_rows)
        return join_spans(
            [self._chart(shape[start : start + self._chart_rows]) for start in starts]
        )

    def _chart(self, shape: str) -> Cell:
        if shape in self._cells:
            return self._cells[shape]
        if len(self._cells) > _CELL_CACHE_SIZE:
            self._cells = dict(self._single_rows)
        cells = self._cells
        for length in range(2, len(shape) + 1):
            for start in range(len(shape) - length + 1):
                span = shape[start : start + length]
                if span not in cells:
                    cells[span] = _apply_binary_rules(
                        (cells[span[:split]], cells[span[split:]])
                        for split in range(1, length)
                    )
        return cells[shape]


def join_spans(cells: Sequence[Cell]) -> Cell:
    """Merge the cells of adjacent spans pairwise, bottom-up, into a single cell.

    A valid turn sequence can be split anywhere into two valid sequences, so any single split point yields a span's
    optimal derivations. Long conversations therefore take linear rather than cubic work.
    """
    while len(cells) > 1:
        pairs = [cells[i : i + 2] for i in range(0, len(cells), 2)]
        cells = [
            _apply_binary_rules([pair]) if len(pair) == 2 else pair[0] for pair in pairs
        ]
    return cells[0] if cells else {NOTHING: (0, "")}


def min_cost_repair(cell: Cell) -> tuple[int, str]:
    """Return the minimum cost and its edit script from a conversation's root cell, breaking ties by ASCII order."""
    return min(
        cell[nonterminal] for nonterminal in WHOLE_CONVERSATIONS if nonterminal in cell
    )


def _apply_binary_rules(splits: Iterable[Sequence[Cell]]) -> Cell:
    """Return the minimum derivation of each nonterminal over all binary rules and the given splits of a span."""
    cell: Cell = {}
    for left_cell, right_cell in splits:
        for parent, left, right in BINARY_RULES:
            if left in left_cell and right in right_cell:
                candidate = (
                    left_cell[left][0] + right_cell[right][0],
                    left_cell[left][1] + right_cell[right][1],
                )
                if parent not in cell or candidate < cell[parent]:
                    cell[parent] = candidate
    return cell


def _insertion_closure(costs: EditCosts) -> Cell:
    """Compute the cell for the empty span by combining insertions until a fixed point is reached."""
    cell = {
        NOTHING: (0, ""),
        "uu": (costs.insert, INSERT),
        "aa": (costs.insert, INSERT),
    }
    while (expanded := _apply_binary_rules([(cell, cell)])) != cell:
        cell = expanded
    return cell


def _apply_terminal_rules(symbol: str, costs: EditCosts) -> Cell:
    cell = {NOTHING: (costs.delete, DELETE)}
    if symbol != UNUSABLE:
        penalty = costs.truncated * symbol.isupper()
        role = symbol.lower()
        cell.update(
            uu=(costs.rerole + penalty, REROLE), aa=(costs.rerole + penalty, REROLE)
        )
        if role != OTHER:
            cell[role + role] = (penalty, KEEP)
    return cell
