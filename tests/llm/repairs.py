"""Pure-Python reference implementation that repairs a single conversation without a grammar."""

import re
from itertools import pairwise

_ROLE_TRANSITIONS = {"": "su", "s": "u", "u": "a", "a": "u"}
_ROLES = {"u": "user", "a": "assistant"}


def reference_repair(rows: list[tuple]) -> tuple[tuple, list[tuple[str, str]]]:
    """Repair (turn, role, text) rows; return (gaps, blank, duplicate, truncated, illegal, cost, audit) and turns."""
    rows = sorted(
        (turn is not None, turn or 0, role or "", text or "")
        for turn, role, text in rows
    )
    turns = {turn for has_turn, turn, _, _ in rows if has_turn}
    defects = []
    seen = set()
    for _, _, role, text in rows:
        stripped = re.sub(r"[\x20\x09-\x0d]", "", text)
        is_truncated = not stripped.endswith((".", "!", "?"))
        defects.append(
            "blank"
            if not stripped
            else "duplicate" if (role, text) in seen else "truncated" * is_truncated
        )
        seen.add((role, text))

    def select_best_by_role(candidates: list[tuple]) -> dict[str, tuple]:
        return {
            last_role: (cost, audit, output)
            for cost, audit, last_role, output in sorted(candidates, reverse=True)
        }

    def apply_insertions(best: dict[str, tuple]) -> dict[str, tuple]:
        for _ in range(3):
            candidates = [
                (cost, audit, last_role, output)
                for last_role, (cost, audit, output) in best.items()
            ]
            for cost, audit, last_role, output in list(candidates):
                next_role = _ROLE_TRANSITIONS[last_role][-1]
                candidates.append(
                    (
                        cost + 2,
                        audit + "I",
                        next_role,
                        [*output, (_ROLES[next_role], "")],
                    )
                )
            best = select_best_by_role(candidates)
        return best

    best = apply_insertions({"": (0, "", [])})
    for (_, _, role, text), defect in zip(rows, defects):
        candidates, penalty = [], int(defect == "truncated")
        for last_role, (cost, audit, output) in best.items():
            candidates.append((cost + 3, audit + "D", last_role, output))
            if defect not in ("blank", "duplicate"):
                next_role = _ROLE_TRANSITIONS[last_role][-1]
                candidates.append(
                    (
                        cost + 2 + penalty,
                        audit + "R",
                        next_role,
                        [*output, (_ROLES[next_role], text)],
                    )
                )
                if role and role[0] in _ROLE_TRANSITIONS[last_role]:
                    candidates.append(
                        (cost + penalty, audit + "K", role[0], [*output, (role, text)])
                    )
        best = apply_insertions(select_best_by_role(candidates))

    cost, audit, output = min(best[""], best["a"])
    illegal = sum(
        first[2][:1] + second[2][:1] not in ("su", "ua", "au")
        for first, second in pairwise(rows)
    )
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    return (
        gaps,
        *map(defects.count, ["blank", "duplicate", "truncated"]),
        illegal,
        cost,
        audit,
    ), output
