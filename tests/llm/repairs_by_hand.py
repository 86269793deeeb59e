"""Reference implementations of conversation repair: brute-force enumeration and dynamic programming."""

import functools
import hashlib
import itertools
import re

EDIT_COSTS = {"K": 0, "R": 1, "D": 2, "I": 5}
ROLES = {"u": "user", "a": "assistant"}


def find_turn_faults(turns: list[tuple]) -> list[str | None]:
    """Return the first fault of each (number, role, text) turn, or None if it has no fault."""
    faults, seen = [], set()
    for _, role, text in turns:
        last_char = text.rstrip(" \t\n\v\f\r")[-1:]
        checks = {
            "blank": not last_char,
            "duplicate": (role, text) in seen,
            "truncated": last_char not in ".!?",
        }
        faults.append(
            next((fault for fault, applies in checks.items() if applies), None)
        )
        seen.add((role, text))
    return faults


def brute_force_min_cost_audit(
    initials: str, faults: list[str | None]
) -> tuple[int, str]:
    """Return the minimum (cost, audit) over all turn edits and all insertions before, between and after turns."""
    insertions = [("", ""), ("I", "u"), ("I", "a")]
    choices = [insertions]
    for initial, fault in zip(initials, faults):
        retaining_edits = (
            []
            if fault in ("blank", "duplicate")
            else [("K", initial), ("R", "u"), ("R", "a")]
        )
        choices += [[("D", ""), *retaining_edits], insertions]
    repairs = []
    for edits in itertools.product(*choices):
        audit, roles = map("".join, zip(*edits))
        if re.fullmatch("(s?(ua)+)?", roles):
            penalty = sum(
                5
                for (edit, _), fault in zip(edits[1::2], faults)
                if fault and edit != "D"
            )
            repairs.append((sum(map(EDIT_COSTS.get, audit)) + penalty, audit))
    return min(repairs)


def reference_report(turns: list[tuple]) -> tuple:
    """Return one conversation's gap count, three fault counts, illegal transition count, cost, audit and digest."""
    turns = sorted(
        turns, key=lambda turn: (turn[0] is not None, turn[0] or 0, turn[1], turn[2])
    )
    faults = find_turn_faults(turns)

    @functools.cache
    def repair_suffix(
        position: int, prev_role: str, can_insert: bool = True
    ) -> tuple[float, str, tuple]:
        next_role = "a" if prev_role == "u" else "u"
        candidates = [(float("inf"), "", ())]

        def add_candidate(
            edit: str, penalty: int, new_lines: list[str], *next_state: object
        ) -> None:
            cost, audit, lines = repair_suffix(*next_state)
            candidates.append(
                (EDIT_COSTS[edit] + penalty + cost, edit + audit, (*new_lines, *lines))
            )

        if can_insert:
            add_candidate("I", 0, [f"{ROLES[next_role]}:"], position, next_role, False)
        if position == len(turns):
            return (0, "", ()) if prev_role in ("", "a") else min(candidates)
        add_candidate("D", 0, [], position + 1, prev_role)
        (_, role, text), penalty = turns[position], 5 * bool(faults[position])
        if faults[position] not in ("blank", "duplicate"):
            add_candidate(
                "R", penalty, [f"{ROLES[next_role]}:{text}"], position + 1, next_role
            )
            if role[:1] == next_role or (role[:1], prev_role) == ("s", ""):
                add_candidate("K", penalty, [f"{role}:{text}"], position + 1, role[0])
        return min(candidates)

    cost, audit, lines = repair_suffix(0, "")
    turn_numbers = {number for number, _, _ in turns if number is not None}
    n_gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    n_illegal = sum(
        a[1][:1] + b[1][:1] not in ("su", "ua", "au")
        for a, b in itertools.pairwise(turns)
    )
    fault_counts = [
        faults.count(fault) for fault in ("blank", "duplicate", "truncated")
    ]
    return (
        n_gaps,
        *fault_counts,
        n_illegal,
        cost,
        audit,
        hashlib.sha256("\n".join(lines).encode()).hexdigest(),
    )
