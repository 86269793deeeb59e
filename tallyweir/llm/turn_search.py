"""Find the minimum-cost edits that give a conversation a valid role order, using iterative-deepening A* (Korf 1985).

An order is valid if its role initials match ``(s?(ua)+)?``: either empty, or an optional system turn followed by
user/assistant exchanges. An audit string encodes each edit by its initial: Delete, Insert, Keep or Rerole. The previous
turn determines the next role, so the audit string need not record the role of an inserted or relabelled turn.
"""

import math
from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass
from enum import IntEnum
from itertools import accumulate
from typing import NamedTuple

BLANK, DUPLICATE, TRUNCATED = FAULTS = ("blank", "duplicate", "truncated")


class Phase(IntEnum):
    """The role of the most recent turn in the repaired conversation."""

    START = 0
    SYSTEM = 1
    USER = 2
    ASSISTANT = 3

    @property
    def successor(self) -> "Phase":
        """The role required next. At the start only, a system turn is also allowed."""
        return Phase.ASSISTANT if self is Phase.USER else Phase.USER


COMPLETE_PHASES = (Phase.START, Phase.ASSISTANT)


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit, and the penalty for retaining a truncated turn. Keeping a turn is otherwise free."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self) -> None:
        if min(self.rerole, self.delete, self.insert) < 1 or self.truncated < 0:
            raise ValueError(
                "Edits must cost at least 1, and the surcharge at least 0."
            )


class Edit(NamedTuple):
    """An edit's initial, its cost, and the resulting state as (turns consumed, phase)."""

    initial: str
    price: int
    state: tuple[int, Phase]


@dataclass
class _SearchNode:
    edit: Edit
    spent: int
    untried: Iterator[Edit]
    least_remaining: float = math.inf


class RepairSearch:
    """Searches for repairs of a sequence of turns, given their role ``initials`` and their ``faults``, if any.

    A repair must end in one of ``goal_phases``. Set ``goes_on`` if more turns follow: insertions after the last turn
    are then left to the next segment.
    """

    def __init__(
        self,
        initials: Sequence[str],
        faults: Sequence[str | None],
        costs: EditCosts,
        goal_phases: Collection[Phase] = COMPLETE_PHASES,
        goes_on: bool = False,
    ):
        self._turns = list(zip(initials, faults))
        self._costs = costs
        self._goals = goal_phases
        self._goes_on = goes_on
        min_cost_by_fault = {None: 0, TRUNCATED: min(costs.delete, costs.truncated)}
        min_turn_costs = [
            min_cost_by_fault.get(fault, costs.delete) for fault in faults
        ]
        self._unavoidable = list(accumulate(reversed(min_turn_costs), initial=0))[::-1]
        # Transposition table: a lower bound on the remaining cost from each state whose search has failed.
        self._failed: dict[tuple[int, Phase], float] = {}

    def cheapest(self, phase: Phase = Phase.START) -> list[Edit] | None:
        """Return the minimum-cost repair starting in ``phase``, or ``None``. Ties are broken by audit string.

        Each iteration is a depth-first search that tries edits in alphabetical order. Its bound is the lowest cost
        pruned by the previous iteration, so the first complete repair found is optimal.
        """
        while (bound := self._estimate((0, phase))) < math.inf:
            if (edits := self._descend((0, phase), bound)) is not None:
                return edits
        return None

    def _descend(self, start: tuple[int, Phase], bound: float) -> list[Edit] | None:
        path = [_SearchNode(Edit("", 0, start), 0, self._edits(*start))]
        while path:
            node = path[-1]
            position, phase = node.edit.state
            if position == len(self._turns) and phase in self._goals:
                return [step.edit for step in path[1:]]
            for edit in node.untried:
                remaining_cost = edit.price + self._estimate(edit.state)
                if node.spent + remaining_cost <= bound:
                    path.append(
                        _SearchNode(
                            edit, node.spent + edit.price, self._edits(*edit.state)
                        )
                    )
                    break
                node.least_remaining = min(node.least_remaining, remaining_cost)
            else:
                self._failed[path.pop().edit.state] = node.least_remaining
                if path:
                    path[-1].least_remaining = min(
                        path[-1].least_remaining, node.edit.price + node.least_remaining
                    )
        return None

    def _estimate(self, state: tuple[int, Phase]) -> float:
        position, phase = state
        # START and SYSTEM are unreachable after the first user turn.
        if max(self._goals) < Phase.USER <= phase:
            return math.inf
        return self._failed.get(state, self._unavoidable[position])

    def _edits(self, position: int, phase: Phase) -> Iterator[Edit]:
        costs, successor = self._costs, phase.successor
        insertion = Edit("I", costs.insert, (position, successor))
        if position == len(self._turns):
            if not self._goes_on:
                yield insertion
            return
        yield Edit("D", costs.delete, (position + 1, phase))
        yield insertion
        initial, fault = self._turns[position]
        if fault in (BLANK, DUPLICATE):
            return
        penalty = costs.truncated if fault else 0
        if initial == "s" and phase is Phase.START:
            yield Edit("K", penalty, (position + 1, Phase.SYSTEM))
        if initial == successor.name[0].lower():
            yield Edit("K", penalty, (position + 1, successor))
        else:
            yield Edit("R", costs.rerole + penalty, (position + 1, successor))


def find_segment_paths(
    initials: Sequence[str],
    faults: Sequence[str | None],
    costs: EditCosts,
    goes_on: bool,
) -> list[list[int]]:
    """Return the cheapest paths through a conversation segment as [start phase, end phase, cost], by audit string."""
    paths = []
    for end_phase in Phase if goes_on else COMPLETE_PHASES:
        search = RepairSearch(initials, faults, costs, [end_phase], goes_on)
        for start_phase in Phase:
            if (edits := search.cheapest(start_phase)) is not None:
                paths.append(
                    (
                        audit(edits),
                        [
                            int(start_phase),
                            int(end_phase),
                            sum(edit.price for edit in edits),
                        ],
                    )
                )
    return [path for _, path in sorted(paths)]


def resolve_boundary_phases(segments: Sequence[list[list[int]]]) -> list[int]:
    """Return the boundary phases of a conversation's cheapest repair, given each segment's :func:`find_segment_paths`.

    For a given segment and start phase, no audit string is a prefix of another. Greedily taking the first path that
    still allows the minimum total cost therefore gives the lexicographically smallest optimal audit string.
    """
    suffix_costs = [[0] * len(Phase)]
    for paths in reversed(segments):
        min_costs = [math.inf] * len(Phase)
        for start, end, cost in paths:
            min_costs[start] = min(min_costs[start], cost + suffix_costs[-1][end])
        suffix_costs.append(min_costs)
    phases = [int(Phase.START)]
    for paths in segments:
        phase, total = phases[-1], suffix_costs.pop()[phases[-1]]
        phases.append(
            next(
                end
                for start, end, cost in paths
                if (start, cost + suffix_costs[-1][end]) == (phase, total)
            )
        )
    return phases


def audit(edits: Sequence[Edit]) -> str:
    """Return the audit string: the concatenated initials of the edits."""
    return "".join(edit.initial for edit in edits)
