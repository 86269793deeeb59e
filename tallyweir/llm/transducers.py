"""Weighted finite-state transducers that emit one output symbol per input symbol.

Weights are between 0 and 1 and use the Viterbi semiring: they multiply along a path, and the highest-weight path wins.
"""

import functools
from collections.abc import Callable, Hashable, Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

State = Symbol = Hashable


class Arc(NamedTuple):
    """A transition's output symbol, next state and weight."""

    output: Symbol
    state: State
    weight: float = 1.0


@dataclass(frozen=True)
class Transducer:
    """A transducer defined by a start state, a transition function and a final-state predicate."""

    start: State
    arcs: Callable[[State, Symbol], Iterable[Arc]]
    is_final: Callable[[State], bool] = lambda state: True


def union(*transducers: Transducer) -> Transducer:
    """Return a transducer that accepts the paths of any of ``transducers``."""

    def get_substates(state: State) -> list[tuple[int, State]]:
        return (
            [(idx, transducer.start) for idx, transducer in enumerate(transducers)]
            if state is None
            else [state]
        )

    def get_arcs(state: State, symbol: Symbol) -> Iterable[Arc]:
        for idx, substate in get_substates(state):
            yield from (
                arc._replace(state=(idx, arc.state))
                for arc in transducers[idx].arcs(substate, symbol)
            )

    return Transducer(
        None,
        get_arcs,
        lambda state: any(
            transducers[idx].is_final(substate)
            for idx, substate in get_substates(state)
        ),
    )


def compose(*transducers: Transducer) -> Transducer:
    """Compose ``transducers`` left to right, feeding the output of each into the next."""

    def compose_pair(first: Transducer, second: Transducer) -> Transducer:
        def get_arcs(state: State, symbol: Symbol) -> Iterable[Arc]:
            for first_arc in first.arcs(state[0], symbol):
                for second_arc in second.arcs(state[1], first_arc.output):
                    yield Arc(
                        second_arc.output,
                        (first_arc.state, second_arc.state),
                        first_arc.weight * second_arc.weight,
                    )

        start = (first.start, second.start)
        return Transducer(
            start,
            get_arcs,
            lambda state: first.is_final(state[0]) and second.is_final(state[1]),
        )

    return functools.reduce(compose_pair, transducers)


class ArcTable:
    """A precomputed transition table of all states reachable over an alphabet, with the start state numbered 0."""

    def __init__(self, transducer: Transducer, alphabet: Sequence[Symbol]):
        states = [transducer.start]
        state_ids = {transducer.start: 0}
        self._arcs: list[dict[Symbol, list[tuple]]] = []
        for state in states:
            self._arcs.append({symbol: [] for symbol in alphabet})
            for symbol in alphabet:
                for output, target, weight in transducer.arcs(state, symbol):
                    if state_ids.setdefault(target, len(states)) == len(states):
                        states.append(target)
                    self._arcs[-1][symbol].append((output, state_ids[target], weight))
        self._finals = {
            state_id
            for state, state_id in state_ids.items()
            if transducer.is_final(state)
        }

    def best_path(
        self, lattice: Iterable[Sequence[tuple[Symbol, float]]]
    ) -> tuple[float, list[Symbol]]:
        """Return the weight and output of the best (Viterbi) path, given weighted alternatives for each input position.

        Runs in time linear in the input length. Returns weight 0 and an empty output if there is no accepting path.
        """
        best = {0: (1.0, None)}
        for alternatives in lattice:
            next_best = {}
            for state, (path_weight, backpointer) in best.items():
                for symbol, prior in alternatives:
                    for output, target, weight in self._arcs[state][symbol]:
                        total = path_weight * prior * weight
                        if target not in next_best or total > next_best[target][0]:
                            next_best[target] = (total, (output, backpointer))
            best = next_best
        final_paths = (path for state, path in best.items() if state in self._finals)
        weight, backpointer = max(
            final_paths, key=lambda path: path[0], default=(0.0, None)
        )
        outputs = []
        while backpointer:
            output, backpointer = backpointer
            outputs.append(output)
        return weight, outputs[::-1]
