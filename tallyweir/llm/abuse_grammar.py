"""A weighted grammar of abusive clauses, implemented as a cascade of five transducers over word classes.

The insult and threat transducers select one cue in a clause and emit a reading (an interpretation of the cue), such as
``("insult",)``. The target, negation and reported-speech transducers each tag and down-weight the reading when their
pattern matches. So "you idiot" scores high, while "you are no idiot" and "she said you are an idiot" score low.
Only epithets need no target: they are insults that labelled data has shown to be abusive without one.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from tallyweir.llm.transducers import (
    Arc,
    ArcTable,
    State,
    Symbol,
    Transducer,
    compose,
    union,
)

# Maximum number of words between a cue and the word that governs it.
CONTEXT_WINDOW = 3
STEM_WILDCARD = "*"

# English insults, split into unambiguous ones and those that are also ordinary words.
_PLAIN_INSULTS = """
    asshole assholes bastard bastards bitch bitches cretin cretins dimwit dumbass halfwit idiot idiots imbecile
    imbeciles jackass lowlife moron morons nitwit scum scumbag scumbags
"""
_AMBIGUOUS_INSULTS = """
    clown coward creep disgusting dumb filth fool freak garbage jerk loser losers pathetic pig stupid trash ugly useless
    vermin worthless
"""
INSULTS = dict.fromkeys(_PLAIN_INSULTS.split(), 0.95) | dict.fromkeys(
    _AMBIGUOUS_INSULTS.split(), 0.7
)

# English vocabulary for the remaining word classes.
FUNCTION_WORDS = {
    "harm": "beat burn choke destroy drown hang hurt kill murder punch shoot slaughter stab strangle torture".split(),
    "intent": "going gonna i'll shall should wanna want we'll will".split(),
    "target": "u ya y'all you you'll you're you've your yours yourself yourselves".split(),
    "victim": "everybody everyone her him them".split(),
    "speaker": "i i've we we've".split(),
    "negation": "ain't aren't can't don't hardly isn't neither never no nobody nor not wasn't weren't won't".split(),
    "report": "alleged called claimed claims quoted reported said says shouted testified told wrote yelled".split(),
    "quote": ['"', "“", "”", "„", "«", "»"],
    "pause": [",", ":", "—"],
}
WEIGHTS = {"threat": 0.95, "unaimed": 0.5, "reported": 0.3, "negated": 0.1}
INSULT_CLASSES = ("insult", "epithet")
ALPHABET = ("word", *INSULT_CLASSES, *FUNCTION_WORDS)


@dataclass(frozen=True)
class Grammar:
    """Weighted ``insults`` (a trailing ``*`` marks a stem), the vocabulary of the other classes, and the rule weights.

    ``epithets`` gives some insults a second weight, which applies even when they have no target.
    """

    insults: Mapping[str, float] = field(default_factory=INSULTS.copy)
    function_words: Mapping[str, list[str]] = field(default_factory=FUNCTION_WORDS.copy)
    weights: Mapping[str, float] = field(default_factory=WEIGHTS.copy)
    epithets: Mapping[str, float] = field(default_factory=dict)

    def compiled(self) -> ArcTable:
        """Compile the transducer cascade into a single arc table."""
        cascade = compose(
            union(_insult_transducer(), _threat_transducer(self.weights["threat"])),
            _target_transducer(self.weights["unaimed"]),
            _reported_speech_transducer(self.weights["reported"]),
            _negation_transducer(self.weights["negated"]),
        )
        return ArcTable(cascade, ALPHABET)


def is_reading(symbol: Symbol) -> bool:
    """Return whether ``symbol`` is a reading (a tuple of cue type and tags) rather than a word class (a string)."""
    return isinstance(symbol, tuple)


def _insult_transducer() -> Transducer:
    """Build a transducer that matches exactly one word as an insult or epithet."""

    def arcs(is_found: State, symbol: Symbol) -> Iterable[Arc]:
        if symbol not in INSULT_CLASSES:
            yield Arc(symbol, is_found)
        elif not is_found:
            yield Arc((symbol,), True)

    return Transducer(False, arcs, bool)


def _threat_transducer(weight: float) -> Transducer:
    """Build a transducer that matches a harm verb shortly after an intent word. The state counts down the window."""

    def arcs(state: State, symbol: Symbol) -> Iterable[Arc]:
        if state == "found":
            yield Arc(symbol, state)
            return
        yield Arc(symbol, _update_countdown(state, symbol, "intent"))
        if symbol == "harm" and state:
            yield Arc(("threat",), "found", weight)

    return Transducer(0, arcs, lambda state: state == "found")


def _target_transducer(untargeted_weight: float) -> Transducer:
    """Build a transducer that treats a cue as targeted if the addressee is mentioned within the context window.

    If no target precedes the cue, both the targeted and untargeted paths are explored, and only one is accepted.
    A threat may also target a third person mentioned after it. A harm verb without a target, as in "it will burn for
    hours", is not a threat.
    """
    target_classes = {"insult": ("target",), "threat": ("target", "victim")}

    def arcs(state: State, symbol: Symbol) -> Iterable[Arc]:
        phase, remaining = state
        if is_reading(symbol):
            yield Arc(
                symbol,
                (
                    (symbol[0], CONTEXT_WINDOW + 1)
                    if symbol[0] in target_classes and not remaining
                    else ("settled", 0)
                ),
            )
            if not remaining and symbol == ("insult",):
                yield Arc(
                    (*symbol, "unaimed"),
                    ("settled", CONTEXT_WINDOW + 1),
                    untargeted_weight,
                )
        elif remaining and symbol in target_classes.get(phase, ()):
            yield Arc(symbol, ("settled", 0))
        elif phase == "before":
            yield Arc(symbol, (phase, _update_countdown(remaining, symbol, "target")))
        elif not (remaining and symbol == "target"):
            yield Arc(symbol, (phase, _update_countdown(remaining, symbol)))

    return Transducer(("before", 0), arcs, lambda state: state[0] not in target_classes)


def _reported_speech_transducer(weight: float) -> Transducer:
    """Build a transducer that down-weights cues in quotes or anywhere after a reporting verb, except after "I said"."""
    transitions = {
        "own": {"quote": "quoted", "report": "indirect", "speaker": "after speaker"},
        "after speaker": {"quote": "quoted", "speaker": "after speaker"},
        "quoted": {"quote": "own"},
        "indirect": {},
    }

    def arcs(state: State, symbol: Symbol) -> Iterable[Arc]:
        speech_mode = "own" if state == "after speaker" else state
        if is_reading(symbol) and speech_mode != "own":
            yield Arc((*symbol, "reported"), speech_mode, weight)
        else:
            yield Arc(symbol, transitions[state].get(symbol, speech_mode))

    return Transducer("own", arcs)


def _negation_transducer(weight: float) -> Transducer:
    """Build a transducer that down-weights cues shortly after a negation, unless a pause intervenes ("no, you idiot")."""

    def arcs(remaining: State, symbol: Symbol) -> Iterable[Arc]:
        if is_reading(symbol) and remaining:
            yield Arc((*symbol, "negated"), 0, weight)
        else:
            yield Arc(
                symbol,
                (
                    0
                    if symbol == "pause"
                    else _update_countdown(remaining, symbol, "negation")
                ),
            )

    return Transducer(0, arcs)


def _update_countdown(remaining: int, symbol: Symbol, trigger: Symbol = None) -> int:
    """Return how many words remain in the context window of the last ``trigger``. Pauses don't count as words."""
    return (
        CONTEXT_WINDOW + 1
        if symbol == trigger
        else max(0, remaining - (symbol != "pause"))
    )
