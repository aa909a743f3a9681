"""A weighted finite-state grammar for scoring abusive clauses.

Five small transducers over word classes are composed into one. Weights multiply along a path: the
transition on a *cue* (an insult or a threat) weights it by its preceding context, and the
transition that ends a clause weights all its cues by whether they target someone.
"""

from collections.abc import Callable, Hashable, Iterable, Iterator
from functools import reduce
from typing import NamedTuple

from fieldlore.sources.tasks import pickle_module_by_value

# Word classes. PAUSE ends a clause and STOP a sentence. THREAT and AIMED occur as output only.
CLASSES = range(12)
(
    WORD,
    INSULT,
    HARM,
    INTENT,
    TARGET,
    NEGATION,
    REPORT,
    QUOTE,
    PAUSE,
    STOP,
    THREAT,
    AIMED,
) = CLASSES

# Scope, in words, of an intent marker, a negation or a target.
CONTEXT_WINDOW_WORDS = 4
STACKED_WEIGHT = 1.5
THREAT_WEIGHT = 1.5
AIMED_WEIGHT = 3.0
NEGATED_WEIGHT, REPORTED_WEIGHT = 0.1, 0.1


class Transducer(NamedTuple):
    """A deterministic transducer: ``step(state, input)`` returns next state, output and weight."""

    start: Hashable
    step: Callable[[Hashable, int], tuple[Hashable, int, float]]


def compose(first: Transducer, second: Transducer) -> Transducer:
    """Return a transducer that feeds ``first`` into ``second`` and multiplies their weights."""

    def step(state: tuple, symbol: int) -> tuple[tuple, int, float]:
        first_state, first_output, first_weight = first.step(state[0], symbol)
        second_state, output, second_weight = second.step(state[1], first_output)
        return (first_state, second_state), output, first_weight * second_weight

    return Transducer((first.start, second.start), step)


def _update_trigger_window(left: int, symbol: int, trigger: int) -> int:
    """Return how many more words of the clause are in the scope of the last ``trigger``."""
    return (
        CONTEXT_WINDOW_WORDS
        if symbol == trigger
        else 0 if symbol in (PAUSE, STOP) else max(left - 1, 0)
    )


def _insult_step(after_insult: bool, symbol: int) -> tuple[bool, int, float]:
    return (
        symbol == INSULT,
        symbol,
        STACKED_WEIGHT if after_insult and symbol == INSULT else 1.0,
    )


def _threat_step(left: int, symbol: int) -> tuple[int, int, float]:
    """Treat a harm verb as a threat only after an intent marker, as in "will hurt"."""
    if symbol == HARM:
        return (0, THREAT, THREAT_WEIGHT) if left else (0, WORD, 1.0)
    return _update_trigger_window(left, symbol, INTENT), symbol, 1.0


def _negation_step(left: int, symbol: int) -> tuple[int, int, float]:
    is_negated = left and symbol in (INSULT, THREAT)
    return (
        _update_trigger_window(left, symbol, NEGATION),
        symbol,
        NEGATED_WEIGHT if is_negated else 1.0,
    )


def _reported_speech_step(
    state: tuple[bool, bool], symbol: int
) -> tuple[tuple, int, float]:
    """Down-weight quoted or reported cues within a sentence, as they are not the author's own."""
    reported, quoted = (False, False) if symbol == STOP else state
    weight = (
        REPORTED_WEIGHT if (reported or quoted) and symbol in (INSULT, THREAT) else 1.0
    )
    return (reported or symbol == REPORT, quoted != (symbol == QUOTE)), symbol, weight


def _target_step(state: tuple[int, int], symbol: int) -> tuple[tuple, int, float]:
    """Mark a clause as AIMED if a target and a cue share a context window, in either order."""
    last_kind, remaining = state
    if symbol in (PAUSE, STOP):
        return (
            ((WORD, 0), AIMED, AIMED_WEIGHT)
            if last_kind == AIMED
            else ((WORD, 0), STOP, 1.0)
        )
    kind = INSULT if symbol == THREAT else symbol
    if last_kind == AIMED or {last_kind, kind} == {INSULT, TARGET}:
        return (AIMED, 0), symbol, 1.0
    if kind in (INSULT, TARGET):
        return (kind, CONTEXT_WINDOW_WORDS), symbol, 1.0
    return (last_kind, remaining - 1) if remaining > 1 else (WORD, 0), symbol, 1.0


TRANSDUCERS = (
    Transducer(False, _insult_step),
    Transducer(0, _threat_step),
    Transducer(0, _negation_step),
    Transducer((False, False), _reported_speech_step),
    Transducer((WORD, 0), _target_step),
)

TransitionTable = list[list[tuple[int, int, float]]]


def compile_grammar(transducers: Iterable[Transducer] = TRANSDUCERS) -> TransitionTable:
    """Compile to ``table[state][class] = (next_state, output, weight)``, with start state 0."""
    composed = reduce(compose, transducers)
    states = [composed.start]
    state_ids = {composed.start: 0}
    table = []
    for state in states:
        table.append([])
        for symbol in CLASSES:
            next_state, output, weight = composed.step(state, symbol)
            if state_ids.setdefault(next_state, len(states)) == len(states):
                states.append(next_state)
            table[-1].append((state_ids[next_state], output, weight))
    return table


def clause_weights(
    table: TransitionTable, words: Iterable[tuple[int, float]]
) -> Iterator[float]:
    """Yield the weight of each clause that contains a cue.

    ``words`` holds ``(class, strength)`` pairs and must end with STOP.
    """
    state, cue_score = 0, 0.0
    for symbol, strength in words:
        state, output, weight = table[state][symbol]
        if output == INSULT or output == THREAT:
            cue_score += strength * weight
        elif cue_score and (output == STOP or output == AIMED):
            yield cue_score * weight
            cue_score = 0.0


pickle_module_by_value(__name__)
