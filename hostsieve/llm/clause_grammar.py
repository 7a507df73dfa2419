"""A weighted finite-state grammar of abusive clauses.

Each word maps to one symbol. Five transducers, composed into one, rewrite the symbols in turn:
the first two recognise insults and threats, and the others weight these by whether they are
targeted, negated, or reported speech. A clause's score is the sum of its attack weights.
"""

from collections.abc import Callable, Collection, Hashable, Iterable
from dataclasses import dataclass
from functools import reduce

INPUT_SYMBOLS = range(13)
(
    WORD,
    FILLER,
    PAUSE,
    QUOTE,
    SLUR,
    INTENSIFIER,
    INTENT,
    VIOLENCE,
    NEGATION,
    REPORT,
    CLAUSE_END,
    *PERSONS,
) = INPUT_SYMBOLS
# Unlike other second-person pronouns, an OBJECT counts as a verb's object even when it precedes the verb.
TARGET, OBJECT = PERSONS
ATTACKS = INSULT, THREAT = range(13, 15)

# Closed word classes, mostly English, German, French and Spanish, in that order.
WORD_CLASSES = {
    FILLER: "a an the am is are was were be to such just bist ist ein eine es êtes un une eres una",
    PAUSE: ", but aber mais pero",
    QUOTE: '" “ ” „ « »',
    INTENSIFIER: "so very really total totally complete utter absolute damn fucking sehr très muy",
    INTENT: "will i'll we'll shall gonna going should werde werden vais allons voy vamos",
    VIOLENCE: "kill murder hurt stab shoot strangle punch rape töte töten tuer matar",
    TARGET: "you you're your yourself yourselves du dir tu toi tú usted",
    OBJECT: "dich euch te vous",
    NEGATION: "not no never isn't aren't wasn't weren't don't doesn't won't wouldn't nicht kein keine pas jamais nunca",
    REPORT: "said says wrote writes called claimed reported quoted shouted sagte schrieb dit écrit dijo escribió",
    CLAUSE_END: ". ! ? ; \n",
}
WORD_TO_SYMBOL = {
    word: symbol for symbol, words in WORD_CLASSES.items() for word in words.split(" ")
}

# Seed lexicon of common English insults. Labelled data confirms or overrides them and adds other languages.
SEED_INSULTS = (
    "asshole bastard bitch clown coward creep cretin disgusting dumb fool freak idiot idiots imbecile jerk "
    "loser losers moron morons pathetic scum scumbag stupid trash vermin worthless"
).split()

INTENSIFIED = 1.25
AIMED = 2.0
NEGATED = 0.1
REPORTED = 0.2
ANNOUNCED_THREAT, BARE_THREAT = 3.0, 2.0

Arc = tuple[Hashable, int, float]
ArcTable = list[list[tuple[int, float]]]


@dataclass(frozen=True)
class Transducer:
    """A weighted transducer. `arc(state, symbol)` returns the next state, output symbol and arc weight."""

    start: Hashable
    arc: Callable[[Hashable, int], Arc]


def compose(first: Transducer, second: Transducer) -> Transducer:
    """Compose two transducers, feeding the output of `first` into `second` and multiplying their weights."""

    def arc(state: tuple, symbol: int) -> Arc:
        first_state, intermediate, first_weight = first.arc(state[0], symbol)
        second_state, output, second_weight = second.arc(state[1], intermediate)
        return (first_state, second_state), output, first_weight * second_weight

    return Transducer((first.start, second.start), arc)


def build_abuse_grammar() -> ArcTable:
    """Build the transition table, where `table[state][symbol]` is (next state, attack weight) and 0 is the start state."""
    transducers = (
        Transducer(False, _insult_arc),
        Transducer((False, None), _threat_arc),
        _build_scope_transducer(PERSONS, AIMED, words=2, ends_at_pause=False),
        _build_scope_transducer([NEGATION], NEGATED, words=2, ends_at_pause=True),
        Transducer((False, False), _reported_speech_arc),
    )
    grammar = reduce(compose, transducers)
    states, table = [grammar.start], []
    for state in states:
        arcs = [grammar.arc(state, symbol) for symbol in INPUT_SYMBOLS]
        states += dict.fromkeys(
            next_state for next_state, _, _ in arcs if next_state not in states
        )
        table.append(
            [
                (states.index(next_state), weight * (output in ATTACKS))
                for next_state, output, weight in arcs
            ]
        )
    return table


def score_clause(grammar: ArcTable, clause: Iterable[tuple[int, float]]) -> float:
    """Score a clause by running the grammar over its (symbol, word strength) pairs."""
    state, score = 0, 0.0
    for symbol, strength in clause:
        state, weight = grammar[state][symbol]
        score += weight * strength
    return score


def _insult_arc(intensified: bool, symbol: int) -> Arc:
    if symbol == SLUR:
        return False, INSULT, INTENSIFIED if intensified else 1.0
    return symbol == INTENSIFIER, symbol, 1.0


def _threat_arc(state: tuple[bool, int | None], symbol: int) -> Arc:
    """Emit a threat only when a violent verb has a person as its object, weighted higher after an intent word."""
    has_intent, pending_symbol = state
    weight = ANNOUNCED_THREAT if has_intent else BARE_THREAT
    if pending_symbol == VIOLENCE and symbol in PERSONS:
        return (False, None), THREAT, weight
    if pending_symbol == OBJECT and symbol == VIOLENCE:
        # The object was already emitted and triggers AIMED downstream. Divide it out, as the weight already includes it.
        return (False, None), THREAT, weight / AIMED
    if symbol in (FILLER, INTENSIFIER, NEGATION):
        return state, symbol, 1.0
    if symbol == INTENT:
        return (True, OBJECT if pending_symbol == OBJECT else None), symbol, 1.0
    return (
        (has_intent, symbol) if symbol in (VIOLENCE, OBJECT) else (False, None),
        symbol,
        1.0,
    )


def _build_scope_transducer(
    triggers: Collection[int], weight: float, words: int, ends_at_pause: bool
) -> Transducer:
    """Build a transducer that applies `weight` to attacks fewer than `words` ordinary words after a trigger symbol."""

    def arc(remaining: int, symbol: int) -> Arc:
        if symbol in triggers:
            return words, symbol, 1.0
        if symbol == PAUSE and ends_at_pause:
            return 0, symbol, 1.0
        return (
            max(remaining - (symbol == WORD), 0),
            symbol,
            weight if remaining and symbol in ATTACKS else 1.0,
        )

    return Transducer(0, arc)


def _reported_speech_arc(state: tuple[bool, bool], symbol: int) -> Arc:
    reported = state[0] or symbol == REPORT
    quoted = state[1] != (symbol == QUOTE)
    return (
        (reported, quoted),
        symbol,
        REPORTED if (reported or quoted) and symbol in ATTACKS else 1.0,
    )
