"""A weighted finite-state grammar for detecting abusive clauses.

Five small transducers each read a stream of word classes and emit symbols and weights. They are
composed into a single transducer that finds and weights the insults and threats in each clause.
A weight is a product of named factors, each of which discounts a match for its context. Keeping
factors as names lets the same transducer be used for both fitting and scoring.
"""

import re
from collections.abc import Callable, Hashable, Iterable, Iterator
from functools import reduce
from typing import NamedTuple

import ahocorasick

WORD_END = "$"
STEM_LENGTHS = range(4, 11)

# The lexicon by word class. Insults and harm verbs can start a match; the rest provide context.
WORD_CLASSES = {
    "insult": "asshole bastard bitch clown coward creep cretin disgusting dumb fool freak idiot "
    "idiots imbecile jerk liar loser losers moron morons pathetic scum stupid trash ugly useless "
    "vermin worthless",
    "harm": "beat burn choke destroy hang hurt kill murder punch shoot stab strangle",
    "intent": "gonna going i'll shall wanna we'll will",
    "intensifier": "absolute complete damn filthy fucking such total utter",
    "target": "he he's her him she she's them they they're you you're your yours yourself "
    "yourselves",
    "negator": "ain't aren't cannot can't didn't don't isn't never no nobody not wasn't won't "
    "wouldn't",
    "reporter": "alleged called calling claimed quoted replied reported said says shouted told "
    "wrote",
    "quote": '" “ ” „ « »',
    "pause": ", : but",
    "stop": ". ! ? ;",
}

# Default factor weights, before fitting to labels.
PRIOR_FACTORS = {
    "plain insult": 0.9,
    "untargeted insult": 0.4,
    "negated insult": 0.15,
    "reported insult": 0.35,
    "commanded threat": 0.9,
    "untargeted threat": 0.1,
    "negated threat": 0.1,
    "reported threat": 0.35,
}

# The maximum number of words between an intent, intensifier or negator and the word it modifies.
_SCOPE_WORDS = 2
_MATCH_SYMBOLS = ("insult", "threat")
_BREAK_SYMBOLS = ("pause", "stop")

Weight = tuple[str, ...]
Arc = tuple[Hashable, str, Weight]


class Transducer(NamedTuple):
    """A deterministic transducer: ``arc(state, symbol)`` is the next state, output and weight."""

    start: Hashable
    arc: Callable[[Hashable, str], Arc]


class Clause(NamedTuple):
    """A matched clause: its tokens, and the term and weight of each insult or threat in it."""

    tokens: list[str]
    matches: list[tuple[str, Weight]]


def compose(first: Transducer, second: Transducer) -> Transducer:
    """Return a transducer that feeds ``first`` into ``second`` and multiplies their weights."""

    def transition(state: tuple, symbol: str) -> Arc:
        first_state, first_output, first_weight = first.arc(state[0], symbol)
        second_state, output, second_weight = second.arc(state[1], first_output)
        return (first_state, second_state), output, first_weight + second_weight

    return Transducer((first.start, second.start), transition)


def build_transition_table(
    transducer: Transducer, alphabet: list[str]
) -> list[dict[str, Arc]]:
    """Return the arcs of all reachable states, indexed by state number with 0 as the start."""
    states, table = [transducer.start], []
    for state in states:
        table.append({})
        for symbol in alphabet:
            next_state, output, weight = transducer.arc(state, symbol)
            if next_state not in states:
                states.append(next_state)
            table[-1][symbol] = states.index(next_state), output, weight
    return table


def _update_scope(remaining: int, symbol: str, *triggers: str) -> int:
    """Return the number of words remaining in the scope of the most recent trigger."""
    return (
        _SCOPE_WORDS + 1
        if symbol in triggers
        else 0 if symbol in _BREAK_SYMBOLS else max(remaining - 1, 0)
    )


def _insult_transition(stressed: int, symbol: str) -> Arc:
    """Down-weight an insult unless it closely follows an intensifier or another insult."""
    weight = ("plain insult",) if symbol == "insult" and not stressed else ()
    return _update_scope(stressed, symbol, "intensifier", "insult"), symbol, weight


def _threat_transition(state: tuple[int, bool], symbol: str) -> Arc:
    """Emit a threat for a harm verb that follows an intent word or starts a phrase as a command."""
    intent_scope, at_phrase_start = state
    next_state = _update_scope(intent_scope, symbol, "intent"), symbol in (
        *_BREAK_SYMBOLS,
        "quote",
    )
    if symbol == "harm" and (intent_scope or at_phrase_start):
        return next_state, "threat", () if intent_scope else ("commanded threat",)
    return next_state, symbol, ()


def _target_transition(aimed: bool, symbol: str) -> Arc:
    """Down-weight a clause at its end if no target word appears anywhere in it."""
    if symbol == "stop":
        return False, symbol, () if aimed else ("untargeted",)
    return aimed or symbol == "target", symbol, ()


def _negation_transition(denied: int, symbol: str) -> Arc:
    """Mark a match as negated if it is within the scope of a negator."""
    weight = (f"negated {symbol}",) if symbol in _MATCH_SYMBOLS and denied else ()
    return _update_scope(denied, symbol, "negator"), symbol, weight


def _reported_speech_transition(state: tuple[bool, bool], symbol: str) -> Arc:
    """Mark a match as reported speech if it is inside quotes or follows a reporting verb."""
    quoted, reported = state
    weight = (
        (f"reported {symbol}",)
        if symbol in _MATCH_SYMBOLS and (quoted or reported)
        else ()
    )
    reported = symbol == "reporter" or reported and symbol != "stop"
    return (quoted != (symbol == "quote"), reported), symbol, weight


TRANSDUCERS = (
    Transducer(0, _insult_transition),
    Transducer((0, True), _threat_transition),
    Transducer(False, _target_transition),
    Transducer(0, _negation_transition),
    Transducer((False, False), _reported_speech_transition),
)

BUILT_IN_TERMS = [
    word + WORD_END
    for name in ("insult", "harm")
    for word in WORD_CLASSES[name].split()
]

_WORD_TO_CLASS = {
    word: name for name, words in WORD_CLASSES.items() for word in words.split()
}
_TOKEN_PATTERN = re.compile(r"""[^\W\d_]+(?:'[^\W\d_]+)?|[.!?;,:"“”„«»]""")


def tokenize(text: str) -> list[str]:
    """Split text into lowercase words and punctuation marks."""
    return _TOKEN_PATTERN.findall(_normalize(text))


def candidate_terms(word: str) -> list[str]:
    """Return the terms that would match a word, longest first: the whole word, then its stems."""
    return [
        word + WORD_END,
        *(word[:n] for n in reversed(STEM_LENGTHS) if n <= len(word)),
    ]


class ClauseMatcher:
    """Runs the composed transducer, adding the given terms to the built-in insults."""

    def __init__(self, terms: Iterable[str]):
        self._terms = {*terms, *BUILT_IN_TERMS}
        self._arcs = build_transition_table(
            reduce(compose, TRANSDUCERS), ["word", *WORD_CLASSES]
        )
        self._heads = {term.rstrip(WORD_END)[: STEM_LENGTHS[0]] for term in self._terms}
        self._finder = ahocorasick.Automaton()
        for term in self._terms:
            self._finder.add_word(term.rstrip(WORD_END), term)
        self._finder.make_automaton()

    def clauses(self, text: str) -> Iterator[Clause]:
        """Yield matched clauses. State resets on each line, so lines with no terms are skipped."""
        for line in text.split("\n"):
            if next(self._finder.iter(_normalize(line)), None):
                yield from self._walk([*tokenize(line), "."])

    def _walk(self, tokens: list[str]) -> Iterator[Clause]:
        state, clause_start, matches = 0, 0, []
        for position, token in enumerate(tokens):
            term = (
                self._term_in(token)
                if token[: STEM_LENGTHS[0]] in self._heads
                else None
            )
            symbol = _WORD_TO_CLASS.get(token) or ("insult" if term else "word")
            state, output, weight = self._arcs[state][symbol]
            if output in _MATCH_SYMBOLS:
                matches.append((term, output, weight))
            elif output == "stop":
                if matches:
                    # The end-of-clause weight applies to every match in the clause.
                    weighted_matches = [
                        (
                            term,
                            match_weight + tuple(f"{name} {kind}" for name in weight),
                        )
                        for term, kind, match_weight in matches
                    ]
                    yield Clause(tokens[clause_start:position], weighted_matches)
                clause_start, matches = position + 1, []

    def _term_in(self, word: str) -> str | None:
        return next(
            (term for term in candidate_terms(word) if term in self._terms), None
        )


def _normalize(text: str) -> str:
    return text.lower().replace("’", "'")
