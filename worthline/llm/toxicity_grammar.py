"""A grammar of abusive clauses, composed from five weighted finite-state transducers.

A lexicon maps each word to a symbol. The target transducer marks insults directed at the addressee;
the insult and threat transducers emit weighted matches; the negation and reported-speech
transducers discount matches in their scope. With the default weights, "you are an idiot" has weight
2.5, "you are not an idiot" 0.25, and "kill the process" 0.

Each match is emitted as the names of the weights on its path, so they can be fitted to labels.
"""

import functools
import re
from dataclasses import dataclass
from itertools import product
from typing import NamedTuple

from worthline.llm.memo import Memo
from worthline.llm.transducers import Arc, Transducer

WORD, INSULT, AIMED_INSULT, VIOLENCE, INTENT, NEGATION, REPORT = "wiavfnr"
SPEAKER, ADDRESSEE, OBJECT, REFLEXIVE, OTHERS, COPULA, FILLER = "stoxhcd"
# Verb forms that imply their subject: "I will" and "you are".
VOW, YOU_ARE = "py"
QUOTE, CLAUSE_END, SENTENCE_END, LINE_END = '",.¶'
BOUNDARY_SYMBOLS = (CLAUSE_END, SENTENCE_END)

# Common English, German, French and Spanish words for each class.
INSULTS = frozenset(
    "asshole bastard bitch clown cretin disgusting dumb dumbass fool idiot idiotic idiots imbecile "
    "jerk loser losers moron morons pathetic scum scumbag stupid trash vermin worthless "
    "abschaum arschloch dummkopf trottel vollidiot "
    "abruti connard crétin imbécile salaud "
    "cabrón estúpido gilipollas idiota imbécil".split()
)
WORD_CLASSES = {
    VIOLENCE: "beat choke hurt kill murder punch shoot stab strangle "
    "erschießen schlagen töte töten umbringen frapper tue tuer matar mato pegar",
    INTENT: "will ll gonna going shall",
    VOW: "werde vais voy",
    NEGATION: "not never no nobody cannot kein keine nicht nie jamais pas nunca",
    REPORT: "said says called calls calling told wrote shouted claimed sagte nannte dit dijo llamó",
    SPEAKER: "i we ich wir je j nous yo",
    ADDRESSEE: "you du toi tu tú usted",
    # Second-person object pronouns, which may precede their verb.
    OBJECT: "dich euch te vous",
    REFLEXIVE: "yourself yourselves",
    OTHERS: "him her them ihn",
    COPULA: "are re were look sound bist seid es êtes",
    YOU_ARE: "eres sois",
    FILLER: "a an the such so just really total ein eine un une una",
}
PUNCTUATION = {
    QUOTE: '"“”„«»',
    CLAUSE_END: ",;:",
    SENTENCE_END: ".!?",
    LINE_END: LINE_END,
}

SYMBOLS = {
    word: symbol for symbol, words in WORD_CLASSES.items() for word in words.split()
} | {mark: symbol for symbol, marks in PUNCTUATION.items() for mark in marks}
ALPHABET = sorted({WORD, INSULT, *SYMBOLS.values()} - {LINE_END})
# A straight quote after a digit means inches or seconds.
TOKEN_PATTERN = re.compile(rf"""[^\W\d_]+|[{"".join(PUNCTUATION.values())}](?<!\d")""")
QUOTATION_PATTERN = re.compile(f"{QUOTE}([^{QUOTE}{LINE_END}]*)({QUOTE}?)")
STEM_LENGTHS = range(4, 9)

# Scope length of each trigger: the number of following words it covers within its clause.
COPULA_REACH = 3
VIOLENCE_REACH = 2
OBJECT_REACH = 3
NEGATION_REACH = 3
SPEAKER_REACH = 2


class Weights(NamedTuple):
    """The weight of each match type relative to an untargeted insult, and two discount factors."""

    insult: float = 1.0
    aimed_insult: float = 2.5
    violence: float = 1.5
    threat_to_others: float = 2.5
    threat: float = 4.0
    negated: float = 0.1
    reported: float = 0.1


# Every match type that the grammar can emit.
MATCH_TYPES = [
    " ".join(filter(None, names))
    for names in product(Weights._fields[:-2], ("", "negated"), ("", "reported"))
]


def is_match(symbol: str) -> bool:
    """Return whether a transducer output is a match rather than a one-character token symbol."""
    return len(symbol) > 1


def _remaining_scope(left: int, symbol: str, trigger: str, scope_length: int) -> int:
    """Return the number of words still in scope after ``symbol``."""
    if symbol == trigger:
        return scope_length
    return 0 if symbol in BOUNDARY_SYMBOLS else max(left - 1, 0)


def _target_transition(state: tuple[bool, int], symbol: str) -> Arc:
    """Mark an insult as targeted right after the addressee, or soon after addressee plus copula."""
    is_addressed, left = state
    if symbol == INSULT and (is_addressed or left):
        return Arc(state, AIMED_INSULT)
    if symbol == YOU_ARE or (symbol == COPULA and is_addressed):
        return Arc((False, COPULA_REACH), symbol)
    if symbol not in (FILLER, NEGATION):
        left = _remaining_scope(left, symbol, YOU_ARE, COPULA_REACH)
    return Arc((symbol in (ADDRESSEE, OBJECT), left), symbol)


def _insult_transition(weights: Weights, state: None, symbol: str) -> Arc:
    match_type = {INSULT: "insult", AIMED_INSULT: "aimed_insult"}.get(symbol)
    return (
        Arc(state, match_type, getattr(weights, match_type))
        if match_type
        else Arc(state, symbol)
    )


class _ClauseState(NamedTuple):
    """Flags for a first-person subject and stated intent, plus remaining verb and object scopes."""

    is_own: bool = False
    is_vowed: bool = False
    verb: int = 0
    object: int = 0


def _threat_transition(weights: Weights, clause: _ClauseState, symbol: str) -> Arc:
    """Classify violence as a threat if the speaker states intent or incites self-harm.

    Violence against third parties matches only with stated intent, to avoid false positives such
    as "beat them" said of eggs.
    """
    match_type = None
    if clause.verb and symbol == REFLEXIVE:
        match_type = "threat"
    elif (clause.verb and symbol in (ADDRESSEE, OBJECT)) or (
        clause.object and symbol == VIOLENCE
    ):
        match_type = "threat" if clause.is_vowed else "violence"
    elif clause.verb and symbol == OTHERS and clause.is_vowed:
        match_type = "threat_to_others"
    if match_type:
        return Arc(
            clause._replace(verb=0, object=0), match_type, getattr(weights, match_type)
        )
    if symbol in (*BOUNDARY_SYMBOLS, ADDRESSEE):
        return Arc(_ClauseState(), symbol)
    next_state = _ClauseState(
        clause.is_own or symbol == SPEAKER,
        clause.is_vowed or symbol == VOW or (symbol == INTENT and clause.is_own),
        _remaining_scope(clause.verb, symbol, VIOLENCE, VIOLENCE_REACH),
        _remaining_scope(clause.object, symbol, OBJECT, OBJECT_REACH),
    )
    return Arc(next_state, symbol)


def _negation_transition(weights: Weights, left: int, symbol: str) -> Arc:
    if left and is_match(symbol):
        return Arc(left, f"{symbol} negated", weights.negated)
    if symbol in (INTENT, VOW, VIOLENCE, FILLER):
        return Arc(left, symbol)
    return Arc(_remaining_scope(left, symbol, NEGATION, NEGATION_REACH), symbol)


def _reported_speech_transition(
    weights: Weights, state: tuple[bool, bool, int], symbol: str
) -> Arc:
    """Discount matches in quotes, or after a non-first-person reporting verb in the sentence."""
    is_reported, is_quoted, speaker_scope = state
    if symbol == SENTENCE_END:
        return Arc((False, False, 0), symbol)
    next_state = (
        is_reported or (symbol == REPORT and not speaker_scope),
        is_quoted != (symbol == QUOTE),
        _remaining_scope(speaker_scope, symbol, SPEAKER, SPEAKER_REACH),
    )
    if is_match(symbol) and (is_reported or is_quoted):
        return Arc(next_state, f"{symbol} reported", weights.reported)
    return Arc(next_state, symbol)


def build_transducers(weights: Weights = Weights()) -> list[Transducer]:
    """Return the five transducers in composition order."""
    return [
        Transducer((False, 0), _target_transition),
        Transducer(None, functools.partial(_insult_transition, weights)),
        Transducer(_ClauseState(), functools.partial(_threat_transition, weights)),
        Transducer(0, functools.partial(_negation_transition, weights)),
        Transducer(
            (False, False, 0), functools.partial(_reported_speech_transition, weights)
        ),
    ]


@dataclass(frozen=True)
class Lexicon:
    """An insult lexicon of exact-match ``words`` and prefix-match ``stems``."""

    words: frozenset[str] = INSULTS
    stems: frozenset[str] = frozenset()

    def symbol(self, token: str) -> str:
        """Return the class symbol of a lower-case word or a punctuation mark."""
        if token in SYMBOLS:
            return SYMBOLS[token]
        if token in self.words or any(
            token[:length] in self.stems for length in STEM_LENGTHS
        ):
            return INSULT
        return WORD


class MatchResult(NamedTuple):
    """A text's word count, matched clause count, total match weight and list of matches."""

    n_words: int
    n_clauses: int
    evidence: float
    matches: list[str]


class ClauseMatcher:
    """Matches texts against the composed grammar using a single transition table."""

    def __init__(self, lexicon: Lexicon, weights: Weights = Weights()):
        self._table = functools.reduce(
            Transducer.compose, build_transducers(weights)
        ).tabulate(ALPHABET)
        self._symbols = Memo(
            lambda piece: "".join(map(lexicon.symbol, TOKEN_PATTERN.findall(piece)))
        )

    def symbols(self, text: str) -> str:
        """Convert a text to one symbol per token. Sentences and quotations never span lines."""
        normalized = text.lower().replace("’", "'").replace("n't", " not")
        pieces = normalized.replace("\n", f" {LINE_END} ").split()
        symbols = "".join(map(self._symbols.__getitem__, pieces))
        return QUOTATION_PATTERN.sub(_normalize_quotation, symbols).replace(
            LINE_END, SENTENCE_END
        )

    def read(self, text: str) -> MatchResult:
        """Match every clause of a text against the grammar."""
        symbols = self.symbols(text)
        matched_clauses = set()
        matches = []
        evidence = 0.0
        for sentence_index, sentence in enumerate(symbols.split(SENTENCE_END)):
            if INSULT in sentence or VIOLENCE in sentence:
                state, clause_index = 0, 0
                for symbol in sentence:
                    state, output, weight = self._table[state][symbol]
                    clause_index += output == CLAUSE_END
                    if is_match(output):
                        matched_clauses.add((sentence_index, clause_index))
                        matches.append(output)
                        evidence += weight
        n_words = len(symbols) - sum(map(symbols.count, PUNCTUATION))
        return MatchResult(n_words, len(matched_clauses), evidence, matches)


def _normalize_quotation(quotation: re.Match) -> str:
    """Quote each sentence of a closed quotation separately, or drop an unmatched opening quote."""
    quote = quotation[2]
    return SENTENCE_END.join(
        quote + part + quote for part in quotation[1].split(SENTENCE_END)
    )
