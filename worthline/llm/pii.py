"""Anchor-based detection and redaction of personally identifiable information (PII).

A single Aho-Corasick pass finds anchors, the characters and keywords that identifiers require:
at-signs, digits, schemes such as ``tel:`` and context keywords such as ``IBAN``. A small parser for
each kind of PII then finds the boundaries around its anchor and validates the match. Ordinary prose
is therefore never parsed, and no parser rescans text that it has already matched.
"""

import functools
import ipaddress
import re
import string
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import ahocorasick
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from worthline.llm.columns import (
    as_string,
    map_texts,
    unique_column_name,
    text_or_empty,
)
from worthline.llm.spans import redact

SPANS_TYPE = "array<struct<kind: string, start: int, end: int>>"

ALPHANUMERIC = string.ascii_letters + string.digits
# Optional text between a context keyword and its value, as in "account no.: 123".
CUE_SUFFIX_PATTERN = r"(?i: (?:number|no\.?|is)){0,2}[ :#=]{0,4}"
# Common suffixes of English street names.
STREET_SUFFIXES = ("Street", "Avenue", "Road", "Boulevard", "Lane", "Drive")


@dataclass(frozen=True)
class Parser:
    """A parser that matches one kind of identifier around any of its ``anchors``.

    If ``is_cue`` is set, the anchor is a context keyword and matching starts after it. Otherwise
    matching starts at the anchor, extended left over any ``leading`` characters. Group 1 of the
    ``shape`` regex captures the identifier.
    """

    kind: str
    anchors: Sequence[str]
    shape: re.Pattern
    is_valid: Callable[[str], bool] = bool
    leading: str = ""
    is_cue: bool = False

    def expand(
        self, text: str, start: int, end: int, min_start: int
    ) -> re.Match | None:
        """Match around the anchor at ``start:end``, starting no earlier than ``min_start``."""
        if self.is_cue:
            return (
                None
                if text[start - 1 : start].isalpha()
                else self.shape.match(text, end)
            )
        while start > min_start and text[start - 1] in self.leading:
            start -= 1
        return self.shape.match(text, start)


class TrailingCueParser(Parser):
    """A parser for identifiers that end with their anchor, such as "Street" in an address."""

    LONGEST = 100

    def expand(
        self, text: str, start: int, end: int, min_start: int
    ) -> re.Match | None:
        if text[end : end + 1].isalpha():
            return None
        return self.shape.search(text, max(min_start, end - self.LONGEST), end)


def _extract_digits(value: str) -> list[int]:
    return [int(character) for character in value if character in string.digits]


def _is_ipv4(value: str) -> bool:
    octets = [octet.lstrip("0") for octet in value.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_ipv6(value: str) -> bool:
    try:
        return ipaddress.IPv6Address(value) in ipaddress.IPv6Network("2000::/3")
    except ValueError:
        return False


def _is_card(value: str) -> bool:
    """Return whether ``value`` has 14 to 19 digits and a valid Luhn checksum."""
    digits = _extract_digits(value)
    doubled_sum = sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return 14 <= len(digits) <= 19 and (sum(digits[::-2]) + doubled_sum) % 10 == 0


def _is_iban(value: str) -> bool:
    """Return whether ``value`` meets the IBAN minimum length and the ISO 13616 mod-97 check."""
    compact = value.replace(" ", "")
    number = "".join(str(int(character, 36)) for character in compact[4:] + compact[:4])
    return len(compact) >= 15 and int(number) % 97 == 1


# Identifiers detected by their format alone.
BASE_PARSERS = (
    Parser(
        "email",
        "@",
        re.compile(r"([A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)"),
        leading=ALPHANUMERIC + "._%+-",
    ),
    Parser(
        "ip",
        [f".{digit}" for digit in string.digits],
        re.compile(r"([0-9]++(?:\.[0-9]++){3})"),
        _is_ipv4,
        leading=string.digits,
    ),
    Parser("card", string.digits, re.compile(r"([0-9](?:[ -]?[0-9])++)"), _is_card),
    Parser(
        "phone",
        "+",
        re.compile(r"(\+[0-9][ ().0-9-]+[0-9])"),
        lambda value: 10 <= len(_extract_digits(value)) <= 15,
    ),
)
# Identifiers detected from context, such as a URL scheme or an adjacent keyword.
CUED_PARSERS = (
    Parser("url_login", ["://"], re.compile(r"://([^\s/@]++)@")),
    Parser("handle", "@", re.compile(r"(?<![^ (])(@[A-Za-z_]\w{2,29})(?![\w(@]|\.\w)")),
    Parser(
        "ipv6",
        [f"{digit}:" for digit in string.hexdigits],
        re.compile(r"(?<![\w:])([0-9A-Fa-f]{4}(?::[0-9A-Fa-f]{0,4}){2,7})(?![\w:])"),
        _is_ipv6,
        leading=string.hexdigits,
    ),
    Parser(
        "local_phone",
        ["tel", "telephone", "phone", "mobile", "fax", "sms"],
        re.compile(rf"\.?{CUE_SUFFIX_PATTERN}(\(?[0-9][ ().0-9-]+[0-9])"),
        lambda value: 7 <= len(_extract_digits(value)) <= 15,
        is_cue=True,
    ),
    Parser(
        "iban",
        ["iban"],
        re.compile(
            CUE_SUFFIX_PATTERN
            + r"([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)\b"
        ),
        _is_iban,
        is_cue=True,
    ),
    Parser(
        "account",
        ["account", "acct"],
        re.compile(CUE_SUFFIX_PATTERN + r"([0-9](?:-?[0-9]){6,16})\b"),
        is_cue=True,
    ),
    Parser(
        "social_security",
        ["ssn", "social security"],
        re.compile(
            CUE_SUFFIX_PATTERN
            + r"((?!000|666|9)[0-9]{3}-?(?!00)[0-9]{2}-?(?!0000)[0-9]{4})\b"
        ),
        is_cue=True,
    ),
    TrailingCueParser(
        "street_address",
        [f" {suffix}" for suffix in STREET_SUFFIXES],
        re.compile(r"\b([0-9]{1,5}[A-Z]?(?: [A-Z][A-Za-z]{1,20}){2,4})\Z"),
    ),
)
PARSERS = BASE_PARSERS + CUED_PARSERS
BASE_KINDS = tuple(parser.kind for parser in BASE_PARSERS)
KINDS = tuple(parser.kind for parser in PARSERS)


def find_personal_data(docs: DataFrame, output: str = "spans") -> DataFrame:
    """Add the column ``output`` with the (kind, start, end) PII spans in ``text``, sorted by start.

    Spans of the same kind are leftmost and non-overlapping; spans of different kinds may overlap.
    A match that fails validation is skipped entirely. Null or empty text has no spans, and long
    text is scanned without truncation.
    """
    spans = map_texts(
        text_or_empty(), lambda text: personal_spans(as_string(text)), SPANS_TYPE
    )
    return docs.withColumn(output, spans)


def redact_personal_data(docs: DataFrame, placeholder: str = "<PII>") -> DataFrame:
    """Replace PII in the ``text`` column with ``placeholder``. Null text stays null."""
    temp_col = unique_column_name(docs, "spans")
    redacted = redact(
        col("text"), col(temp_col)["start"], col(temp_col)["end"], placeholder
    )
    return (
        find_personal_data(docs, temp_col).withColumn("text", redacted).drop(temp_col)
    )


def personal_spans(text: str) -> list[tuple[str, int, int]]:
    """Return the (kind, start, end) PII spans in a single text, sorted by start."""
    spans = []
    last_match_ends = [0] * len(PARSERS)
    for last_char_idx, (
        anchor_length,
        parser_indices,
    ) in _build_anchor_automaton().iter(text):
        start = last_char_idx + 1 - anchor_length
        for parser_idx in parser_indices:
            parser = PARSERS[parser_idx]
            cursor = last_match_ends[parser_idx]
            if start >= cursor and (
                match := parser.expand(text, start, last_char_idx + 1, cursor)
            ):
                last_match_ends[parser_idx] = match.end()
                if parser.is_valid(match[1]):
                    spans.append((match.start(1), parser_idx, match.end(1)))
    return [(KINDS[parser_idx], start, end) for start, parser_idx, end in sorted(spans)]


@functools.cache
def _build_anchor_automaton() -> ahocorasick.Automaton:
    """Build an automaton mapping each anchor's case variants to their length and parser indices."""
    parsers_by_variant = defaultdict(set)
    for parser_idx, parser in enumerate(PARSERS):
        for anchor in parser.anchors:
            for variant in (
                anchor,
                anchor.upper(),
                anchor.title(),
                anchor.capitalize(),
            ):
                parsers_by_variant[variant].add(parser_idx)
    automaton = ahocorasick.Automaton()
    for variant, parser_indices in parsers_by_variant.items():
        automaton.add_word(variant, (len(variant), sorted(parser_indices)))
    automaton.make_automaton()
    return automaton
