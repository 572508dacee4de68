"""PII span extraction: base spans identified by format alone, and candidates for the classifier.

All patterns run in linear time, even on long texts or long digit sequences.
"""

import ipaddress
import re
from collections.abc import Iterator
from typing import NamedTuple

import regex

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "national_id", "iban", "secret")

# Prefilter: a text that does not match this pattern has no base spans or candidates.
TRIGGER = r"(?i)[0-9@]|at[\])]| dot "


class Span(NamedTuple):
    """A PII span with offsets in code points. ``end`` is exclusive."""

    kind: str
    start: int
    end: int

    def order(self) -> tuple[int, int, int]:
        return self.start, KINDS.index(self.kind), self.end


_BASE_PATTERNS = {
    "email": regex.compile(
        r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
    ),
    "ip": re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
_AT = r"(?:@| @ | ?[\[(]at[\])] ?| at (?=[\w-]{1,63} dot ))"
_DOT = r"(?:\.| ?[\[(]dot[\])] ?| dot )"
_CANDIDATE_PATTERNS = [
    ("email", rf"(?i)(?<![\w.%+-])[\w.%+-]++{_AT}[\w-]++(?:{_DOT}[\w-]++)++"),
    ("ip", r"(?<![0-9])[0-9]{1,3}(?:(?:\.|\[\.\])[0-9]{1,3}){3}(?![0-9])"),
    (
        "ip",
        r"(?i)(?<![\w:])(?=[a-f:]*+[0-9])[0-9a-f]{0,4}(?::[0-9a-f]{0,4}){2,7}(?<!:)(?!\w)",
    ),
    ("iban", r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?\b"),
    (
        "secret",
        r"(?a)(?<![\w+/-])(?=[\w+/-]*?[0-9])(?=[\w+/-]*?[A-Za-z])[\w+/-]{16,}+=*+",
    ),
]
_CANDIDATE_REGEXES = [
    (kind, re.compile(pattern)) for kind, pattern in _CANDIDATE_PATTERNS
]
_NUMBER_RUN = re.compile(r"[+(]?[0-9]++(?:[ ().-]{1,2}[0-9]++)*+")
_NUMBER_GROUP = re.compile(r"[+(]?([0-9]+)")
_DIGITS = re.compile(r"[0-9]+")
_DIGIT_COUNTS_BY_KIND = {
    "phone": range(7, 16),
    "card": range(13, 20),
    "national_id": range(9, 10),
}
_MAX_DIGIT_GROUPS = 6

_CONTEXT_CHARS = 40
_LETTERS = re.compile(r"[^\W\d_]+")
# Context keywords that indicate each PII kind, followed by those that suggest a false positive.
CUES = {
    "email": "email mail contact write correo courriel".split(),
    "ip": "ip address host client server".split(),
    "card": "card visa mastercard amex carte tarjeta karte".split(),
    "phone": "phone tel call mobile fax telefon téléphone teléfono".split(),
    "national_id": "ssn social security taxpayer".split(),
    "iban": "iban account konto compte cuenta".split(),
    "secret": "token key secret password passwd bearer".split(),
}
NON_PII_CUES = (
    "order invoice tracking serial isbn ref version release section commit sha checksum"
    " hash total timestamp population"
).split()


def find_base_spans(text: str) -> list[Span]:
    """Return the leftmost, non-overlapping matches of each base kind that pass validation."""
    spans = [
        Span(kind, *match.span())
        for kind, pattern in _BASE_PATTERNS.items()
        if kind != "email" or "@" in text
        for match in pattern.finditer(text)
        if _passes_base_validation(kind, match[0])
    ]
    return sorted(spans, key=Span.order)


def find_candidate_spans(text: str) -> Iterator[Span]:
    """Yield all candidate PII spans, including overlapping ones."""
    for kind, pattern in _CANDIDATE_REGEXES:
        yield from (Span(kind, *match.span()) for match in pattern.finditer(text))
    for number_run in _NUMBER_RUN.finditer(text):
        groups = list(_NUMBER_GROUP.finditer(text, *number_run.span()))
        for i, first_group in enumerate(groups):
            n_digits = 0
            for last_group in groups[i : i + _MAX_DIGIT_GROUPS]:
                n_digits += len(last_group[1])
                for kind, valid_lengths in _DIGIT_COUNTS_BY_KIND.items():
                    if n_digits in valid_lengths:
                        yield Span(kind, first_group.start(), last_group.end())


def features(text: str, span: Span) -> list[float]:
    """Extract format and context features for a candidate span."""
    value = text[span.start : span.end]
    left_context = text[max(0, span.start - _CONTEXT_CHARS) : span.start].rjust(2)
    right_context = text[span.end : span.end + 2].ljust(2)
    groups = _DIGITS.findall(value) or [""]
    sizes = [len(group) for group in groups]
    preceding_words = set(_LETTERS.findall(left_context.lower())[-2:])
    return [
        *(span.kind == kind for kind in KINDS),
        len(value),
        len(set(value)),
        sum(map(str.isupper, value)),
        *map(value.count, " .-:"),
        value.count("_") + value.count("/"),
        value.startswith("+"),
        value.count("("),
        value.count("(") != value.count(")"),
        int(groups[0][:1] or -1),
        groups[0][:2] in ("19", "20") and sizes[0] == 4,
        groups[-1][:2] in ("19", "20") and sizes[-1] == 4,
        *(
            sum(sizes),
            len(sizes),
            sizes[0],
            sizes[len(sizes) // 2],
            sizes[-1],
            max(sizes),
        ),
        _is_well_formed(span.kind, value),
        _adjacency_score(left_context[-1], left_context[-2]),
        _adjacency_score(right_context[0], right_context[1]),
        not preceding_words.isdisjoint(CUES[span.kind]),
        not preceding_words.isdisjoint(NON_PII_CUES),
        any(symbol in left_context[-2:] + right_context for symbol in "$€£"),
    ]


def luhn_remainder(digits: str) -> int:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10


def iban_remainder(iban: str) -> int:
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


def _passes_base_validation(kind: str, value: str) -> bool:
    groups = _DIGITS.findall(value)
    digits = "".join(groups)
    match kind:
        case "ip":
            return all(int(group.lstrip("0")[:4] or 0) <= 255 for group in groups)
        case "card":
            return 14 <= len(digits) <= 19 and luhn_remainder(digits) == 0
        case "phone":
            return 10 <= len(digits) <= 15
    return True


def _is_well_formed(kind: str, value: str) -> bool:
    if kind == "iban":
        return iban_remainder(value.replace(" ", "")) == 1
    if kind == "email":
        return value[-2:].isalpha()
    if kind == "ip" and ":" in value:
        try:
            return bool(ipaddress.IPv6Address(value))
        except ValueError:
            return False
    return _passes_base_validation(kind, value)


def _adjacency_score(adjacent_char: str, outer_char: str) -> int:
    """Score a span boundary: 2 if inside a word or number, 1 if next to a number, otherwise 0."""
    continues_number = outer_char.isdigit() or outer_char in "()"
    if adjacent_char.isalnum() or (adjacent_char in ".-,/:" and continues_number):
        return 2
    return int(adjacent_char in " ()" and continues_number)
