"""Rule-based PII matching, high-recall candidate generation and feature extraction for the span classifier."""

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

RULE_BASED_KINDS = ("email", "ip", "card", "phone")
PII_KINDS = (*RULE_BASED_KINDS, "national_id", "iban", "secret")
SPANS_TYPE = "array<struct<kind: string, start: int, end: int>>"
_CONTEXT_CHARACTERS = 40
_CONTEXT_WORDS = 4


class Span(NamedTuple):
    """A text span with offsets in code points and an exclusive end."""

    kind: str
    start: int
    end: int

    def order(self) -> tuple[int, int, int]:
        """Return the sort key: start, then kind in PII_KINDS order, then end."""
        return self.start, PII_KINDS.index(self.kind), self.end


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def luhn_remainder(digits: str) -> int:
    """Return the Luhn checksum modulo 10, which is 0 if the card number's check digit is valid."""
    return (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
    )


def iban_remainder(value: str) -> int:
    """Return the IBAN checksum modulo 97, which is 1 if the check digits are valid."""
    compact = value.replace(" ", "")
    return (
        int("".join(str(int(character, 36)) for character in compact[4:] + compact[:4]))
        % 97
    )


_IPV4_OCTET_PATTERN = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_VALIDATORS = {
    "email": lambda value: "@" in value,
    "ip": lambda value: re.fullmatch(
        rf"{_IPV4_OCTET_PATTERN}(?:\.{_IPV4_OCTET_PATTERN}){{3}}", value
    )
    or value.count(":") == 7
    or "::" in value,
    "card": lambda value: 12 <= len(_extract_digits(value)) <= 19
    and luhn_remainder(_extract_digits(value)) == 0,
    "phone": lambda value: 9 <= len(_extract_digits(value)) <= 15,
    "national_id": lambda value: not value.startswith(("000", "666", "9")),
    "iban": lambda value: iban_remainder(value) == 1,
    "secret": lambda value: len(set(value)) >= 10,
}

# Matches that pass validation are always reported. The email pattern also consumes runs with no domain, and the IP
# pattern only matches at the start of a number. Both avoid rescanning a long run from each of its characters.
_RULE_BASED_PATTERNS = {
    "email": re.compile(r"[A-Za-z0-9._%+-]+(?:@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?"),
    "ip": re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}

_AT_PATTERN = r"(?: ?@ ?| ?[\[({]at[\])}] ?| at )"
_DOT_PATTERN = r"(?:\.| ?[\[({]dot[\])}] ?| dot )"
_CANDIDATE_PATTERNS = [
    (
        "email",
        re.compile(
            rf"(?i)(?<![\w.%+-])[\w.%+-]{{1,64}}+{_AT_PATTERN}[\w-]{{1,63}}(?:{_DOT_PATTERN}[\w-]{{2,63}}){{1,5}}"
        ),
    ),
    ("ip", re.compile(r"(?<![\w.])[0-9]{1,3}(?:(?:\.|\[\.\])[0-9]{1,3}){3}(?!\w)")),
    (
        "ip",
        re.compile(r"(?i)(?<![\w:])[0-9a-f]{1,4}(?:::?[0-9a-f]{1,4}){2,7}(?![\w:])"),
    ),
    ("card", re.compile(r"(?<![0-9])[0-9]{4}(?:[ .-]?[0-9]{4}){3}(?![0-9])")),
    ("card", re.compile(r"(?<![0-9])[0-9]{4}[ .-]?[0-9]{6}[ .-]?[0-9]{5}(?![0-9])")),
    (
        "phone",
        re.compile(
            r"(?<![\w+])(?:\+[0-9]{1,3}[ .-]?)?\(?[0-9]{3}\)?[ .-]?[0-9]{3}[ .-]?[0-9]{3,4}(?!\w)"
        ),
    ),
    (
        "phone",
        re.compile(r"(?<![\w+])\(?\+?[0-9]{1,5}\)?(?:[ ./-][0-9]{2,8}){1,5}(?!\w)"),
    ),
    (
        "national_id",
        re.compile(
            r"(?<![\w-])(?:[0-9]{3}[ -][0-9]{2}[ -][0-9]{4}|[0-9]{8}-?[A-Z])(?![\w-])"
        ),
    ),
    (
        "iban",
        re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?\b"),
    ),
    (
        "secret",
        re.compile(r"(?a)(?<![\w-])(?=[\w-]*?[0-9])(?=[\w-]*?[A-Za-z])[\w-]{20,}"),
    ),
]

# Every pattern above requires one of these and none spans a line break, so lines without a match can be skipped.
PREFILTER_PATTERN = (
    r"(?i)[0-9@]|[\[({ ]dot[\])} ]|[\[({]at[\])}]| at [^ .]+\.[^ .]|:[a-f]{1,4}::?[a-f]"
)

# Keywords that indicate each PII kind or, under "harmless", a non-sensitive number or code.
CONTEXT_KEYWORDS = {
    "email": ("email", "mail", "contact", "write", "reach", "correo", "courriel"),
    "ip": ("ip", "address", "host", "client", "login", "server"),
    "card": (
        "card",
        "visa",
        "mastercard",
        "amex",
        "credit",
        "tarjeta",
        "carte",
        "karte",
    ),
    "phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "fax",
        "whatsapp",
        "teléfono",
        "téléphone",
        "telefon",
    ),
    "national_id": ("ssn", "social", "taxpayer", "dni", "nif"),
    "iban": ("iban", "account", "transfer", "cuenta", "compte", "konto"),
    "secret": ("token", "key", "secret", "password", "bearer", "apikey"),
    "harmless": (
        "order",
        "invoice",
        "isbn",
        "version",
        "serial",
        "commit",
        "checksum",
        "total",
        "ref",
        "item",
        "date",
    ),
}
FEATURE_COUNT = len(PII_KINDS) + 19


def certain_spans(line: str) -> Iterator[Span]:
    """Yield the leftmost non-overlapping rule-based matches of each kind, dropping those that fail validation."""
    for kind, pattern in _RULE_BASED_PATTERNS.items():
        if kind != "email" or "@" in line:
            yield from (
                Span(kind, *match.span())
                for match in pattern.finditer(line)
                if _VALIDATORS[kind](match[0])
            )


def find_candidate_spans(line: str) -> list[Span]:
    """Return the distinct spans matched by any candidate pattern, sorted. Candidates may overlap."""
    spans = {
        Span(kind, *match.span())
        for kind, pattern in _CANDIDATE_PATTERNS
        for match in pattern.finditer(line)
    }
    return sorted(spans, key=Span.order)


def _keyword_proximity(keywords: Sequence[str], words: Sequence[str]) -> int:
    return max(
        (
            _CONTEXT_WORDS - distance
            for distance, word in enumerate(words)
            if word in keywords
        ),
        default=0,
    )


def _extract_span_features(line: str, span: Span) -> list[float]:
    value = line[span.start : span.end]
    left_context = line[max(span.start - _CONTEXT_CHARACTERS, 0) : span.start].lower()
    right_context = line[span.end : span.end + _CONTEXT_CHARACTERS].lower()
    preceding_words = re.findall(r"[^\W\d_]+", left_context)[::-1][:_CONTEXT_WORDS]
    digit_group_lengths = [len(group) for group in re.findall("[0-9]+", value)] or [0]
    return [
        *(span.kind == kind for kind in PII_KINDS),
        bool(_VALIDATORS[span.kind](value)),
        len(value),
        sum(digit_group_lengths),
        len(digit_group_lengths),
        digit_group_lengths[0],
        digit_group_lengths[-1],
        int(_extract_digits(value)[:1] or -1),
        sum(map(str.isupper, value)),
        *map(value.count, " .-"),
        any(char in value for char in "([{+"),
        " dot " in value.lower(),
        bool(re.search(r"(?i)\b(?:com|org|net|edu|gov|io|es|fr|de|uk)$", value)),
        _keyword_proximity(CONTEXT_KEYWORDS[span.kind], preceding_words),
        _keyword_proximity(CONTEXT_KEYWORDS["harmless"], preceding_words),
        left_context.rstrip(" \"'").endswith(("=", ":")),
        left_context.rstrip(" .-)")[-1:].isdigit(),
        right_context.lstrip(" .-(")[:1].isdigit(),
    ]


def build_feature_matrix(candidates: Sequence[tuple[str, Span]]) -> np.ndarray:
    """Build one feature row per (line, span) pair, describing the span's kind, format and context."""
    return np.array(
        [_extract_span_features(*candidate) for candidate in candidates], np.float32
    ).reshape(-1, FEATURE_COUNT)
