"""Candidate span generation and feature extraction for PII detection. All patterns run in linear time."""

from __future__ import annotations

import ipaddress
import re
from collections.abc import Iterator
from typing import NamedTuple

KINDS = ("email", "ip", "card", "phone", "ssn", "iban", "secret")


class Span(NamedTuple):
    """A text span with offsets in code points. ``end`` is exclusive."""

    kind: str
    start: int
    end: int


# Valid matches of these patterns are PII regardless of context. To avoid rescanning, the email pattern also consumes
# words that are not addresses, and the IP pattern only matches from the start of a number.
_HIGH_CONFIDENCE_PATTERNS = {
    "email": re.compile(r"[A-Za-z0-9._%+-]+(?:@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?"),
    "ip": re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}

# High-recall candidate patterns: obfuscated email addresses, IPv6 addresses, IBANs and sequences of digit groups.
_AT_SIGN_PATTERN = r"(?: ?@ ?| ?[\[({]at[\])}] ?| at )"
_DOT_PATTERN = r"(?:\.| ?[\[({]dot[\])}] ?| dot )"
_EMAIL_CANDIDATE_RE = re.compile(
    rf"(?<![\w.%+-])(?=([\w.%+-]{{1,64}}{_AT_SIGN_PATTERN}[\w-]{{1,63}}(?:{_DOT_PATTERN}[\w-]{{1,63}}){{1,4}}))",
    re.I,
)
_EMAIL_PREFILTER_PATTERN = r"@|[\[({](?i:at|dot)[\])}]| (?i:dot) "
_IPV6_CANDIDATE_RE = re.compile(
    r"(?<![\w:])[0-9A-Fa-f]{0,4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:])"
)
_IBAN_CANDIDATE_RE = re.compile(
    r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"
)
_DIGIT_GROUP_RE = re.compile(r"[+(]{0,2}[0-9]+\)?")
_DIGIT_COUNTS = {"phone": range(7, 16), "card": range(13, 20), "ssn": range(9, 10)}
_MAX_DIGIT_GROUPS = 7

# Prefixes of well-known API keys and JWTs.
_API_KEY_PREFIX_PATTERN = r"AKIA|AIza|gh[opsur]_|xox[abprs]-|[rs]k_live_|eyJ"
# Secret candidates: key-like strings with a digit or a known prefix, and assigned values that contain a digit.
_API_KEY_CANDIDATE_RE = re.compile(
    rf"(?<![\w+/-])(?=[A-Za-z_+/-]*[0-9]|{_API_KEY_PREFIX_PATTERN})[\w+/-]{{8,}}(?:\.[\w-]{{8,}}){{0,2}}(?:==?(?![\w\"']))?",
    re.A,
)
_ASSIGNED_VALUE_RE = re.compile(
    r"""[=:] ?["']?(?=[^\s"'<>0-9]{0,64}[0-9])([^\s"'<>]{5,}[^\s"'<>.,;])"""
)

# Every span contains a match of this pattern, so texts without a match can be skipped.
PREFILTER_PATTERN = (
    rf"[0-9]|:[0-9A-Fa-f]{{0,4}}:|{_EMAIL_PREFILTER_PATTERN}|{_API_KEY_PREFIX_PATTERN}"
)

# Context keywords for each PII kind and for non-PII numbers, in English, German, French and Spanish.
PII_KEYWORDS = {
    "email": ("email", "e-mail", "mail", "contact", "kontakt", "courriel", "correo"),
    "ip": ("ip", "ipv6", "host", "client", "server", "login"),
    "card": ("card", "visa", "mastercard", "amex", "karte", "carte", "tarjeta"),
    "phone": (
        "phone",
        "call",
        "tel",
        "fax",
        "mobile",
        "telefon",
        "téléphone",
        "teléfono",
        "móvil",
    ),
    "ssn": ("ssn", "social security number"),
    "iban": ("iban", "account", "konto", "compte", "cuenta"),
    "secret": (
        "password",
        "passwd",
        "pwd",
        "secret",
        "token",
        "key",
        "bearer",
        "passwort",
        "mot de passe",
        "clave",
    ),
}
NON_PII_KEYWORDS = (
    *(
        "order",
        "invoice",
        "isbn",
        "serial",
        "ticket",
        "version",
        "build",
        "total",
        "date",
        "time",
        "id",
        "ref",
    ),
    *(
        "commit",
        "checksum",
        "hash",
        "uuid",
        "bestellung",
        "rechnung",
        "commande",
        "facture",
        "pedido",
        "factura",
    ),
)
# Underscores also count as word boundaries, as in DB_PASSWORD.
_KEYWORD_PATTERNS = {
    kind: re.compile(rf"(?<![^\W_])(?:{'|'.join(keywords)})(?![^\W_])", re.I)
    for kind, keywords in {**PII_KEYWORDS, None: NON_PII_KEYWORDS}.items()
}
_CONTEXT_CHARS = 32
_PUNCTUATION_CHARS = " .-:@([+"


def find_strict_spans(text: str) -> list[Span]:
    """Return valid leftmost matches of the high-confidence patterns, by kind and start. Invalid ones aren't retried."""
    return [
        Span(kind, *match.span())
        for kind, pattern in _HIGH_CONFIDENCE_PATTERNS.items()
        if kind != "email" or "@" in text
        for match in pattern.finditer(text)
        if _is_valid_strict_match(kind, match[0])
    ]


def find_candidate_spans(text: str) -> Iterator[Span]:
    """Yield candidate spans, which may overlap: each window of digit groups can be a candidate for several kinds."""
    if re.search(_EMAIL_PREFILTER_PATTERN, text):
        emails = _EMAIL_CANDIDATE_RE.finditer(text)
        yield from (
            Span("email", *match.span(1))
            for match in emails
            if re.search(_EMAIL_PREFILTER_PATTERN, match[1])
        )
    if text.count(":") > 1:
        yield from (
            Span("ip", *match.span()) for match in _IPV6_CANDIDATE_RE.finditer(text)
        )
    yield from (
        Span("iban", *match.span()) for match in _IBAN_CANDIDATE_RE.finditer(text)
    )
    api_keys = _API_KEY_CANDIDATE_RE.finditer(text)
    assignments = _ASSIGNED_VALUE_RE.finditer(text)
    secret_bounds = {match.span() for match in api_keys} | {
        match.span(1) for match in assignments
    }
    yield from (Span("secret", *bounds) for bounds in sorted(secret_bounds))
    windows, previous_end = [], 0
    for group in _DIGIT_GROUP_RE.finditer(text):
        if (
            group.start() - previous_end > 1
            or text[previous_end : group.start()] not in " .-/"
        ):
            windows = []
        num_digits, previous_end = len(_extract_digits(group[0])), group.end()
        windows = [
            (start, count + num_digits)
            for start, count in [*windows, (group.start(), 0)]
        ]
        del windows[:-_MAX_DIGIT_GROUPS]
        for start, count in windows:
            end = group.end() - group[0].endswith(")")
            yield from (
                Span(kind, start, end)
                for kind, valid_counts in _DIGIT_COUNTS.items()
                if count in valid_counts
            )


def extract_span_features(text: str, span: Span) -> list[int]:
    """Return small integer features that describe a span's format and context."""
    value = text[span.start : span.end]
    before = text[max(0, span.start - _CONTEXT_CHARS) : span.start]
    after = text[span.end : span.end + 3]
    lengths = [len(group) for group in re.findall(r"[^\W_]+", value)] or [0]
    digits = _extract_digits(value)
    features = [
        *(span.kind == kind for kind in KINDS),
        *(value.count(char) for char in _PUNCTUATION_CHARS),
        *(len(value), len(digits), sum(map(str.isalpha, value)), int(digits[:1] or 10)),
        *(
            len(lengths),
            lengths[0],
            lengths[len(lengths) // 2],
            lengths[-1],
            min(lengths),
            max(lengths),
        ),
        _is_valid_candidate(span.kind, value),
        bool(re.search(r"(?:\w|[0-9]\)?[ .:/-]|[0-9]\))\Z", before[-3:])),
        bool(re.match(r"\w|\)?[ .,:/-]\(?[0-9]", after)),
        bool(re.search(r"""[=:] ?["']?\Z""", before[-3:])),
        bool(re.match(r"[!#$%&*?@]", after)),
        bool(_KEYWORD_PATTERNS[span.kind].search(before)),
        bool(_KEYWORD_PATTERNS[None].search(before)),
    ]
    return list(map(int, features))


def luhn_remainder(digits: str) -> int:
    """Return the Luhn checksum modulo 10, which is 0 for a valid card number."""
    return (
        sum(
            sum(divmod(int(digit) << (index % 2), 10))
            for index, digit in enumerate(reversed(digits))
        )
        % 10
    )


def iban_remainder(iban: str) -> int:
    """Return the mod-97 checksum, which is 1 for a valid IBAN."""
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
    )


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _is_valid_strict_match(kind: str, value: str) -> bool:
    if kind == "email":
        return "@" in value
    if kind == "ip":
        return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in value.split("."))
    digits = _extract_digits(value)
    return (
        8 <= len(digits) <= 15
        if kind == "phone"
        else 16 <= len(digits) <= 19 and not luhn_remainder(digits)
    )


def _is_valid_candidate(kind: str, value: str) -> bool:
    """Return whether a candidate has a valid checksum or, for kinds without one, a plausible format."""
    if kind == "ip":
        try:
            return not ipaddress.IPv6Address(value).is_reserved
        except ValueError:
            return False
    if kind == "card":
        return luhn_remainder(_extract_digits(value)) == 0
    if kind == "iban":
        return iban_remainder(value.replace(" ", "")) == 1
    format_patterns = {
        "email": r".*\W(?:com|net|org|edu|gov|info|[a-z]{2})",
        "phone": r"\(?[+0].*|(?:1\D)?\(?[2-9]\d\d\D{0,2}[2-9]\d\d\D?\d{4}",
        "ssn": r"(?!000|666|9)\d{3}([ -]?)(?!00)\d\d\1(?!0000)\d{4}",
        "secret": rf"(?-i:{_API_KEY_PREFIX_PATTERN})[\w.-]{{16,}}",
    }
    return bool(re.fullmatch(format_patterns[kind], value, re.I))
