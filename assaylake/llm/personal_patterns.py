"""Regex patterns, data augmentation and hard negative generation for PII detection."""

from __future__ import annotations

import re
from collections.abc import Iterator
from random import Random
from typing import NamedTuple

KINDS = ("email", "ip", "card", "phone")

# The lookbehinds only skip start positions that cannot match, keeping the search linear on long character runs.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_NEXT_EMAIL = re.compile(rf"(?<![A-Za-z0-9._%+-]){_EMAIL.pattern}")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Loose format checks that spans predicted by the tagger must pass.
_PLAUSIBILITY_PATTERNS = {
    "email": re.compile(r"\S+(?:@| ?[\[(]at[\])] ?)\S+\.\w+"),
    "ip": re.compile(r"(?:(?:25[0-5]|2[0-4]\d|[01]?\d?\d)(?:\.|\[\.\]|$)){4}"),
    "card": re.compile(r"\d(?:[ .-]?\d){14,18}"),
    # An unformatted number under ten digits is indistinguishable from an order number or an amount.
    "phone": re.compile(r"(?!\d{7,9}$)[+(]?\d(?:[ ().-]{0,2}\d){6,14}"),
}

# Non-PII strings that resemble PII. Placeholders: 9 is a digit, x a hexadecimal digit and w a word.
_HARD_NEGATIVE_TEMPLATES = (
    *("9" * n for n in range(1, 14)),
    *(
        "9999-99-99",
        "99.99.9999",
        "99/99/9999",
        "99:99",
        "9999-99-99 99:99:99",
        "9999-9999",
        "(9999)",
        "99 99",
    ),
    *(
        "9.9",
        "9.9.9",
        "v9.99.9",
        "9.999999",
        "$9,999.99",
        "9,999,999",
        "+9.9%",
        "-99",
        "999 999",
        "w-9",
        "w99",
    ),
    *(
        "x" * 8,
        "x" * 32,
        f'"{"x" * 40}"',
        "@w",
        "w @ w",
        "w at w",
        "w.w",
        "w.w.com",
        "http://w.org/w",
        "(w)",
        "[w]",
    ),
)


class Span(NamedTuple):
    """A PII span with offsets in code points; ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def find_pattern_spans(text: str, check_digit: bool = True) -> list[Span]:
    """Return the leftmost non-overlapping matches of each kind that pass validation, sorted by kind and start.

    IP octets must be at most 255 and phone numbers must have 8 to 15 digits. Card numbers must have
    16 to 19 digits and, if ``check_digit`` is set, pass the Luhn check.
    """

    def is_valid_card(value: str) -> bool:
        return 16 <= len(_extract_digits(value)) <= 19 and (
            not check_digit or _passes_luhn(_extract_digits(value))
        )

    matches = {
        "email": _find_emails(text),
        "ip": (
            match
            for match in _IP.finditer(text)
            if all(map(_is_octet, match[0].split(".")))
        ),
        "card": (match for match in _CARD.finditer(text) if is_valid_card(match[0])),
        "phone": (
            match
            for match in _PHONE.finditer(text)
            if 8 <= len(_extract_digits(match[0])) <= 15
        ),
    }
    return [Span(kind, *match.span()) for kind in KINDS for match in matches[kind]]


def is_plausible(text: str, span: Span) -> bool:
    """Check that a span loosely matches its kind's format and has no adjacent alphanumeric characters."""
    adjacent_chars = text[span.start - 1 : span.start] + text[span.end : span.end + 1]
    return not any(map(str.isalnum, adjacent_chars)) and bool(
        _PLAUSIBILITY_PATTERNS[span.kind].fullmatch(text[span.start : span.end])
    )


def augment_value(kind: str, value: str, rng: Random) -> str:
    """Return a random format variant of a value, often one that the strict regexes miss."""
    if kind == "email":
        shortened = re.sub(r"\.?[0-9]+", "", value) if rng.random() < 0.5 else value
        return shortened.replace("@", rng.choice(["@", "@", " [at] ", "(at)"]))
    if kind == "ip":
        return rng.choice([".", ".", "[.]"]).join(
            "9" * rng.randint(1, 3) for _ in range(4)
        )
    if kind == "card":
        return rng.choice(" -.").join(re.findall(".{1,4}", _extract_digits(value)))
    national_number = re.sub(r"^\+[0-9]{1,3}[ .-]", "", value)
    return rng.choice(
        [national_number, rng.choice(" -.").join(re.findall("[0-9]+", national_number))]
    )


def generate_hard_negative(words: list[str], rng: Random) -> str:
    """Generate a non-PII string that resembles PII, such as a date, version, amount, hash or URL."""
    substitutions = {"x": "0123456789abcdef", "w": words}
    return "".join(
        rng.choice(substitutions.get(symbol, symbol))
        for symbol in rng.choice(_HARD_NEGATIVE_TEMPLATES)
    )


def _find_emails(text: str) -> Iterator[re.Match[str]]:
    end = 0
    while text.find("@", end) >= 0 and (
        match := _EMAIL.match(text, end) or _NEXT_EMAIL.search(text, end)
    ):
        yield match
        end = match.end()


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _is_octet(part: str) -> bool:
    return len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255


def _passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0
