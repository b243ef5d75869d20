"""Fixed patterns for personal data with an exact form: addresses, card and phone numbers.

Each finder returns non-overlapping matches from left to right as (start, end), in characters. A match
that fails its check is dropped as a whole. All take time in proportion to the text.
"""

from __future__ import annotations

import re

KINDS = ("email", "ip", "card", "phone")

LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]+\Z")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match can only begin where a run of digits does, which the look-behind says at once.
DOTTED = re.compile(r"(?<![0-9])([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
DIGIT_GROUPS = re.compile(r"[0-9]+(?:[ -][0-9]+)*")
PLUS_NUMBER = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
LOCAL_CHARACTERS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")


def passes_luhn(digits: str) -> bool:
    doubled = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)
    return (sum(map(int, digits[-1::-2])) + sum(doubled[int(d)] for d in digits[-2::-2])) % 10 == 0


def is_octet(number: str) -> bool:
    short = number.lstrip("0")
    return len(short) <= 3 and int(short or "0") <= 255


def digits_of(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def emails(text: str) -> list[tuple[int, int]]:
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL_CHARACTERS:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            free = domain.end()
            found.append((start, free))
        else:
            free = at + 1
        at = text.find("@", free)
    return found


def ips(text: str) -> list[tuple[int, int]]:
    return [m.span() for m in DOTTED.finditer(text) if all(map(is_octet, m.groups()))]


def digit_groups(text: str) -> list[tuple[int, int, str]]:
    """Runs of digits joined by single blanks or hyphens, with their digits."""
    return [(*m.span(), digits_of(m.group())) for m in DIGIT_GROUPS.finditer(text)]


def cards(groups: list[tuple[int, int, str]]) -> list[tuple[int, int]]:
    return [(a, b) for a, b, digits in groups if 12 <= len(digits) <= 19 and passes_luhn(digits)]


def phones(text: str) -> list[tuple[int, int]]:
    if "+" not in text:
        return []
    return [m.span() for m in PLUS_NUMBER.finditer(text) if 9 <= len(digits_of(m.group())) <= 15]


def find_all(text: str, groups: list[tuple[int, int, str]] | None = None) -> list[tuple[int, str, int]]:
    """(start, kind, end) of every match, by start and then by order of ``KINDS``."""
    groups = digit_groups(text) if groups is None else groups
    found = [(a, k, b) for k, spans in enumerate((emails(text), ips(text) if groups else [], cards(groups), phones(text))) for a, b in spans]
    return [(a, KINDS[k], b) for a, k, b in sorted(found)]
