"""Find PII mentions and word spans in a single text. Offsets are in code points."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import regex
import xxhash

from leadloom.llm.words import PUNCTUATION

# Regex for each kind of PII. If a run of characters fails to match, no later start within it can
# match either, so (*SKIP) keeps the search linear without changing the results.
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]++(*SKIP)\.[0-9]+\.[0-9]+\.[0-9]+",
    "card": r"[0-9](?:[ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}

# Caller-supplied protected names and terms that reveal an entity are ordered after the built-in kinds.
NAME, TERM = "name", "term"
KINDS = (*PATTERNS, NAME, TERM)

# Cheap JVM-side prefilter that matches every text containing a valid match of `PATTERNS`.
_PREFILTER_PATTERN = r"[@+.0-9](?:(?<=@)[A-Za-z0-9-]|(?<=\+)[0-9]|(?<=\.)[0-9]++\.[0-9]++\.[0-9]|(?<=[0-9])(?:[ -]?[0-9]){11})"

_WORD = regex.compile(r"[^\x20\x09-\x0D]+")
_NOT_DIGITS = regex.compile("[^0-9]+")

# The Luhn checksum doubles every second digit and sums the digits of the product.
_LUHN_DOUBLED_DIGITS = str.maketrans("0123456789", "0246813579")


class Mention(NamedTuple):
    """An occurrence of PII in a text. `entity` is a hash of its kind and normalised value."""

    kind: str
    start: int
    end: int
    entity: int


def build_prefilter_pattern(names: Sequence[str]) -> str:
    """Build a Java regex that matches every text containing a mention. False positives are possible."""
    return "|".join(
        [_PREFILTER_PATTERN, *(f"(?iu:{regex.escape(name)})" for name in names)]
    )


class MentionFinder:
    """Finds the built-in kinds of PII and caller-supplied protected `names`."""

    def __init__(self, names: Sequence[str]):
        self.patterns = {
            kind: regex.compile(pattern) for kind, pattern in PATTERNS.items()
        }
        if names:
            self.patterns[NAME] = regex.compile(
                r"(?i)(?<!\w)\L<names>(?!\w)", names=names
            )

    def mentions(self, text: str) -> Iterator[Mention]:
        """Yield the leftmost non-overlapping matches of each kind, skipping those that fail validation."""
        for kind, pattern in self.patterns.items():
            for match in pattern.finditer(text):
                if value := _validate_and_normalize(kind, match[0]):
                    yield Mention(
                        kind,
                        *match.span(),
                        xxhash.xxh64_intdigest(f"{kind}:{value}") >> 1,
                    )


def mask_mentions(text: str, mentions: Iterable[Mention]) -> str:
    """Replace mentions with spaces, preserving offsets. Each masked mention acts as a word boundary."""
    parts, cursor = [], 0
    for _, start, end, _ in sorted(mentions, key=lambda mention: mention.start):
        parts += text[cursor:start], " " * (end - max(start, cursor))
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def iter_word_spans(text: str) -> Iterator[tuple[int, int]]:
    """Yield the start and end offsets of each word, excluding surrounding punctuation."""
    for match in _WORD.finditer(text):
        if word := match[0].strip(PUNCTUATION):
            start = text.index(word, match.start())
            yield start, start + len(word)


def _validate_and_normalize(kind: str, raw_value: str) -> str | None:
    """Return the canonical form of a match, or None if it is invalid for its kind."""
    if kind == "ip":
        octets = [octet.lstrip("0") for octet in raw_value.split(".")]
        return (
            ".".join(octets)
            if all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)
            else None
        )
    if kind not in ("card", "phone"):
        return raw_value.lower()
    digits = _NOT_DIGITS.sub("", raw_value)
    if kind == "phone":
        return digits if 9 <= len(digits) <= 15 else None
    checksum = sum(
        map(int, digits[::-2] + digits[-2::-2].translate(_LUHN_DOUBLED_DIGITS))
    )
    return digits if 12 <= len(digits) <= 19 and checksum % 10 == 0 else None
