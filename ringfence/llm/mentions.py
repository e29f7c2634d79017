"""Detect potential PII in a single text: fixed-format entities, and other identifiers along with their context."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate, pairwise
from operator import itemgetter
from typing import NamedTuple

import regex

from ringfence.llm.contexts import extract_context_patterns

IDENTIFIER = "identifier"
LOOKALIKE = "lookalike"
SECRET = "secret"
MENTION_PREFILTER_PATTERN = "[0-9@]"

# Patterns for the seed entities. The lookbehinds do not affect the matches; they stop the regex engine from retrying
# at every character of a long run.
SEED_PATTERNS = {
    "email": regex.compile(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
    ),
    "ip": regex.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"),
    "card": regex.compile(r"[0-9](?:[ -]?[0-9])++"),
    "phone": regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
ENTITY_KINDS = (*SEED_PATTERNS, IDENTIFIER)

_TOKEN_SUFFIX_PATTERN = regex.compile(r"[0-9][\p{L}0-9]*+(?:[-_./][\p{L}0-9]++)*+")
_TOKEN_PREFIX_PATTERN = regex.compile(r"(?r)(?:\p{L}++[-_./]?)*+")
# A card-length number that is not a seed entity must have failed the Luhn check.
_CARD_LENGTH_PATTERN = regex.compile(r"[0-9](?:-?[0-9]){11,18}")
# Decimals, version numbers, dates and year ranges are not PII.
_NON_PII_PATTERN = regex.compile(
    r"v?\d+(?:\.\d+)+|\d{4}[-/]\d\d?[-/]\d\d?(?:T\d\d)?|\d\d?[-/]\d\d?[-/]\d{2,4}|\d{4}-\d{4}"
)
# A long alphanumeric key, and the assignment operator and opening quote that precede it.
_KEY = regex.compile(r"(?![0-9]++$)[A-Za-z0-9]{32,}+")
_ASSIGNMENT = regex.compile(r"""(?r)[=:] *+["']""")


class Mention(NamedTuple):
    """A span in code points, with its value and the lexical patterns that its context matches.

    The ``value`` of a digits-only identifier includes those patterns, because the same digits may be an unrelated
    number in another context. ``masked_bytes`` is the UTF-8 byte range covering a group of overlapping mentions; it is
    set on the first mention in the group and is None for the rest.
    """

    kind: str
    start: int
    end: int
    value: str
    patterns: list[str]
    masked_bytes: tuple[int, int] | None


def find_mentions(text: str) -> Iterator[Mention]:
    """Yield, in order, the seed entities in ``text`` and the identifier-like tokens that do not overlap them."""
    span_groups = _group_overlapping_spans(text)
    segments = _split_around_mentions(text, span_groups)
    byte_ends = list(accumulate(len(segment.encode()) for segment in segments))
    for i, group in enumerate(span_groups):
        patterns = extract_context_patterns(segments[2 * i], segments[2 * i + 2])
        masked_bytes = tuple(byte_ends[2 * i : 2 * i + 2])
        for start, end, kind in group:
            value = text[start:end]
            if kind == IDENTIFIER and value.isdigit():
                value = "|".join([value, *patterns])
            yield Mention(kind, start, end, value, patterns, masked_bytes)
            masked_bytes = None


def without_mentions(text: str) -> str:
    """Return ``text`` with each mention replaced by a newline."""
    return "\n".join(_split_around_mentions(text, _group_overlapping_spans(text))[::2])


def _group_overlapping_spans(text: str) -> list[list[tuple[int, int, str]]]:
    """Return the ``(start, end, kind)`` span of every mention, with overlapping spans grouped together."""
    seed_spans = sorted(_find_seed_spans(text), key=itemgetter(0))
    starts = [start for start, _, _ in seed_spans]
    max_ends = [0, *accumulate((end for _, end, _ in seed_spans), max)]
    identifier_spans = (
        span
        for span in _find_identifier_spans(text)
        if max_ends[bisect_left(starts, span[1])] <= span[0]
    )
    span_groups, group_end = [], 0
    for span in sorted((*seed_spans, *identifier_spans), key=itemgetter(0)):
        if span[0] >= group_end:
            span_groups.append([])
        span_groups[-1].append(span)
        group_end = max(group_end, span[1])
    return span_groups


def _split_around_mentions(
    text: str, span_groups: list[list[tuple[int, int, str]]]
) -> list[str]:
    """Split ``text`` into alternating plain-text and mention segments, starting and ending with plain text."""
    boundaries = (
        offset
        for group in span_groups
        for offset in (group[0][0], max(end for _, end, _ in group))
    )
    return [text[start:end] for start, end in pairwise([0, *boundaries, len(text)])]


def _find_seed_spans(text: str) -> Iterator[tuple[int, int, str]]:
    for kind, pattern in SEED_PATTERNS.items():
        yield from (
            (*match.span(), kind)
            for match in pattern.finditer(text)
            if _is_valid_seed(kind, match[0])
        )


def _is_valid_seed(kind: str, value: str) -> bool:
    digits = [int(char) for char in value if char.isdigit()]
    match kind:
        case "ip":
            return all(
                len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
                for octet in value.split(".")
            )
        case "card":
            luhn_sum = sum(digits[::-2]) + sum(
                sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
            )
            return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0
        case "phone":
            return 9 <= len(digits) <= 15
    return True


def _find_identifier_spans(text: str) -> Iterator[tuple[int, int, str]]:
    """Yield the spans of tokens with 6+ characters and at least four digits, or 12+ characters and any digit."""
    for match in _TOKEN_SUFFIX_PATTERN.finditer(text):
        start = _TOKEN_PREFIX_PATTERN.match(text, 0, match.start()).start()
        token = text[start : match.end()]
        meets_min_length = len(token) >= (
            6 if sum(map(str.isdigit, token)) >= 4 else 12
        )
        if meets_min_length and not _NON_PII_PATTERN.fullmatch(token):
            is_secret = _KEY.fullmatch(token) and _ASSIGNMENT.match(text, 0, start)
            fallback_kind = (
                LOOKALIKE if _CARD_LENGTH_PATTERN.fullmatch(token) else IDENTIFIER
            )
            yield start, match.end(), SECRET if is_secret else fallback_kind
