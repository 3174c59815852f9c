"""Find and redact typed text spans, with offsets in code points."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

import regex

SPAN_FIELDS = "kind: string, start: int, end: int"


class Span(NamedTuple):
    """A typed range of text. ``end`` is exclusive."""

    kind: str
    start: int
    end: int


class Rule(NamedTuple):
    """A regex whose leftmost matches become spans if they pass ``accepts``. Rejected matches are not rescanned."""

    kind: str
    pattern: regex.Pattern
    accepts: Callable[[regex.Match], bool] = bool


def find_rule_spans(text: str, rules: Sequence[Rule]) -> list[Span]:
    """Return all matching spans, sorted by start offset and then rule order. Spans from different rules may overlap."""
    spans = []
    for kind, pattern, accepts in rules:
        spans += [
            Span(kind, *match.span())
            for match in pattern.finditer(text)
            if accepts(match)
        ]
    return sorted(spans, key=lambda span: span.start)


def redact(text: str, spans: Iterable[Span], marker: str) -> str:
    """Replace each group of overlapping or adjacent spans with a single ``marker``."""
    parts, cursor = [], 0
    for start, end in sorted((span.start, span.end) for span in spans):
        if start > cursor or not parts:
            parts += [text[cursor:start], marker]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
