"""Utilities for finding, merging and replacing text spans. Offsets are in code points, and end offsets are exclusive."""

import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc

SPANS_TYPE = "array<struct<start: int, end: int>>"
LABELLED_SPANS_TYPE = "array<struct<kind: string, start: int, end: int>>"


class Span(NamedTuple):
    kind: str
    start: int
    end: int


class Pattern(NamedTuple):
    """A matcher for one kind of span: the leftmost non-overlapping matches of ``regex``, filtered by ``accepts``."""

    kind: str
    regex: str
    """Must use syntax supported by both Python and RE2."""
    accepts: Callable[[re.Match], bool] = bool
    leading_run: str | None = None
    """The repeated character class at the start of ``regex``, if any. When set, a match is attempted once per run of
    these characters rather than at every position, which would take quadratic time."""

    def find(self, text: str) -> Iterator[Span]:
        match_regex = re.compile(self.regex, re.ASCII)
        search_regex = (
            re.compile(f"(?<!{self.leading_run}){self.regex}", re.ASCII)
            if self.leading_run
            else match_regex
        )
        pos = 0
        while pos < len(text) and (
            match := match_regex.match(text, pos) or search_regex.search(text, pos)
        ):
            if self.accepts(match):
                yield Span(self.kind, *match.span())
            pos = max(match.end(), pos + 1)


def matching_texts(texts: pa.Array, regex: str) -> Iterator[tuple[int, str]]:
    """Return (row index, text) pairs matching ``regex`` in a linear-time scan. Only these are converted to Python strings."""
    row_indices = pc.indices_nonzero(pc.match_substring_regex(texts, regex))
    return zip(
        row_indices.to_pylist(), texts.take(row_indices).to_pylist(), strict=True
    )


def find_spans(texts: pa.Array, patterns: Sequence[Pattern]) -> list[list[Span]]:
    """Return the spans in each text, ordered by pattern and then by start offset."""
    spans_by_row = [[] for _ in range(len(texts))]
    for pattern in patterns:
        for row, text in matching_texts(texts, pattern.regex):
            spans_by_row[row].extend(pattern.find(text))
    return spans_by_row


def merge_ranges(ranges: Iterable[Sequence[int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent (start, end) ranges."""
    merged = []
    for start, end in sorted(map(tuple, ranges)):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged


def replace_ranges(text: str, edits: Iterable[tuple[int, int, str]]) -> str:
    """Apply (start, end, replacement) edits. Overlaps are merged and use the earliest edit's replacement (longest on ties)."""
    parts, cursor = [], 0
    for start, end, replacement in sorted(edits, key=lambda edit: (edit[0], -edit[1])):
        if start >= cursor:
            parts += text[cursor:start], replacement
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def build_mask_edits(spans: Iterable[Span]) -> list[tuple[int, int, str]]:
    """Build edits that replace each span with a placeholder for its kind, such as ``[EMAIL]``."""
    return [(span.start, span.end, f"[{span.kind.upper()}]") for span in spans]
