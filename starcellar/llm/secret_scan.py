"""Secret detection by pattern matching, and by decoding candidates and validating their structure."""

import base64
import re
from bisect import bisect_right
from collections.abc import Callable, Iterator
from functools import cached_property
from itertools import accumulate
from math import ceil
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcellar.llm.batches import Columns, annotate
from starcellar.llm.key_formats import is_signed_token, parse_private_key
from starcellar.llm.spans import (
    LABELLED_SPANS_TYPE,
    Pattern,
    Span,
    find_spans,
    build_mask_edits,
    matching_texts,
    replace_ranges,
)

SUSPECTED_SECRET_PATTERNS = (
    Pattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 6,
    ),
    Pattern("access", "AKIA[A-Z0-9]{16,}"),
    Pattern("hex", "[0-9a-f]{24,}"),
)
MAX_DECODE_DEPTH = 2

# Every key and token signature has at least this many encoded characters, possibly split across lines.
_MIN_ENCODED_CHARS = 40
# Encoded characters and line breaks. The class is negated since RE2 recognises fewer whitespace characters than Python.
_ENCODED_RUN_PATTERN = (
    rf"[^\x00-\x08\x0e-\x1b!-*,.:-@\[\]^`{{-\x7f]{{{_MIN_ENCODED_CHARS}}}"
)
_ENCODED_BYTE_MASK = bytes(
    bool(re.match(r"[A-Za-z0-9+/_\s\\-]", chr(code))) for code in range(256)
)
# Only the header is consumed, so a token preceded by a dotted name is still matched.
_JWT_PATTERN = re.compile(
    r"(?:(?<![\w\\-])|(?<=\\[rn]))(?=([\w-]{16,}+\.[\w-]*+\.[\w-]{40,}))[\w-]+",
    re.ASCII,
)
_LINE_BREAK_PATTERN = r"(?:\s|\\[rn])++"


class _Encoding(NamedTuple):
    digits: str
    bits: int
    group: int
    """The minimum number of digits that decode to a whole number of bytes."""
    key_start: re.Pattern
    decode: Callable[[str], bytes]

    def candidates(self, text: str) -> Iterator["_Run"]:
        """Yield each run of encoded digits, which may be wrapped at any width by whitespace or an escaped ``\\n``."""
        min_length_lookahead = rf"(?=[{self.digits}\s\\rn]{{{_MIN_ENCODED_CHARS - 1}}})"
        digit_class = f"[{self.digits}]"
        for match in re.finditer(
            f"{digit_class}{min_length_lookahead}{digit_class}*+(?:{_LINE_BREAK_PATTERN}{digit_class}++)*+",
            text,
        ):
            start = match.start() + (
                text[match.start() - 1 : match.start() + 1] in ("\\n", "\\r")
            )
            digits = "".join(
                text[start : match.end()]
                .replace("\\n", " ")
                .replace("\\r", " ")
                .split()
            )
            if len(digits) >= _MIN_ENCODED_CHARS:
                yield _Run(self, text, start, match.end(), digits)


class _Run:
    """A range of encoded text, and its ``digits`` with the line breaks removed."""

    def __init__(
        self, encoding: _Encoding, text: str, start: int, end: int, digits: str
    ):
        self.encoding = encoding
        self.text = text
        self.start = start
        self.end = end
        self.digits = digits

    @cached_property
    def lines(self) -> list[range]:
        matches = re.compile(
            f"{_LINE_BREAK_PATTERN}|([{self.encoding.digits}]+)"
        ).finditer(self.text, self.start, self.end)
        return [range(*match.span()) for match in matches if match[1]]

    @cached_property
    def offsets(self) -> list[int]:
        """The start offset of each line in ``digits``, followed by the total digit count."""
        return [0, *accumulate(map(len, self.lines))]

    def line_of(self, digit_index: int) -> int:
        return bisect_right(self.offsets, digit_index) - 1

    def span(self, kind: str, digit_start: int, digit_end: int) -> Span:
        """Convert a digit range to a text span, including any trailing padding, even if it wraps to the next line."""
        start, last = (
            self.lines[self.line_of(index)][index - self.offsets[self.line_of(index)]]
            for index in (digit_start, digit_end - 1)
        )
        padding = f"(?:(?:{_LINE_BREAK_PATTERN})?=){{{(digit_start - digit_end) % self.encoding.group}}}(?<==)|={{0,2}}"
        return Span(kind, start, re.compile(padding).match(self.text, last + 1).end())

    def value_around(
        self, digit_start: int, digit_end: int, alignment: int
    ) -> tuple[int, int]:
        """Expand a digit range to its enclosing value: long or equal-width lines and a last one, not adjacent words."""
        first_line = self.line_of(digit_start)
        last_line = self.line_of(digit_end - 1)
        width = max(map(len, self.lines[first_line : last_line + 1]))

        def is_full_line(line: int) -> bool:
            return (
                len(self.lines[line]) == width
                or len(self.lines[line]) >= _MIN_ENCODED_CHARS
            )

        line = first_line
        while line and is_full_line(line - 1):
            line -= 1
            if self.offsets[line] % self.encoding.group == alignment:
                first_line = line
        while last_line + 1 < len(self.lines) and is_full_line(last_line):
            last_line += 1
        return self.offsets[first_line], self.offsets[last_line + 1]


# Decoders drop a trailing digit that can't form a byte, since words after a key may have been matched as part of it.
_ENCODINGS = (
    _Encoding(
        "A-Za-z0-9+/",
        6,
        4,
        re.compile("M(?=[A-P])|b3BlbnNz"),
        lambda text: base64.b64decode(text[: len(text) - (len(text) % 4 == 1)] + "=="),
    ),
    _Encoding(
        "0-9A-Fa-f",
        4,
        2,
        re.compile("30|6[Ff]7065"),
        lambda text: bytes.fromhex(text[: len(text) // 2 * 2]),
    ),
)


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Add each text's ``suspected`` and ``confirmed`` secrets, and a ``redacted_text`` with both masked.

    Suspected spans match ``SUSPECTED_SECRET_PATTERNS``. Confirmed spans are base64 or hex that decodes to a private key
    with consistent nested lengths, signed tokens whose header and signature are consistent, or encoded text containing
    either (``wrapped``). Rows are scanned independently, with no shuffle, so duplicate rows get identical results.
    Null and empty texts have no spans and are left unchanged.
    """
    scanned = annotate(
        docs,
        _scan_texts,
        f"suspected {LABELLED_SPANS_TYPE}, confirmed {LABELLED_SPANS_TYPE}, redacted_text string",
    )
    return scanned.withColumn("redacted_text", F.coalesce("redacted_text", "text"))


def _scan_texts(texts: pa.Array) -> Columns:
    suspected = find_spans(texts, SUSPECTED_SECRET_PATTERNS)
    confirmed = [[] for _ in suspected]
    for row_index, text in matching_texts(texts, _ENCODED_RUN_PATTERN):
        confirmed[row_index] = sorted(
            _find_confirmed_secrets(text, MAX_DECODE_DEPTH), key=lambda span: span.start
        )
    redacted = [
        (
            replace_ranges(
                text.as_py(), build_mask_edits(confirmed_spans + suspected_spans)
            )
            if confirmed_spans or suspected_spans
            else None
        )
        for text, confirmed_spans, suspected_spans in zip(
            texts, confirmed, suspected, strict=True
        )
    ]
    return {"suspected": suspected, "confirmed": confirmed, "redacted_text": redacted}


def _find_confirmed_secrets(text: str, remaining_depth: int) -> Iterator[Span]:
    for match in _JWT_PATTERN.finditer(text):
        if is_signed_token(match[1]):
            yield Span("signed_token", *match.span(1))
    for encoding in _ENCODINGS:
        for run in encoding.candidates(text):
            # A value may begin on any line, so decode the run at every possible alignment.
            decodings = [
                encoding.decode(run.digits[alignment:])
                for alignment in range(encoding.group)
            ]
            yield from _find_private_keys(run, decodings)
            if remaining_depth:
                yield from _find_nested_secrets(run, decodings, remaining_depth)


def _find_private_keys(run: _Run, decodings: list[bytes]) -> Iterator[Span]:
    """Yield private key spans by parsing the decoded run from each line that starts with a key prefix."""
    bits, consumed_end = run.encoding.bits, 0
    for digit_start in map(re.Match.start, run.encoding.key_start.finditer(run.digits)):
        alignment = digit_start % run.encoding.group
        key = digit_start >= consumed_end and parse_private_key(
            decodings[alignment], (digit_start - alignment) * bits // 8
        )
        if key and run.offsets[run.line_of(digit_start)] == digit_start:
            consumed_end = digit_start + ceil(key.size * 8 / bits)
            yield run.span(key.kind, digit_start, consumed_end)


def _find_nested_secrets(
    run: _Run, decodings: list[bytes], remaining_depth: int
) -> Iterator[Span]:
    """Yield the spans of encoded values whose decoded text contains a secret."""
    for alignment, decoded in enumerate(decodings):
        if b"\1" * _MIN_ENCODED_CHARS in decoded.translate(_ENCODED_BYTE_MASK):
            bits, consumed_end = run.encoding.bits, 0
            for start, end in sorted(
                span[1:]
                for span in _find_confirmed_secrets(
                    decoded.decode("latin-1"), remaining_depth - 1
                )
            ):
                if (digit_end := alignment + ceil(end * 8 / bits)) > consumed_end:
                    digit_start, consumed_end = run.value_around(
                        alignment + start * 8 // bits, digit_end, alignment
                    )
                    yield run.span("wrapped", digit_start, consumed_end)
