"""Relative Lempel-Ziv parsing of word sequences (Kuruppu, Puglisi and Zobel, 2010)."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple


class Factor(NamedTuple):
    """A word range ``[start, end)`` that matches the reference at offset ``source``."""

    start: int
    end: int
    source: int


class ReferenceBlock:
    """Reference passages, indexed by n-grams of ``width`` words, against which later passages are factorised."""

    def __init__(self, width: int):
        self._width = width
        self._words: list[bytes | None] = []
        self._seeds: dict[tuple, int] = {}

    def add(self, passage: tuple[bytes, ...]) -> None:
        """Append and index a passage. Factors never cross passage boundaries."""
        for start in range(len(passage) - self._width + 1):
            self._seeds.setdefault(
                passage[start : start + self._width], len(self._words) + start
            )
        self._words += [*passage, None]

    def factors(self, passage: tuple[bytes, ...]) -> Iterator[Factor]:
        """Greedily yield factors of at least ``width`` words, extending each for as long as it matches its source.

        A standard parse resumes at the end of a factor, missing matches that start inside it and end shortly after
        it. To catch these, n-grams that span each boundary are also checked, so factors may overlap.
        """
        start = 0
        while start + self._width <= len(passage):
            source = self._seeds.get(passage[start : start + self._width])
            if source is not None:
                end = self._extend(passage, start + self._width, source - start)
                yield Factor(start, end, source)
                start = end - self._width
            start += 1

    def _extend(self, passage: Sequence[bytes], end: int, offset: int) -> int:
        while end < len(passage) and passage[end] == self._words[end + offset]:
            end += 1
        return end
