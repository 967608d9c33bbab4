"""Detect and remove benchmark passages by streaming the corpus through a suffix automaton of the benchmark items."""

from fractions import Fraction
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcellar.llm.batches import Columns, annotate
from starcellar.llm.documents import DOCUMENT_KEY, select_key_and_text, text_or_empty
from starcellar.llm.spans import SPANS_TYPE, merge_ranges, replace_ranges
from starcellar.llm.storage import CheckpointManager
from starcellar.llm.suffix_automaton import SuffixAutomaton
from starcellar.llm.words import ASCII_NON_ALPHANUMERIC, Words, encode, split_words
from starcellar.operators.joins import union_all
from starcellar.sources.scratch import checkpoint


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = 13,
    max_coverage: Fraction = Fraction(1, 20),
    shard_bytes: int = 2 << 20,
) -> DataFrame:
    """Annotate each document with its overlap with the (``item_id``, ``text``) rows of ``benchmark``.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased. A word counts as matched if it is
    part of a match of at least ``width`` words, or of an entire shorter item. Adds the columns ``n_words``, ``n_hit``
    (matched words), ``item_ids`` (sorted strings), ``spans`` (matched spans), ``clean_text`` (the text with those
    spans removed) and ``contaminated`` (whether matches cover at least ``max_coverage`` of the words).

    Each task receives an automaton built from at most about ``shard_bytes`` of items. A benchmark within that limit
    needs one scan and no shuffle. A larger one is hash-partitioned into shards, with one scan per shard and the same
    result.

    Null and empty texts have no words, match nothing and are left unchanged. Duplicate documents get identical
    results, and items are counted once per id. An item with a null id still matches but is omitted from ``item_ids``.
    """
    items = benchmark.select(
        F.col("item_id").cast("string"), text_or_empty().alias("text")
    ).distinct()
    num_shards = max(
        1,
        ceil((items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / shard_bytes),
    )

    def build_index(shard: int) -> _BenchmarkIndex:
        return _BenchmarkIndex(
            items.filter(
                F.pmod(F.xxhash64("item_id", "text"), F.lit(num_shards)) == shard
            ).toArrow(),
            width,
        )

    prior_matches = None
    if num_shards > 1:
        with CheckpointManager() as checkpoints:
            matches = union_all(
                checkpoints.table(_find_matches(docs, build_index(shard)))
                for shard in range(1, num_shards)
            )
            agg_exprs = (
                F.flatten(F.collect_set(name)).alias(name)
                for name in ("ranges", "item_ids")
            )
            prior_matches = checkpoint(matches.groupBy(*DOCUMENT_KEY).agg(*agg_exprs))

    schema = f"n_words bigint, n_hit bigint, item_ids array<string>, spans {SPANS_TYPE}, clean_text string"
    meets_threshold = (
        F.col("n_hit") * max_coverage.denominator
        >= F.col("n_words") * max_coverage.numerator
    )
    return annotate(
        docs, partial(_remove_matches, build_index(0)), schema, prior_matches
    ).withColumns(
        {
            "clean_text": F.coalesce("clean_text", "text"),
            "contaminated": (F.col("n_hit") > 0) & meets_threshold,
        }
    )


def _tokenise(texts: pa.Array) -> Words:
    return split_words(texts, ASCII_NON_ALPHANUMERIC, lower=True)


class _BenchmarkIndex:
    """A suffix automaton over a set of benchmark items, with their ids and vocabulary."""

    def __init__(self, items: pa.Table, width: int):
        words = _tokenise(items["text"].combine_chunks())
        token_ids, self.vocabulary = encode(words.strings())
        self.ids = items["item_id"].to_pylist()
        self.automaton = SuffixAutomaton(
            [item.tolist() for item in np.split(token_ids, words.bounds[1:-1])], width
        )
        self.shortest = words.counts()[words.counts() > 0].min(initial=width)

    def match(self, words: Words) -> Columns:
        """Return the matched word ``ranges`` and the matching ``item_ids`` for each text."""
        token_ids = (
            pc.index_in(words.strings(), self.vocabulary).fill_null(-1).to_numpy()
        )
        # An out-of-vocabulary word resets the automaton, so only scan in-vocabulary runs long enough for a window.
        boundaries = np.concatenate(
            [np.flatnonzero(np.diff(token_ids < 0)) + 1, words.bounds]
        )
        boundaries.sort()
        runs = np.flatnonzero(np.diff(boundaries) >= self.shortest)
        runs = runs[token_ids[boundaries[runs]] >= 0]
        starts = boundaries[runs]
        ends = boundaries[runs + 1]
        row_indices = np.searchsorted(words.bounds, starts, "right") - 1

        ranges = [[] for _ in words.origins]
        windows = [set() for _ in words.origins]
        for row, start, end in zip(
            row_indices.tolist(), starts.tolist(), ends.tolist(), strict=True
        ):
            offset = start - int(words.bounds[row])
            for match_start, match_end, window in self.automaton.windows_in(
                token_ids[start:end].tolist()
            ):
                ranges[row].append((offset + match_start, offset + match_end))
                windows[row].add(window)
        return {
            "ranges": list(map(merge_ranges, ranges)),
            "item_ids": list(map(self._ids_of, windows)),
        }

    def _ids_of(self, windows: set[int]) -> list[str]:
        return sorted(
            {
                self.ids[item]
                for window in windows
                for item in self.automaton.items_of[window]
            }
            - {None}
        )


def _find_matches(docs: DataFrame, index: _BenchmarkIndex) -> DataFrame:
    schema = "ranges array<array<int>>, item_ids array<string>"
    matches = annotate(
        select_key_and_text(docs), lambda texts: index.match(_tokenise(texts)), schema
    )
    return matches.filter(F.size("ranges") > 0).drop("text")


def _remove_matches(
    index: _BenchmarkIndex, texts: pa.Array, earlier: pa.Array | None = None
) -> Columns:
    words = _tokenise(texts)
    matches = index.match(words)
    ranges = matches["ranges"]
    item_ids = matches["item_ids"]
    for row, prior_matches in enumerate([] if earlier is None else earlier.to_pylist()):
        if prior_matches:
            ranges[row] = merge_ranges(ranges[row] + prior_matches["ranges"])
            item_ids[row] = sorted({*item_ids[row], *prior_matches["item_ids"]})

    spans = [[] for _ in ranges]
    clean_texts = [None] * len(ranges)
    for row, row_ranges in enumerate(ranges):
        if row_ranges:
            char_starts, char_ends = words.characters(row)
            spans[row] = [
                (int(char_starts[start]), int(char_ends[end - 1]))
                for start, end in row_ranges
            ]
            clean_texts[row] = replace_ranges(
                texts[row].as_py(), ((*span, "") for span in spans[row])
            )
    n_hit = [sum(end - start for start, end in row_ranges) for row_ranges in ranges]
    return {
        "n_words": words.counts(),
        "n_hit": n_hit,
        "item_ids": item_ids,
        "spans": spans,
        "clean_text": clean_texts,
    }
