import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starcellar.llm.decontamination import decontaminate
from starcellar.llm.queries import benchmark_overlap
from starcellar.llm.suffix_automaton import SuffixAutomaton
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus,
    random_text,
    run_reference_sql,
    table,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_table


def make_benchmark(spark, rows):
    return table(spark, rows, item_id=pa.int64(), text=pa.string())


def occurrences(items, words, width):
    """Return (start, end, item index) for every matching n-gram, using a brute-force search."""
    matches = set()
    for item_index, item in enumerate(items):
        size = min(width, len(item))
        ngrams = {
            tuple(item[start : start + size]) for start in range(len(item) - size + 1)
        } - {()}
        matches |= {
            (pos, pos + size, item_index)
            for pos in range(len(words))
            if tuple(words[pos : pos + size]) in ngrams
        }
    return matches


CODES = st.lists(st.integers(0, 2), max_size=14)


@settings(database=None, deadline=None, max_examples=500)
@given(st.lists(CODES, max_size=5), CODES, st.integers(1, 6))
def test_automaton_finds_all_matching_ngrams(items, words, width):
    automaton = SuffixAutomaton(items, width)
    matches = {
        (*span, item)
        for *span, state in automaton.windows_in(words)
        for item in automaton.items_of[state]
    }
    assert matches == occurrences(items, words, width)
    assert len(automaton.moves) <= 2 * sum(map(len, items)) + 1


@pytest.mark.parametrize("shard_bytes", [10_000, 120])
def test_edge_cases_match_brute_force_across_shard_sizes(spark, shard_bytes):
    def tokenize(text):
        return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())

    vocabulary = ["a", "B,", "é", "É", "7"]
    items = [
        *(
            (item_id, random_text(item_id, 2 + item_id, vocabulary))
            for item_id in range(12)
        ),
        (3, "a a a"),
        (None, "word"),
    ]
    items += [items[0], (20, None), (21, "?!")]
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(0, 30_000, vocabulary),
        *(random_text(seed, seed, [*vocabulary, "z"]) for seed in range(40)),
    ]
    docs = with_conflicting_columns(
        make_corpus(
            spark, [*enumerate(texts), *((None, text) for text in texts[-3:] * 2)]
        )
    )
    rows = decontaminate(
        docs, make_benchmark(spark, items), width=5, shard_bytes=shard_bytes
    ).collect()
    assert len(rows) == len(texts) + 6
    for row in rows:
        matches = occurrences(
            [tokenize(text) for _, text in items], tokenize(row.text), 5
        )
        matched_positions = {
            pos for start, end, _ in matches for pos in range(start, end)
        }
        assert (row.n_words, row.n_hit, row.digest) == (
            len(tokenize(row.text)),
            len(matched_positions),
            "extra",
        )
        assert row.item_ids == sorted(
            {str(items[item_index][0]) for _, _, item_index in matches} - {"None"}
        )
        assert tokenize(row.clean_text) == [
            word
            for pos, word in enumerate(tokenize(row.text))
            if pos not in matched_positions
        ]


def test_match_length_and_coverage_thresholds(spark):
    item = [f"item{i}" for i in range(20)]
    overlap_12 = " ".join(item[:12])
    overlap_13 = ", ".join(item[3:16]).upper()
    texts = [
        overlap_12,
        f"é {overlap_13}! {random_text(1, 246)}",
        f"é {overlap_13}! {random_text(1, 247)}",
    ]
    rows = collect_by_id(
        decontaminate(
            make_corpus(spark, enumerate(texts)),
            make_benchmark(spark, [(1, " ".join(item))]),
        )
    )
    assert [(rows[doc_id].n_hit, rows[doc_id].contaminated) for doc_id in range(3)] == [
        (0, False),
        (13, True),
        (13, False),
    ]
    assert (rows[2].spans, rows[2].clean_text) == (
        [(2, 2 + len(overlap_13))],
        f"é ! {random_text(1, 247)}",
    )


def test_empty_tables(spark):
    assert (
        decontaminate(
            make_corpus(spark, []), make_benchmark(spark, [(1, "a")])
        ).collect()
        == []
    )
    (row,) = decontaminate(
        make_corpus(spark, [(1, "a")]), make_benchmark(spark, [])
    ).collect()
    assert (row.n_hit, row.clean_text, row.contaminated) == (0, "a", False)


def test_report_matches_reference_sql(spark, sample):
    assert_same_table(
        benchmark_overlap(spark, sample).toArrow(),
        run_reference_sql("benchmark_overlap", sample),
    )
