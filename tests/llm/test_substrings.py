import re

import pytest

from starcellar.llm.lempel_ziv import ReferenceBlock
from starcellar.llm.queries import repeated_passages
from starcellar.llm.substrings import remove_repeats
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus,
    random_text,
    run_reference_sql,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_table


def words(text):
    return re.findall(r"[^ \t-\r]+", text or "")


def reference_deduplicate_words(texts, width):
    seen = set()
    for tokens in map(words, texts):
        removed_positions = set()
        for start in range(len(tokens) - width + 1):
            ngram = tuple(tokens[start : start + width])
            if ngram in seen:
                removed_positions.update(range(start, start + width))
            seen.add(ngram)
        yield [
            token for pos, token in enumerate(tokens) if pos not in removed_positions
        ]


def test_finds_match_across_factor_boundary():
    reference = ReferenceBlock(3)
    reference.add(tuple("abcd"))
    reference.add(tuple("cde"))
    assert list(reference.factors(tuple("xabcdey"))) == [(1, 5, 0), (3, 6, 5)]
    assert list(reference.factors(tuple("cdcd"))) == []


@pytest.mark.parametrize(
    ("width", "block_passages"), [(20, 1000), (20, 2), (7, 30), (1, 5)]
)
def test_substring_deduplication_matches_brute_force(spark, width, block_passages):
    passage = random_text(0, 60)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{random_text(seed, seed)} {passage}\n{random_text(100 + seed, 40 - seed)}"
            for seed in range(1, 40)
        ),
        *(
            random_text(seed, 400, ["a", "A", "é"][: 2 + seed % 2])
            for seed in range(20)
        ),
        *(" ".join(passage.split()[5 : 5 + size]) for size in (19, 20, 21)),
        "again " * 300,
        "one two three " * 50,
        f"{random_text(200, 100_000)} {passage} {random_text(200, 500)}",
        passage,
        passage.replace(" ", "\t\n"),
    ]
    rows = collect_by_id(
        remove_repeats(
            make_corpus(spark, reversed(list(enumerate(texts)))), width, block_passages
        )
    )
    for doc_id, expected in enumerate(reference_deduplicate_words(texts, width)):
        assert words(rows[doc_id].kept_text) == expected
        assert (
            rows[doc_id].n_words,
            rows[doc_id].n_words - rows[doc_id].n_removed,
        ) == (len(words(texts[doc_id])), len(expected))


def test_duplicate_rows_null_ids_and_conflicting_columns(spark):
    text_a = random_text(1, 25)
    text_b = random_text(2, 25)
    docs = make_corpus(
        spark,
        [
            (5, text_a),
            (5, text_a),
            (6, f"é {text_a} end"),
            (None, text_b),
            (1, text_b),
            (2, None),
        ],
    )
    rows = remove_repeats(with_conflicting_columns(docs)).orderBy("doc_id").collect()
    assert [row.kept_text for row in rows] == [
        text_b,
        "",
        None,
        text_a,
        text_a,
        "é  end",
    ]
    assert (rows[-1].spans, rows[-1].digest) == ([(2, 2 + len(text_a))], "extra")
    assert remove_repeats(make_corpus(spark, [])).collect() == []


def test_report_matches_reference_sql(spark, sample):
    assert_same_table(
        repeated_passages(spark, sample).toArrow(),
        run_reference_sql("repeated_passages", sample),
    )
