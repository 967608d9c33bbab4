import hashlib
import re
from math import log2

import pyarrow as pa
import pyarrow.parquet
from hypothesis import given, settings
from hypothesis import strategies as st

from starcellar.llm.personal_data import PII_PATTERNS, sanitise
from starcellar.llm.queries import personal_data_findings
from starcellar.llm.spans import Pattern, find_spans
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus,
    random_text,
    with_conflicting_columns,
)

# All names, addresses and numbers in this module are synthetic.


def reference_spans(text):
    def extract_digits(match):
        return [int(character) for character in match[0] if character.isdigit()]

    def passes_luhn(digits):
        return (
            sum(digits[-1::-2])
            + sum(2 * digit - 9 * (digit > 4) for digit in digits[-2::-2])
        ) % 10 == 0

    patterns = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda m: max(map(int, m[0].split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda m: 13 <= len(extract_digits(m)) <= 19
            and passes_luhn(extract_digits(m)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda m: 9 <= len(extract_digits(m)) <= 15,
        ),
    }
    return [
        (kind, *m.span())
        for kind, (regex, is_valid) in patterns.items()
        for m in re.finditer(regex, text)
        if is_valid(m)
    ]


TEXT_FRAGMENTS = [
    "a@b.c",
    "@",
    "_",
    ".",
    "é",
    " ",
    "-",
    "+1",
    "(0)",
    "255.",
    "256",
    "0001.2",
    "4111 1111",
    "4" + "1" * 15,
    "0",
]


@settings(database=None, deadline=None, max_examples=500)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join))
def test_pii_spans_match_reference_regexes(text):
    assert find_spans(pa.array([text]), PII_PATTERNS) == [reference_spans(text)]


def test_quasi_identifiers_are_generalised_or_removed(spark):
    texts = [
        "é Thornquist of Xyzburg wrote to ann@example.com",
        "the oboist Thornquist from Xyzburg: ANN@example.com",
        "ann@example.com is the oboist, once",
        "a rare word beside 10.1.2.3",
        *["the musician wrote to one of them from there"] * 60,
    ]
    rows = collect_by_id(
        sanitise(
            make_corpus(spark, enumerate(texts)),
            broader={"Oboist": "artist", "musician": "artist"},
        )
    )
    assert [rows[doc_id].sanitised_text for doc_id in range(5)] == [
        "[REMOVED] [th*] of [REMOVED] wrote to [EMAIL]",
        "the [artist] [th*] from [REMOVED]: [EMAIL]",
        "[EMAIL] [REMOVED] the [artist], [on*]",
        "[REMOVED] [REMOVED] [REMOVED] [REMOVED] [IP]",
        texts[4],
    ]
    assert rows[0].revealing == [
        ("removed", 0, 1),
        ("generalised", 2, 12),
        ("removed", 16, 23),
    ]


def test_quasi_identifier_is_redacted_throughout_document(spark):
    filler = "and then " * 30
    texts = [
        f"THORNQUIST é {filler}Thornquist: thornquist@example.com {filler}Thornquists, thornquist.",
        "ask Thornquist at thornquist@example.com",
        *["and then ask at the desk"] * 60,
    ]
    row = collect_by_id(sanitise(make_corpus(spark, enumerate(texts))))[0]
    assert (
        row.sanitised_text
        == f"[th*] [REMOVED] {filler}[th*]: [EMAIL] {filler}[th*], [th*]."
    )
    redacted_terms = [texts[0][span.start : span.end] for span in row.revealing]
    assert redacted_terms == [
        "THORNQUIST",
        "é",
        "Thornquist",
        "Thornquists",
        "thornquist",
    ]


def test_quasi_identifier_is_detected_at_any_distance_from_entity(spark):
    filler = "and then " * 300
    texts = [
        f"Thornquist {filler}ann@example.com",
        f"ann@example.com {filler}Thornquist",
        "Thornquist ann@example.com",
        *["and then"] * 60,
    ]
    rows = collect_by_id(sanitise(make_corpus(spark, enumerate(texts))))
    expected = [f"[th*] {filler}[EMAIL]", f"[EMAIL] {filler}[th*]", "[th*] [EMAIL]"]
    assert [rows[doc_id].sanitised_text for doc_id in range(3)] == expected


def test_disclosure_threshold_is_fraction_of_entity_information_content(spark):
    # The entity appears in 2 of 64 documents (5 bits). "four" appears in 4 and discloses 4 bits; "eight" discloses 3.
    texts = [
        *["four eight gout"] * 2,
        *["four eight"] * 2,
        *["eight"] * 4,
        *["form"] * 56,
    ]
    rows = collect_by_id(
        sanitise(
            make_corpus(spark, enumerate(texts)),
            [Pattern("illness", "gout")],
            max_disclosure=0.7,
        )
    )
    assert [rows[0].sanitised_text, rows[2].sanitised_text] == [
        "[fo*] eight [ILLNESS]",
        "four eight",
    ]


def test_redactions_match_brute_force_pmi(spark):
    ids = [random_text(i + 500, i % 4, 90).replace("w", "id") for i in range(120)]
    docs = [
        (i % 3 or None, f"{random_text(i, 9, 600)} {random_text(-i, 3, 30)} {ids[i]}")
        for i in range(120)
    ]
    docs += docs[:20]

    def generalise(word):
        return f"[{word[:2]}*]"

    postings = {}
    for doc_index, (_, text) in enumerate(docs):
        for term in [*text.split(), *map(generalise, text.split())]:
            postings.setdefault(term, set()).add(doc_index)

    def discloses(term, entity):
        pmi = log2(
            len(docs)
            * len(postings[term] & postings[entity])
            / len(postings[term])
            / len(postings[entity])
        )
        return pmi > 0.5 * log2(len(docs) / len(postings[entity]))

    def sanitise_word(word, entities):
        safe_terms = (
            term
            for term in (word, generalise(word))
            if not any(discloses(term, entity) for entity in entities)
        )
        return "[ID]" if word in entities else next(safe_terms, "[REMOVED]")

    rows = sanitise(
        make_corpus(spark, docs), [Pattern("id", "id[0-9]+")], max_disclosure=0.5
    ).collect()
    assert len(rows) == len(docs)
    assert {span.kind for row in rows for span in row.revealing} == {
        "generalised",
        "removed",
    }
    for row in rows:
        entities = re.findall("id[0-9]+", row.text)
        assert row.sanitised_text.split() == [
            sanitise_word(word, entities) for word in row.text.split()
        ]


def test_edge_case_rows(spark):
    long_runs = "a" * 500_000 + " " + "1" * 500_000
    texts = [
        *EDGE_CASE_TEXTS,
        "+49 (30) 1234-5678",
        f"{long_runs} {'0' * 5000}1.2.3.4 and bob@example.org",
    ]
    docs = with_conflicting_columns(
        make_corpus(spark, [(None, text) for text in texts * 2])
    )
    rows = sanitise(docs, min_documents=3).collect()
    expected = [*EDGE_CASE_TEXTS, "[PHONE]", f"{long_runs} [IP] and [EMAIL]"]
    assert sorted((row.sanitised_text for row in rows), key=str) == sorted(
        expected * 2, key=str
    )
    assert {row[name] for row in rows for name in CONFLICTING_COLUMNS} == {"extra"}
    assert sanitise(make_corpus(spark, [])).collect() == []


def test_report_matches_reference_regexes(spark, sample):
    report = collect_by_id(personal_data_findings(spark, sample))
    for doc in pyarrow.parquet.read_table(f"{sample}/documents.parquet").to_pylist():
        row = report[doc["doc_id"]]
        expected_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in reference_spans(doc["text"])
        )
        counts = [
            expected_spans.count(kind) for kind in ("email", "ip", "card", "phone")
        ]
        assert row[1:6] == (
            *counts,
            hashlib.sha256(expected_spans.encode()).hexdigest(),
        )
        assert row.spans.startswith(expected_spans) and bool(row.spans) == bool(
            expected_spans
        )
