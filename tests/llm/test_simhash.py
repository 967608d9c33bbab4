from itertools import combinations

import numpy as np
import pyarrow.parquet
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from starcellar.llm.hamming_trie import Tries
from starcellar.llm.queries import near_duplicate_documents
from starcellar.llm.simhash import drop_near_duplicates, simhash_groups
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus,
    label_components,
    random_text,
    with_conflicting_columns,
)


def fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle, seed=42).intdigest() for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * np.sum(hashes >> bit & 1) > len(hashes)
    )


def reference_components(fingerprints, max_distance):
    keys = np.array(fingerprints, np.uint64)
    return label_components(np.bitwise_count(keys[:, None] ^ keys) <= max_distance)


CLOSE_KEYS = st.sets(st.sampled_from([0, 1, 2, 17, 31, 32, 50, 62, 63])).map(
    lambda bits: sum(1 << bit for bit in bits)
)


@settings(database=None, deadline=None)
@given(st.sets(CLOSE_KEYS, min_size=1), st.integers(0, 5))
def test_trie_self_join_returns_each_pair_within_hamming_distance_once(
    keys, max_distance
):
    keys, root = sorted(keys), np.zeros(1, np.int64)
    pairs = Tries(np.array(keys, np.uint64), np.array([0, len(keys)])).close_pairs(
        root, root, max_distance
    )
    actual = sorted(
        tuple(sorted(pair))
        for left, right in pairs
        for pair in zip(left, right, strict=True)
    )
    assert actual == [
        (a, b)
        for a, b in combinations(range(len(keys)), 2)
        if (keys[a] ^ keys[b]).bit_count() <= max_distance
    ]


@pytest.mark.parametrize(("distance", "lane_rows"), [(4, 1000), (2, 3)])
def test_groups_match_brute_force(spark, distance, lane_rows):
    base_words = random_text(0, 1000).split()
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(base_words[start : start + 300]) for start in range(0, 600, 3)),
        *["The same\tFOUR words", "the same four words"] * 40,
        random_text(1, 120_000),
    ]
    rows = collect_by_id(
        simhash_groups(
            make_corpus(spark, enumerate(texts)),
            max_distance=distance,
            lane_rows=lane_rows,
        )
    )
    fingerprints = list(map(fingerprint, texts))
    assert [
        rows[doc_id].fingerprint % 2**64 for doc_id in range(len(texts))
    ] == fingerprints
    assert [
        rows[doc_id].component_id for doc_id in range(len(texts))
    ] == reference_components(fingerprints, distance)
    assert all(row.kept == (row.doc_id == row.component_id) for row in rows.values())


def test_deduplication_keeps_one_row_per_group(spark):
    text_a = random_text(1, 50)
    text_b = random_text(2, 50)
    docs = make_corpus(
        spark,
        [
            (3, text_a),
            (3, text_a),
            (None, text_a),
            (9, text_a),
            (None, text_b),
            (8, ""),
            (7, None),
        ],
    )
    deduplicated_df = drop_near_duplicates(with_conflicting_columns(docs))
    assert deduplicated_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert sorted((row[:2] for row in deduplicated_df.collect()), key=str) == [
        (3, text_a),
        (7, None),
        (None, text_b),
    ]
    assert drop_near_duplicates(make_corpus(spark, [])).collect() == []


def test_report_matches_brute_force(spark, sample):
    docs = (
        pyarrow.parquet.read_table(f"{sample}/documents.parquet")
        .sort_by("doc_id")
        .to_pydict()
    )
    fingerprints = list(map(fingerprint, docs["text"]))
    rows = sorted(near_duplicate_documents(spark, sample).collect())
    assert [row.fingerprint for row in rows] == [
        f"{value:016x}" for value in fingerprints
    ]
    assert [row.component_id for row in rows] == [
        docs["doc_id"][min_index] for min_index in reference_components(fingerprints, 4)
    ]
