import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from starcellar.llm.spans import merge_ranges, replace_ranges
from starcellar.llm.words import unique_with_inverse, stable_argsort, split_words


@settings(database=None, deadline=None)
@given(st.lists(st.text("aB é日😀\t\n\x0b\x1f ", max_size=12), max_size=5))
def test_words_and_offsets_match_regex_tokenization(texts):
    words = split_words(pa.array(texts, pa.string()))
    matches = [list(re.finditer(r"[^ \t-\r]+", text)) for text in texts]
    expected = [match[0] for row_matches in matches for match in row_matches]
    assert words.strings().to_pylist() == expected
    assert words.spaced()[0].decode() == "".join(f"{word} " for word in expected)
    for row_index, row_matches in enumerate(matches):
        assert list(zip(*words.characters(row_index), strict=True)) == [
            match.span() for match in row_matches
        ]


@settings(database=None, deadline=None)
@given(st.lists(st.integers(0, 3), max_size=20), st.integers(0, 61))
def test_argsort_and_unique_match_numpy_at_any_magnitude(base_values, shift):
    values = np.array(base_values, np.int64) << shift
    assert np.array_equal(stable_argsort(values), np.argsort(values, kind="stable"))
    assert all(
        map(
            np.array_equal,
            unique_with_inverse(values),
            np.unique(values, return_inverse=True),
        )
    )


def test_merges_adjacent_and_overlapping_ranges():
    assert merge_ranges([(5, 6), (0, 2), (2, 3), (1, 2)]) == [(0, 3), (5, 6)]


def test_overlapping_replacements_remove_all_covered_text():
    assert (
        replace_ranges(
            "0123456789", [(3, 7, "b"), (1, 2, "x"), (1, 5, "a"), (7, 8, "c")]
        )
        == "0ac89"
    )
