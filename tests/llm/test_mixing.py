import math
import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from starcellar.llm.mixing import cycling_weights, mix_sources, plan_mix
from starcellar.llm.queries import source_mix
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    table,
    with_conflicting_columns,
)


def make_source_corpus(spark, rows):
    return table(spark, rows, doc_id=pa.int64(), source=pa.string(), text=pa.string())


def group_by_source(rows):
    groups = defaultdict(list)
    for row in rows:
        groups[row.source].append(row)
    return groups


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(1)
    sources = ["hot"] * 600 + ["B"] * 150 + ["a"] * 5 + ["é"] * 130 + [None] * 100
    rows = [
        (doc_id, source, "w " * int(rng.lognormvariate(3, 1.2)))
        for doc_id, source in enumerate(sources)
    ]
    return make_source_corpus(spark, rows)


def test_excess_from_capped_sources_is_redistributed(spark):
    # c's 3/7 share of 1,000 words is capped at 30, then b's 2/4 of 970 is capped at 450; a and null split the rest evenly.
    rows = [
        (1, "a", "w " * 740),
        (2, "b", "w " * 150),
        (3, "c", "w " * 10),
        (4, None, "w " * 100),
    ]
    plan = (
        plan_mix(make_source_corpus(spark, rows), cycling_weights())
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.target, row.copies) for row in plan] == [
        (260, 0),
        (450, 3),
        (30, 3),
        (260, 3),
    ]


@pytest.mark.parametrize("tilt", [0, 0.25, 1])
def test_sampling_rates_are_exponentially_tilted_and_meet_targets(docs, tilt):
    for rows in group_by_source(
        plan_mix(docs, cycling_weights(), tilt=tilt).collect()
    ).values():
        assert sum(row.rate * row.size for row in rows) == pytest.approx(
            rows[0].target, rel=1e-4
        )
        multipliers = [
            math.log(row.rate) / row.size**tilt
            for row in rows
            if row.size and row.rate < 3
        ]
        assert multipliers == pytest.approx(multipliers[:1] * len(multipliers))
        assert all(
            math.floor(row.rate) <= row.copies <= min(3, math.ceil(row.rate))
            for row in rows
        )
        assert (
            abs(sum(row.copies * row.size for row in rows) - rows[0].target)
            <= max(row.size for row in rows) / 2 + 1
        )


def test_sampling_is_independent_of_partitioning(docs):
    planned_copies = {
        row.doc_id: row.copies for row in plan_mix(docs, cycling_weights()).collect()
    }
    mixed_rows = mix_sources(docs.repartition(5), cycling_weights()).collect()
    expected = [
        (doc_id, copy_index + 1)
        for doc_id, copies in sorted(planned_copies.items())
        for copy_index in range(copies)
    ]
    assert sorted((row.doc_id, row.copy_no) for row in mixed_rows) == expected


def test_edge_case_rows_with_custom_weights(spark):
    rows = [(None, "wordless", text) for text in EDGE_CASE_TEXTS[:3]]
    rows += [*[(1, "kept", "w " * 200_000)] * 2, (2, "unlisted", "w")]
    weights_df = table(
        spark,
        [("kept", 0.5), ("wordless", 1.0)],
        source=pa.string(),
        weight=pa.float64(),
    )
    docs = with_conflicting_columns(make_source_corpus(spark, rows))
    mixed_df = mix_sources(
        docs, lambda sources_df: sources_df.join(weights_df, "source", "left"), share=2
    )
    assert mixed_df.columns == [
        "doc_id",
        "source",
        "text",
        *CONFLICTING_COLUMNS,
        "copy_no",
    ]
    assert Counter(row.source for row in mixed_df.collect()) == {
        "wordless": 3,
        "kept": 4,
    }
    assert mix_sources(make_source_corpus(spark, []), cycling_weights()).collect() == []


def test_report_preserves_corpus_size(spark, sample):
    rows = source_mix(spark, sample).collect()
    assert sum(row.taken for row in rows) == pytest.approx(
        sum(row.size for row in rows), rel=0.02
    )
    assert all(row.taken in (0, row.size, 2 * row.size, 3 * row.size) for row in rows)
