from collections import Counter
from math import log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from starcellar.llm.language_model import score_texts
from starcellar.llm.queries import language_model_scores
from starcellar.llm.shared_counts import (
    aggregate_requests,
    ask,
    pack,
    read_responses,
    unpack,
)
from starcellar.llm.storage import CheckpointManager
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    random_text,
    run_reference_sql,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows, assert_same_table


class KneserNey:
    """Reference interpolated Kneser-Ney model, computed recursively from in-memory n-gram counts."""

    def __init__(self, texts, order, discount):
        self.order, self.discount = order, discount
        self.counts = order_counts = Counter(
            ngram for text in texts for ngram in self.grams(text)
        )
        self.tokens = Counter(ngram[-1] for ngram in order_counts.elements())
        for _ in range(order - 1):
            order_counts = Counter(ngram[1:] for ngram in order_counts)
            self.counts = self.counts + order_counts
        self.totals = Counter(ngram[:-1] for ngram in self.counts.elements())
        self.followers = Counter(ngram[:-1] for ngram in self.counts)

    def grams(self, text):
        tokens = (
            ["start"] * (self.order - 1)
            + (text or "").encode().lower().split()
            + ["end"]
        )
        return [
            tuple(tokens[start : start + self.order])
            for start in range(len(tokens) - self.order + 1)
        ]

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.tokens) + 1)
        lower_order_prob = self.probability(ngram[1:])
        history = ngram[:-1]
        if not self.totals[history]:
            return lower_order_prob
        discounted_count = max(self.counts[ngram] - self.discount, 0)
        return (
            discounted_count
            + self.discount * self.followers[history] * lower_order_prob
        ) / self.totals[history]

    def row(self, text):
        counts = [self.tokens[ngram[-1]] for ngram in self.grams(text)]
        total = self.tokens.total()
        unigram_score = sum(
            log10((count + 1) / (total + len(self.tokens) + 1)) for count in counts
        )
        return (
            len(counts),
            sum(map(bool, counts)),
            total,
            unigram_score,
            sum(map(log10, map(self.probability, self.grams(text)))),
        )


def test_reference_model_probabilities_sum_to_one():
    model = KneserNey([random_text(seed, 30, 6) for seed in range(5)], 3, 0.75)
    for history in [
        ("start", "start"),
        (b"w1", b"w2"),
        (b"new", b"w2"),
        (b"w1", b"new"),
    ]:
        assert sum(
            model.probability((*history, token)) for token in [*model.tokens, b"new"]
        ) == pytest.approx(1)


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_scores_match_reference_model_across_blocks(spark, order):
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(random_text(seed, 5 * seed, 5 + seed).title() for seed in range(60)),
        random_text(0, 20_000, 300),
    ]
    rows = [*enumerate(texts), (20, texts[20]), (None, texts[30])]
    docs = with_conflicting_columns(make_corpus(spark, rows))
    scored_df = score_texts(
        docs, F.col("doc_id") % 5 > 0, order, discount=0.75, block_bytes=16_000
    )
    model = KneserNey(
        [text for doc_id, text in rows if doc_id and doc_id % 5], order, 0.75
    )
    assert_same_rows(
        scored_df.collect(),
        [
            (doc_id, bool(doc_id and doc_id % 5), *model.row(text))
            for doc_id, text in rows
        ],
    )


@pytest.mark.parametrize(("order", "team_size"), [(2, 2), (3, 5)])
def test_scores_match_reference_model_with_tree_aggregation(spark, order, team_size):
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *(random_text(seed, 150, 40 + seed) for seed in range(36)),
            ]
        )
    )
    docs = make_corpus(spark, rows).coalesce(1)
    scored_df = score_texts(
        docs,
        F.col("doc_id") % 5 > 0,
        order,
        0.75,
        block_bytes=3500,
        team_size=team_size,
    )
    model = KneserNey([text for doc_id, text in rows if doc_id % 5], order, 0.75)
    assert_same_rows(
        scored_df.collect(),
        [(doc_id, bool(doc_id % 5), *model.row(text)) for doc_id, text in rows],
    )


def test_tree_aggregation_sums_hot_key_and_assigns_one_owner(spark):
    keys = [np.array([2**64 - 1, block << 58], np.uint64) for block in range(40)]
    requests = pa.concat_tables(
        ask(block, block_keys, np.array([[block % 2, block]]), 3)
        for block, block_keys in enumerate(keys)
    )
    with CheckpointManager() as checkpoints:
        responses = aggregate_requests(
            spark.createDataFrame(requests), len(keys), 3, 4, checkpoints
        ).toArrow()
    results = [
        read_responses(block_keys, responses.filter(pc.field("block") == block))
        for block, block_keys in enumerate(keys)
    ]
    assert [sums.tolist() for _, sums in results] == [
        [[20, block]] for block in range(40)
    ]
    (owner,) = (block for block, (is_owner, _) in enumerate(results) if is_owner[0])
    assert owner % 2 == 1


def test_empty_training_set(spark):
    assert score_texts(make_corpus(spark, [(1, "a b")]), F.lit(False)).collect() == [
        (1, False, 3, 0, 0, 0.0, 0.0)
    ]
    assert score_texts(make_corpus(spark, []), F.lit(True)).collect() == []


@pytest.mark.parametrize(
    "rows",
    [
        [[0, -1, 2**63 - 1], [-(2**63), 256, 7]],
        [[0, 0], [255, 1], [256, 1], [1, 2**40]],
        [[0, 0]],
        [[], []],
    ],
)
def test_pack_unpack_round_trip(rows):
    assert unpack(pack(np.array(rows, np.int64))).tolist() == rows


def test_report_matches_reference_sql_and_beats_unigram_baseline_on_held_out_texts(
    spark, sample
):
    report_df = language_model_scores(spark, sample)
    assert_same_table(
        report_df.drop("score").toArrow(), run_reference_sql("unigram_scores", sample)
    )
    score, base_score = (
        report_df.filter("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    )
    assert score > base_score
