import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from starcellar.llm.queries import toxicity_scores
from starcellar.llm.storage import read_table
from starcellar.llm.string_kernel import SubsequenceKernel
from starcellar.llm.toxicity import fit_toxicity, sample_labelled_texts, score_toxicity
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    random_text,
    table,
    with_conflicting_columns,
)

# The sentences and obfuscated insults are synthetic test data.
POLITE_WORDS = "you are such a kind clever student and this idea was really quite useful thanks for the studio visit".split()
INSULTS = ["idiot", "stupid", "worthless"]


def make_examples(spark, rows):
    return table(spark, rows, text=pa.string(), toxic=pa.int32())


@pytest.fixture(scope="module")
def model(spark):
    toxic_rows = [
        (
            f"{random_text(seed, 3, POLITE_WORDS)} {INSULTS[seed % 3]} {random_text(-seed, 3, POLITE_WORDS)}",
            1,
        )
        for seed in range(60)
    ]
    toxic_rows += [
        (f"{random_text(seed, 5, POLITE_WORDS)} {word}", 1)
        for seed, word in enumerate(["iddiot", "stupiid", "woorthless"])
    ]
    benign_rows = [(random_text(100 + seed, 7, POLITE_WORDS), 0) for seed in range(200)]
    return fit_toxicity(
        make_examples(
            spark,
            [*toxic_rows, *benign_rows, *benign_rows[:5], (None, 0), ("idiot", None)],
        )
    )


@pytest.mark.parametrize("kernel", [SubsequenceKernel(), SubsequenceKernel(2, 6, 0.5)])
def test_kernel_matches_brute_force_subsequence_counts(kernel):
    def vectorize(word):
        weights, padded = Counter(), f" {word} "
        for indices in combinations(range(len(padded)), kernel.length):
            if (
                skipped := indices[-1] - indices[0] + 1 - kernel.length
            ) <= kernel.max_skipped:
                weights["".join(padded[index] for index in indices)] += (
                    kernel.decay**skipped
                )
        norm = sum(weight**2 for weight in weights.values()) ** 0.5
        return Counter(
            {sequence: weight / norm for sequence, weight in weights.items()}
        )

    words = [
        "".join(random.Random(seed).choices("abé😀", k=seed % 11)) for seed in range(30)
    ]
    vectors = list(map(vectorize, words))
    expected = [
        [sum(a[key] * b[key] for key in a) for b in vectors[:12]] for a in vectors
    ]
    assert np.vstack(list(kernel.rows(words, words[:12]))) == pytest.approx(
        np.array(expected)
    )


def test_detects_obfuscated_insults(spark, model):
    obfuscated = [
        "IDIOT!",
        "i.d.i.o.t",
        "s t u p i d",
        "stuupid",
        "worth-less",
        "worthlxess",
        "idiots",
    ]
    benign = ["idea", "studio", "worth", "student", "idiom"]
    texts = [f"you are really {word} thanks" for word in obfuscated + benign]
    rows = (
        score_toxicity(make_corpus(spark, enumerate(texts)), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in rows if row.toxicity >= 0.5] == texts[: len(obfuscated)]


def test_detects_toxic_passage_in_long_benign_text(spark, model):
    benign_words = random_text(1, 20_000, POLITE_WORDS).split()
    texts = [
        " ".join(
            [
                *benign_words[:offset],
                "you stupid worthless idiot",
                *benign_words[offset:],
            ]
        )
        for offset in (0, 9_998, 20_000)
    ]
    rows = (
        score_toxicity(
            make_corpus(spark, enumerate([*texts, " ".join(benign_words)])), model
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [row.toxicity >= 0.5 for row in rows] == [True, True, True, False]


def test_scores_edge_case_rows(spark, model):
    texts = [*EDGE_CASE_TEXTS, "x" * 300_000, random_text(1, 100_000, POLITE_WORDS)]
    rows = score_toxicity(
        with_conflicting_columns(
            make_corpus(spark, [(None, text) for text in texts * 2])
        ),
        model,
    ).collect()
    assert len(rows) == 2 * len(texts) and all(0 <= row.toxicity < 0.5 for row in rows)
    assert len({(row.text, round(row.toxicity, 12)) for row in rows}) == len(texts)
    assert score_toxicity(make_corpus(spark, []), model).collect() == []


@pytest.mark.parametrize(
    ("rows", "toxic"),
    [
        ([], False),
        ([("a", 0), ("b", None)], False),
        ([("a", 1)], True),
        ([("", 1), ("?", 0)], None),
    ],
)
def test_insufficient_training_data_yields_constant_model(spark, rows, toxic):
    scored_df = score_toxicity(
        make_corpus(spark, enumerate(["a", "other words", None])),
        fit_toxicity(make_examples(spark, rows)),
    )
    (score,) = {row.toxicity for row in scored_df.collect()}
    assert toxic in (None, score >= 0.5)


def test_near_duplicates_do_not_dominate_landmark_selection(spark):
    near_duplicates = [
        (f"{random_text(0, 200)} idiot {number}", 1) for number in range(60)
    ]
    distinct_rows = [
        (random_text(seed, 20) + " worthless" * (seed < 20), int(seed < 20))
        for seed in range(1, 400)
    ]
    assert (
        "worthless"
        in fit_toxicity(
            make_examples(spark, near_duplicates + distinct_rows), landmarks=8
        ).landmarks
    )


def test_benign_word_similar_to_insult_is_not_flagged(spark):
    toxic_rows = [(f"{random_text(seed, 20)} scumbag", 1) for seed in range(40)]
    benign_rows = [
        (random_text(seed, 20) + " scumbar" * (seed < 48), 0) for seed in range(40, 400)
    ]
    model = fit_toxicity(make_examples(spark, toxic_rows + benign_rows), landmarks=16)
    texts = [
        f"{random_text(1000, 20)} {word}" for word in ("scumbag", "scumbaag", "scumbar")
    ]
    rows = (
        score_toxicity(make_corpus(spark, enumerate(texts)), model)
        .orderBy("doc_id")
        .collect()
    )
    assert "scumbar" in model.landmarks and len(model.landmarks) <= 16
    assert [row.toxicity >= 0.5 for row in rows] == [True, True, False]


def test_training_sample_respects_size_limit(spark):
    rows = [(None, 1), (0, None), *((doc_id, 1) for doc_id in range(1, 50))]
    labels_df = table(spark, rows, doc_id=pa.int64(), toxic=pa.int32())
    assert (
        sample_labelled_texts(
            make_corpus(spark, enumerate("x" * 50)), labels_df, 7
        ).collect()
        == [("x", 1)] * 7
    )


def test_held_out_accuracy(spark, large_sample):
    scored_df = toxicity_scores(spark, large_sample).filter("held_out")
    rows = scored_df.join(read_table(spark, large_sample, "labels"), "doc_id").collect()
    assert np.mean([row.predicted for row in rows if row.toxic]) >= 0.9
    assert np.mean([row.predicted for row in rows if not row.toxic]) <= 0.02
