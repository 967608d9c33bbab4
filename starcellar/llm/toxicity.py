"""Toxicity classifier: an SVM with a subsequence string kernel and a Nyström approximation.

The kernel between two texts is the mean word kernel over all their word pairs. A labelled text can therefore be a
single sentence or a document treated as a bag of sentences (the set kernel of Gärtner et al., 2002). Projecting
onto a few hundred landmark words (Williams and Seeger, 2001) reduces training to a small linear problem, and scoring
to one pass over the subsequences of each distinct word.
"""

import string
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcellar.llm.batches import CHUNK_BYTES, Columns, annotate, map_texts
from starcellar.llm.documents import text_or_empty
from starcellar.llm.storage import CheckpointManager
from starcellar.llm.string_kernel import WORDS_PER_BATCH, SubsequenceKernel
from starcellar.llm.words import (
    distinct_pairs,
    encode,
    sizes_to_offsets,
    stable_argsort,
    split_words,
    to_strings,
)

MAX_EXAMPLES = 16_000
# Target margins for training. An empty text scores exactly HARMLESS, so only words can make a text toxic. The TOXIC
# margin is wider (Li and Shawe-Taylor, 2003) so that an obfuscated insult with a weaker signal still crosses zero.
HARMLESS, TOXIC = -1.0, 2.0
# Smoothing term added to the word count when averaging, so one outlier word can't flag a very short text.
NEUTRAL_WORDS = 50
# Words are deduplicated within passages of this length, so repetition neither inflates a score nor dilutes an insult.
PASSAGE_WORDS = 100

_EXAMPLES_PER_TASK = 500
_MAX_NEWTON_STEPS = 100
_PRECISION = 2.0**-20
# Keeps the highest-scoring harmless passage just below the threshold derived from it.
_MARGIN_EPSILON = 1e-6


class ToxicityModel(NamedTuple):
    """Fitted SVM. A text's margin is ``bias`` plus the weighted sum of its kernel values with the ``landmarks``."""

    kernel: SubsequenceKernel
    landmarks: list[str]
    weights: np.ndarray
    bias: float
    passage_limit: float = 0.0
    """Margin threshold at which a single passage makes the whole text toxic."""


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> DataFrame:
    """Return ``text`` and ``toxic`` for at most ``max_examples`` labels, sampled by a hash of ``doc_id``.

    Labels are sampled before the join to bound the broadcast size. Null ids and labels are dropped.
    """
    valid_labels = labels.select("doc_id", "toxic").dropna()
    sampled_labels = valid_labels.orderBy(F.xxhash64("doc_id"), "toxic").limit(
        max_examples
    )
    return (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .select("text", "toxic")
    )


def fit_toxicity(
    examples: DataFrame,
    kernel: SubsequenceKernel = SubsequenceKernel(),
    landmarks: int = 256,
    cost: float = 3.0,
    max_examples: int = MAX_EXAMPLES,
) -> ToxicityModel:
    """Train on (``text``, ``toxic``) rows: sentences or longer texts, labelled 1 or 0.

    Uses at most ``max_examples`` distinct rows, sampled by hash; only their kernel values are collected to the driver.
    ``cost`` trades off margin violations against the weight norm. Unlabelled rows are dropped. If either class is
    missing, the model is constant: toxic if every example is toxic, and harmless otherwise.

    Long texts are more likely to contain an outlier passage. The passage threshold is therefore the highest passage
    margin among harmless examples classified as harmless overall, clamped between the decision boundary and ``TOXIC``.
    """
    df = examples.select(
        text_or_empty().alias("text"), (F.col("toxic").cast("int") == 1).alias("toxic")
    ).dropna()
    with CheckpointManager() as checkpoints:
        df = checkpoints.table(df.withColumn("draw", F.xxhash64("text", "toxic")))
        sampled_hashes = (
            df.select("draw", "toxic").distinct().orderBy("draw").limit(max_examples)
        )
        max_hash, num_examples, num_toxic = sampled_hashes.agg(
            F.max("draw"), F.count("*"), F.count_if("toxic")
        ).first()
        if num_toxic in (0, num_examples):
            return ToxicityModel(
                kernel, [], np.zeros(0), TOXIC if num_toxic else HARMLESS
            )

        sample = checkpoints.table(df.filter(F.col("draw") <= max_hash).distinct())
        sample = sample.repartition(num_examples // _EXAMPLES_PER_TASK + 1, "draw")
        landmark_words = _select_landmarks(
            _compute_word_polarity(sample, num_toxic / num_examples, checkpoints),
            kernel,
            landmarks,
        )
        embedded = annotate(
            sample, partial(_kernel_means, kernel, landmark_words), "means array<float>"
        )
        table = embedded.select("draw", "toxic", "means").toArrow().sort_by("draw")

        means = (
            pc.list_flatten(table["means"])
            .to_numpy()
            .reshape(num_examples, len(landmark_words))
        )
        projection = _nystrom_projection(kernel, landmark_words)
        features = means @ projection
        weights = _fit_svm(
            features,
            table["toxic"].to_numpy(),
            cost / (features.var(axis=0).sum() or 1),
        )
        model = ToxicityModel(kernel, landmark_words, projection @ weights, HARMLESS)
        return model._replace(
            passage_limit=_fit_passage_threshold(sample.filter(~F.col("toxic")), model)
        )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``toxicity`` column from 0 to 1: the greater of the whole-text score and the highest passage score.

    The score is 0.5 for a text on the SVM decision boundary, and for a passage at the model's ``passage_limit``.
    Rows are scored independently, without a shuffle, so duplicates get the same score. A text with no words is scored
    on the model's bias alone, giving about 0.05.
    """
    return annotate(
        docs,
        partial(_score_texts, model),
        "toxicity double",
        piece_bytes=8 * CHUNK_BYTES,
    )


def _tokenise_and_filter(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Tokenise and deduplicate words within each passage. Return their text ids, token ids and the vocabulary."""
    text_ids, passage_starts, token_ids, vocabulary = _tokenise(texts)
    passage_starts, token_ids = distinct_pairs(passage_starts, token_ids)
    return text_ids[passage_starts], token_ids, vocabulary


def _tokenise(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """Return the text id, passage start index and token id of each word, in order, plus the vocabulary.

    Lowercases the text, strips punctuation and merges s p a c e d letters into one token.
    """
    words = split_words(pc.utf8_lower(texts), ignored=string.punctuation.encode())
    text_ids = words.owners()
    sizes = words.ends - words.starts
    is_boundary = np.ones(len(sizes) + 1, bool)
    is_boundary[1:-1] = (
        (sizes[1:] > 1) | (sizes[:-1] > 1) | (text_ids[1:] != text_ids[:-1])
    )
    token_ids, vocabulary = encode(
        to_strings(words.data[words.in_word], sizes_to_offsets(sizes)[is_boundary])
    )
    positions = np.flatnonzero(is_boundary[:-1])
    text_ids = text_ids[positions]
    is_passage_start = (
        np.diff(
            positions - (positions - words.bounds[text_ids]) % PASSAGE_WORDS, prepend=-1
        )
        != 0
    )
    return (
        text_ids,
        np.flatnonzero(is_passage_start)[np.cumsum(is_passage_start) - 1],
        token_ids,
        vocabulary,
    )


def _select_landmarks(
    words: DataFrame, kernel: SubsequenceKernel, count: int
) -> list[str]:
    """Select the words most associated with toxic texts, similar harmless words, and the most frequent words.

    A kernel that matches ``sccum`` to an insult also matches ``scrum``. Giving the harmless word its own landmark
    lets the model suppress that false positive without lowering the insult's score.
    """
    toxic_words = words.filter("leaning > 0").orderBy(
        F.desc("leaning"), F.xxhash64("word")
    )
    toxic_weights = {
        row.word: row.leaning**2
        for row in toxic_words.limit(count - count // 2).collect()
    }
    harmless = words.filter("leaning <= 0").withColumn("text", F.col("word"))
    similar = annotate(
        harmless, partial(_compute_similarity, kernel, toxic_weights), "likeness double"
    ).filter("likeness > 0")
    confusion_score = F.col("likeness") * F.sqrt(F.col("texts") - F.col("toxic"))
    hard_negatives = (
        similar.orderBy(confusion_score.desc(), "word")
        .limit(count // 2 - count // 8)
        .collect()
    )
    frequent_words = (
        words.orderBy(F.desc("texts"), "word")
        .limit(count // 2 - len(hard_negatives))
        .collect()
    )
    return sorted(
        {*toxic_weights, *(row.word for row in hard_negatives + frequent_words)}
    )


def _compute_similarity(
    kernel: SubsequenceKernel, weights: dict[str, float], words: pa.Array
) -> Columns:
    return {
        "likeness": kernel.weighted_sums(
            words.to_pylist(), list(weights), np.array(list(weights.values()))
        )
    }


def _compute_word_polarity(
    sample: DataFrame, toxic_ratio: float, checkpoints: CheckpointManager
) -> DataFrame:
    """Compute each word's document frequency, overall (``texts``) and ``toxic``, and its toxic polarity (``leaning``).

    Texts with the same label are deduplicated by the MinHash of their word bigrams. Otherwise rare words from a toxic
    text with many near-duplicates would outrank the actual insults.
    """
    bigram_hashes = F.zip_with(
        "words",
        F.slice("words", 2, F.size("words")),
        lambda left, right: F.xxhash64(left, right),
    )
    duplicate_groups = sample.withColumn("words", F.split("text", " ")).groupBy(
        F.array_min(bigram_hashes), "toxic"
    )
    deduplicated = duplicate_groups.agg(F.min("text").alias("text")).select(
        "text", "toxic"
    )
    partial_counts = map_texts(
        deduplicated, _count_words, "word string, texts bigint, toxic bigint"
    )
    words = partial_counts.groupBy("word").agg(
        F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic")
    )
    # Use twice the toxic ratio as the baseline, so a frequent word isn't selected for a weak association.
    expected = F.col("texts") * min(2 * toxic_ratio, (1 + toxic_ratio) / 2)
    return checkpoints.table(
        words.withColumn("leaning", (F.col("toxic") - expected) / F.sqrt(expected + 1))
    )


def _count_words(batch: pa.RecordBatch) -> Columns:
    text_ids, token_ids, vocabulary = _tokenise_and_filter(batch["text"])
    text_ids, token_ids = distinct_pairs(text_ids, token_ids)
    toxic_tokens = token_ids[batch["toxic"].to_numpy(zero_copy_only=False)[text_ids]]
    return {
        "word": vocabulary,
        "texts": np.bincount(token_ids),
        "toxic": np.bincount(toxic_tokens, minlength=len(vocabulary)),
    }


def _kernel_means(
    kernel: SubsequenceKernel, landmarks: list[str], texts: pa.Array
) -> Columns:
    """Compute the mean kernel value between each text and each landmark."""
    text_ids, token_ids, vocabulary = _tokenise_and_filter(texts)
    batch_ids, offsets = np.divmod(token_ids, WORDS_PER_BATCH)
    sums = np.zeros((len(texts), len(landmarks)))
    for batch_id, rows in enumerate(kernel.rows(vocabulary.to_pylist(), landmarks)):
        indices = np.flatnonzero(batch_ids == batch_id)
        counts = np.bincount(
            text_ids[indices] * len(rows) + offsets[indices],
            minlength=len(texts) * len(rows),
        )
        sums += counts.reshape(len(texts), len(rows)) @ rows
    sizes = np.bincount(text_ids, minlength=len(texts)) + NEUTRAL_WORDS
    return {"means": list((sums / sizes[:, None]).astype(np.float32))}


def _nystrom_projection(kernel: SubsequenceKernel, landmarks: list[str]) -> np.ndarray:
    """Return the projection from landmark kernel values to features whose dot products approximate the kernel."""
    eigvals, eigvecs = np.linalg.eigh(
        np.vstack([np.zeros((0, len(landmarks))), *kernel.rows(landmarks, landmarks)])
    )
    is_stable = eigvals > 1e-8
    return eigvecs[:, is_stable] / np.sqrt(eigvals[is_stable])


def _fit_svm(features: np.ndarray, is_toxic: np.ndarray, cost: float) -> np.ndarray:
    """Minimise the squared hinge loss by Newton's method (Keerthi and DeCoste, 2005), with ``HARMLESS`` as the bias."""
    signed_features = features * np.where(is_toxic, 1, -1)[:, None]
    target_margins = np.where(is_toxic, TOXIC - HARMLESS, 0)
    ridge = np.eye(features.shape[1]) / cost

    def loss(weights: np.ndarray) -> float:
        return weights @ weights / cost + np.sum(
            np.maximum(target_margins - signed_features @ weights, 0) ** 2
        )

    weights = np.zeros(features.shape[1])
    for _ in range(_MAX_NEWTON_STEPS):
        is_support = signed_features @ weights <= target_margins
        support = signed_features[is_support]
        step = (
            np.linalg.solve(
                ridge + support.T @ support, support.T @ target_margins[is_support]
            )
            - weights
        )
        while loss(weights + step) > loss(weights):
            step /= 2
        weights += step
        if np.allclose(step, 0):
            break
    return weights


def _fit_passage_threshold(harmless: DataFrame, model: ToxicityModel) -> float:
    margins = annotate(
        harmless,
        partial(_compute_margins, model),
        "whole double, worst double",
        piece_bytes=8 * CHUNK_BYTES,
    )
    (max_margin,) = margins.filter("whole < 0").agg(F.max("worst")).first()
    return (
        0.0
        if max_margin is None
        else min(max(max_margin + _MARGIN_EPSILON, 0.0), TOXIC)
    )


def _score_texts(model: ToxicityModel, texts: pa.Array) -> Columns:
    margins = _compute_margins(model, texts)
    return {
        "toxicity": (
            1
            + np.tanh(
                1.5
                * np.maximum(margins["whole"], margins["worst"] - model.passage_limit)
            )
        )
        / 2
    }


def _compute_margins(model: ToxicityModel, texts: pa.Array) -> Columns:
    """Compute each text's overall margin (``whole``) and its highest passage margin (``worst``)."""
    text_ids, passage_starts, token_ids, vocabulary = _tokenise(texts)
    word_scores = model.kernel.weighted_sums(
        vocabulary.to_pylist(), model.landmarks, model.weights
    )
    max_passage_means = _max_passage_means(text_ids, token_ids, word_scores, len(texts))
    passage_starts, token_ids = distinct_pairs(passage_starts, token_ids)
    sizes = np.bincount(text_ids[passage_starts], minlength=len(texts)) + NEUTRAL_WORDS
    text_means = (
        np.bincount(text_ids[passage_starts], word_scores[token_ids], len(texts))
        / sizes
    )
    return {"whole": text_means + model.bias, "worst": max_passage_means + model.bias}


def _max_passage_means(
    text_ids: np.ndarray, token_ids: np.ndarray, word_scores: np.ndarray, num_texts: int
) -> np.ndarray:
    """Return each text's highest mean score over sliding windows of ``PASSAGE_WORDS`` words (all words, if fewer)."""
    positions = np.arange(len(token_ids))
    bounds = np.searchsorted(text_ids, np.arange(num_texts + 1))
    # A word counts only in windows where it is not a repeat: those starting from ``first_window`` up to its position.
    first_window = np.maximum(positions - PASSAGE_WORDS + 1, bounds[text_ids])
    order = stable_argsort(token_ids.astype(np.int64))
    first_window[order[1:]] = np.maximum(
        first_window[order[1:]],
        np.where(np.diff(token_ids[order]) == 0, order[:-1] + 1, 0),
    )
    # Quantise so that the sums are exact and a text's score doesn't depend on earlier texts in the batch.
    scores = (np.round(word_scores / _PRECISION) * _PRECISION)[token_ids]
    means = (
        np.cumsum(np.bincount(first_window, scores, len(token_ids)) - scores) + scores
    )
    means /= (
        np.cumsum(np.bincount(first_window, minlength=len(token_ids)))
        - positions
        + NEUTRAL_WORDS
    )
    means[positions > np.maximum(bounds[1:] - PASSAGE_WORDS, bounds[:-1])[text_ids]] = (
        -np.inf
    )
    max_means = np.zeros(num_texts)
    has_words = np.diff(bounds) > 0
    max_means[has_words] = np.maximum.reduceat(means, bounds[:-1][has_words])
    return max_means
