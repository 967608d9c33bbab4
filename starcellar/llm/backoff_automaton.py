"""A smoothed n-gram model as a weighted automaton with failure arcs (Allauzen, Mohri and Roark, 2003).

The weights are interpolated Kneser-Ney probabilities (Chen and Goodman, 1999). Each automaton is built for one block of
text and contains only the states and arcs that the block can reach, weighted using corpus-wide counts.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from starcellar.llm.words import unique_with_inverse, stable_argsort

START, END, FIRST_WORD = 0, 1, 2
"""Token ids. A block's token stream is a single START, then each text's words followed by an END."""

_LANE_TOKENS = 32


class NGrams(NamedTuple):
    """A block's distinct n-grams of one order, sorted by prefix and word. Index 0 is the all-START n-gram."""

    prefix: np.ndarray
    """Index of the (n-1)-gram obtained by dropping the last token."""
    word: np.ndarray
    suffix: np.ndarray
    """Index of the (n-1)-gram obtained by dropping the first token."""
    at: np.ndarray
    """Index of the n-gram ending at each position in the token stream."""


class NGramCounts(NamedTuple):
    """Training corpus statistics for each n-gram of one order."""

    count: np.ndarray
    """Occurrence count at the highest order; continuation count (distinct preceding tokens) at lower orders."""
    total: np.ndarray
    """Sum of the counts of the (n+1)-grams that extend this n-gram."""
    followers: np.ndarray
    """Number of distinct (n+1)-grams that extend this n-gram."""


def extract_ngrams(tokens: np.ndarray, order: int) -> list[NGrams]:
    """Extract the n-grams of each length from 1 to ``order``. Every text's history is padded with START tokens."""
    vocab_size = int(tokens.max()) + 1
    empty_history_ids = np.zeros(vocab_size, np.int64)
    levels = [
        NGrams(empty_history_ids, np.arange(vocab_size), empty_history_ids, tokens)
    ]
    continues_text = np.roll(tokens, 1) != END
    word_bits = vocab_size.bit_length()
    while len(levels) < order:
        lower_order_ids = levels[-1].at
        keys, ngram_ids = unique_with_inverse(
            np.roll(lower_order_ids, 1) * continues_text << word_bits | tokens
        )
        suffix = np.empty(len(keys), np.int64)
        suffix[ngram_ids] = lower_order_ids
        levels.append(
            NGrams(keys >> word_bits, keys & (1 << word_bits) - 1, suffix, ngram_ids)
        )
    return levels


class BackoffAutomaton:
    """An automaton whose states are histories. Arcs consume an observed next token; failure arcs drop the oldest token.

    The first entry of ``counts`` is for the empty history. That state has an arc for every token: its discounted
    probability mass is spread uniformly over ``num_outcomes``, the known tokens plus one for all unknown tokens.
    """

    def __init__(
        self,
        levels: Sequence[NGrams],
        counts: Sequence[NGramCounts],
        num_outcomes: int,
        discount: float,
    ):
        self._words = len(levels[0].word)
        self._order = len(levels)
        state_offsets = np.cumsum([0, 1, *(len(level.word) for level in levels[:-1])])
        self._start = state_offsets[len(levels) - 1]
        arcs, failure_arcs = [], []
        probs = np.array([1 / num_outcomes])
        backoff_states = np.zeros(1, np.int64)
        for length, (level, history_stats, ngram_stats) in enumerate(
            zip(levels, counts[:-1], counts[1:], strict=True)
        ):
            total = np.maximum(history_stats.total, 1)
            backoff_weights = np.where(
                history_stats.total > 0, discount * history_stats.followers / total, 1
            )
            failure_arcs.append((backoff_states, np.log10(backoff_weights)))
            backoff_states = state_offsets[length] + level.suffix

            discounted_probs = (
                np.maximum(ngram_stats.count - discount, 0) / total[level.prefix]
            )
            probs = (
                discounted_probs + backoff_weights[level.prefix] * probs[level.suffix]
            )
            is_highest_order = length + 1 == len(levels)
            target = (
                backoff_states
                if is_highest_order
                else state_offsets[length + 1] + np.arange(len(level.word))
            )
            label = (state_offsets[length] + level.prefix) * self._words + level.word
            has_arc = (ngram_stats.count > 0) | (length == 0)
            target = np.where(level.word == END, self._start, target)
            arcs.append((label[has_arc], target[has_arc], np.log10(probs[has_arc])))
        self._label, self._target, self._weight = map(
            np.concatenate, zip(*arcs, strict=True)
        )
        self._failure, self._failure_weight = map(
            np.concatenate, zip(*failure_arcs, strict=True)
        )

    def log_probabilities(self, tokens: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each token, scanning left to right from the start state.

        The tokens are split into vectorised lanes that advance in lockstep. A state depends only on the last
        ``order - 1`` tokens, so each lane first consumes that context to reach the same state as a sequential scan.
        """
        context_len = self._order - 1
        padded = np.concatenate(
            [
                np.full(context_len, END),
                tokens,
                np.full(-len(tokens) % _LANE_TOKENS, END),
            ]
        )
        lane_offsets = np.arange(0, len(tokens), _LANE_TOKENS)
        states = np.full(len(lane_offsets), self._start)
        step_weights = [
            self._read(states, padded[lane_offsets + step])
            for step in range(context_len + _LANE_TOKENS)
        ]
        return np.column_stack(step_weights[context_len:]).ravel()[: len(tokens)]

    def _read(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Advance each state in place by its token, and return the summed weights of the arcs traversed."""
        # Look up arcs in label order, so that consecutive binary searches have good cache locality.
        weights = np.zeros(len(states))
        pending = stable_argsort(states * self._words + tokens)
        while len(pending):
            labels = states[pending] * self._words + tokens[pending]
            arc_ids = np.searchsorted(self._label, labels, "right") - 1
            has_arc = self._label[arc_ids] == labels
            matched = pending[has_arc]
            arc_ids = arc_ids[has_arc]
            pending = pending[~has_arc]
            weights[matched] += self._weight[arc_ids]
            states[matched] = self._target[arc_ids]
            weights[pending] += self._failure_weight[states[pending]]
            states[pending] = self._failure[states[pending]]
        return weights
