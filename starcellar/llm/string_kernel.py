"""Gap-weighted subsequence kernel for word similarity (Lodhi et al., 2002).

Similarity is based on shared character subsequences, each penalised for the characters it skips. Obfuscated spellings
such as ``idxiot`` and ``stuupid`` therefore remain similar to the original insults. Subsequences that skip too many
characters are pruned, which makes the cost linear in word length (lambda pruning; Seewald and Kleedorfer, 2007).
"""

from collections.abc import Iterator, Sequence
from itertools import combinations
from typing import NamedTuple

import numpy as np

from starcellar.llm.words import sizes_to_offsets, concat_ranges

WORDS_PER_BATCH = 512

_FEATURE_BITS, _SKIP_BITS = 22, 4


class SubsequenceKernel(NamedTuple):
    """Cosine similarity of weighted subsequence vectors. The start and end boundaries of a word count as characters."""

    length: int = 5
    max_skipped: int = 2
    decay: float = 0.8

    def features(
        self, words: Sequence[str]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sparse L2-normalised feature vectors as arrays of word index, subsequence hash and weight."""
        code_points = np.frombuffer(
            f" {'  '.join(words)} ".encode("utf-32-le") if words else b"", np.uint32
        )
        word_ids = np.repeat(
            np.arange(len(words)), np.fromiter(map(len, words), np.int64) + 2
        )
        occurrences = []
        for offsets in combinations(
            range(1, self.length + self.max_skipped), self.length - 1
        ):
            span = offsets[-1]
            count = max(len(code_points) - span, 0)
            hashes = np.zeros(count, np.uint32)
            for offset in (0, *offsets):
                hashes = (
                    (hashes ^ (hashes >> 15)) + code_points[offset : offset + count]
                ) * np.uint32(0x9E3779B1)
            packed_keys = word_ids[:count] << _FEATURE_BITS | hashes >> (
                32 - _FEATURE_BITS
            )
            occurrences.append(
                packed_keys[word_ids[:count] == word_ids[span:]] << _SKIP_BITS
                | (span + 1 - self.length)
            )

        occurrences = np.sort(np.concatenate(occurrences))
        packed_keys = occurrences >> _SKIP_BITS
        is_first = np.diff(packed_keys, prepend=-1) != 0
        decays = self.decay ** np.arange(1 << _SKIP_BITS)
        weights = np.bincount(
            np.cumsum(is_first) - 1, decays[occurrences & (1 << _SKIP_BITS) - 1]
        )
        packed_keys = packed_keys[is_first]
        word_ids = packed_keys >> _FEATURE_BITS
        norms = np.sqrt(np.bincount(word_ids, weights * weights))
        return (
            word_ids,
            packed_keys & (1 << _FEATURE_BITS) - 1,
            weights / norms[word_ids],
        )

    def rows(
        self, words: Sequence[str], landmarks: Sequence[str]
    ) -> Iterator[np.ndarray]:
        """Yield the ``words`` by ``landmarks`` kernel matrix in batches of ``WORDS_PER_BATCH`` rows."""
        landmark_ids, features, landmark_weights = self.features(landmarks)
        feature_order = np.argsort(features)
        landmark_ids = landmark_ids[feature_order]
        landmark_weights = landmark_weights[feature_order]
        unique_features, posting_counts = np.unique(features, return_counts=True)
        offsets = sizes_to_offsets(posting_counts)
        feature_to_slot = np.zeros(
            1 << _FEATURE_BITS, np.min_scalar_type(len(unique_features))
        )
        feature_to_slot[unique_features] = np.arange(1, len(unique_features) + 1)

        for start in range(0, len(words), WORDS_PER_BATCH):
            batch = words[start : start + WORDS_PER_BATCH]
            word_ids, features, weights = self.features(batch)
            slots = feature_to_slot[features]
            match_indices = np.flatnonzero(slots)
            slots = slots[match_indices] - 1
            match_counts = posting_counts[slots]
            postings = concat_ranges(offsets[slots], match_counts)
            flat_indices = (
                np.repeat(word_ids[match_indices] * len(landmarks), match_counts)
                + landmark_ids[postings]
            )
            products = (
                np.repeat(weights[match_indices], match_counts)
                * landmark_weights[postings]
            )
            yield np.bincount(
                flat_indices, products, len(batch) * len(landmarks)
            ).reshape(len(batch), len(landmarks))

    def weighted_sums(
        self, words: Sequence[str], landmarks: Sequence[str], coefficients: np.ndarray
    ) -> np.ndarray:
        """Multiply the kernel matrix by ``coefficients``. Landmarks are summed first, so their count adds no per-word cost."""
        landmark_ids, features, weights = self.features(landmarks)
        feature_totals = np.bincount(
            features, weights * coefficients[landmark_ids], 1 << _FEATURE_BITS
        ).astype(np.float32)
        sums = np.zeros(len(words))
        for start in range(0, len(words), WORDS_PER_BATCH):
            batch = words[start : start + WORDS_PER_BATCH]
            word_ids, features, weights = self.features(batch)
            sums[start : start + len(batch)] = np.bincount(
                word_ids, weights * feature_totals[features], len(batch)
            )
        return sums
