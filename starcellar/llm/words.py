"""Vectorised word tokenisation that avoids creating a Python object per word."""

import string
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

WHITESPACE = string.whitespace.encode()
ASCII_NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())


class Words(NamedTuple):
    """The words in a batch of texts, stored as byte ranges into a shared buffer."""

    data: np.ndarray
    """The UTF-8 bytes of the texts, with spaces around each."""
    in_word: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    origins: np.ndarray
    """Start offset of each text in ``data``."""
    bounds: np.ndarray
    """Index of each text's first word, followed by the total word count."""

    def counts(self) -> np.ndarray:
        """Return the word count of each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.origins)), self.counts())

    def strings(self) -> pa.Array:
        """Return all words, in order, as an Arrow string array."""
        return to_strings(
            self.data[self.in_word], sizes_to_offsets(self.ends - self.starts)
        )

    def spaced(self) -> tuple[bytes, np.ndarray]:
        """Return a buffer of space-terminated words, and their start offsets followed by the total length."""
        data, mask = self.data.copy(), self.in_word.copy()
        data[self.ends], mask[self.ends] = ord(" "), True
        return data[mask].tobytes(), sizes_to_offsets(self.ends - self.starts + 1)

    def characters(self, text_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of the words within one text, in code points."""
        word_slice = slice(self.bounds[text_id], self.bounds[text_id + 1])
        text_offset = self.origins[text_id]
        starts = self.starts[word_slice] - text_offset
        ends = self.ends[word_slice] - text_offset
        continuations = np.flatnonzero(
            self.data[text_offset : text_offset + ends.max(initial=0)] & 0xC0 == 0x80
        )
        return starts - np.searchsorted(continuations, starts), ends - np.searchsorted(
            continuations, ends
        )


def split_words(
    texts: pa.Array,
    separators: bytes = WHITESPACE,
    lower: bool = False,
    ignored: bytes = b"",
) -> Words:
    """Split on ASCII ``separators`` (must include space). ``lower`` lowercases A-Z; ``ignored`` bytes are removed."""
    encoded = texts.cast(pa.large_binary()).to_pylist()
    if ignored:
        encoded = [text.translate(None, ignored) for text in encoded]
    data = b" ".join([b"", *encoded, b""])
    data = data.lower() if lower else data
    in_word = np.frombuffer(
        data.translate(bytes(code not in separators for code in range(256))), bool
    )
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts, ends = boundaries.reshape(-1, 2).T.copy()
    offsets = (
        sizes_to_offsets(np.array([len(text) + 1 for text in encoded], np.int64)) + 1
    )
    return Words(
        np.frombuffer(data, np.uint8),
        in_word,
        starts,
        ends,
        offsets[:-1],
        np.searchsorted(starts, offsets),
    )


def to_strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow string array from a UTF-8 buffer and its offsets."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def encode(strings: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode the strings and return the indices and the dictionary."""
    encoded = strings.dictionary_encode()
    return encoded.indices.to_numpy(), encoded.dictionary


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    return hash_bytes(strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False))


def hash_bytes(strings: Iterable[bytes]) -> np.ndarray:
    """Return a 64-bit hash of each byte string, consistent with ``hash_strings``."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, strings), np.uint64)


def extend_hashes(prefix_hashes: np.ndarray, word_hashes: np.ndarray) -> np.ndarray:
    """Combine each n-gram hash with the next word's hash to get the (n+1)-gram hash."""
    return (prefix_hashes ^ (prefix_hashes >> 29)) * np.uint64(
        0x9E3779B97F4A7C15
    ) + word_hashes


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert the sizes of contiguous segments to their start offsets, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + size) into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def stable_argsort(values: np.ndarray) -> np.ndarray:
    """Stably argsort non-negative integers, using a faster plain sort when value and index pack into one int64."""
    index_bits = len(values).bit_length()
    if int(values.max(initial=0)).bit_length() + index_bits > 63:
        return np.argsort(values, kind="stable")
    packed = values << index_bits | np.arange(len(values))
    packed.sort()
    return packed & (1 << index_bits) - 1


def unique_with_inverse(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique values and the inverse indices of a non-negative integer array."""
    order = stable_argsort(values)
    sorted_values = values[order]
    is_first = np.diff(sorted_values, prepend=-1) != 0
    inverse = np.empty(len(values), np.int64)
    inverse[order] = np.cumsum(is_first) - 1
    return sorted_values[is_first], inverse


def distinct_pairs(
    text_ids: np.ndarray, token_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate (text id, token id) pairs."""
    pairs = np.sort(text_ids << 32 | token_ids)
    pairs = pairs[np.diff(pairs, prepend=-1) != 0]
    return pairs >> 32, pairs & 0xFFFFFFFF
