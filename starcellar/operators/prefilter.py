"""Bloom filter prefiltering, to avoid shuffling rows whose key has no duplicate or join match.

Only key hashes are shuffled. The relevant hashes are added to a Bloom filter, stored as a bounded table of 64-bit
words so that it can be broadcast regardless of row count. A saturated filter yields more false positives, but never
false negatives.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FILTER_WORDS_SETTING = "spark.starcellar.prefilterWords"
DEFAULT_FILTER_WORDS = 2**19

# Each offset starts a 6-bit field of the hash that selects a bit within a word. The higher bits select the word.
_BIT_OFFSETS = range(0, 24, 6)


class DuplicateSplit(NamedTuple):
    """A disjoint split of all input rows. Rows with the same key are always on the same side."""

    suspects: DataFrame
    """All rows with duplicate keys, plus false positives. These still need an exact key comparison."""

    lone: DataFrame
    """Rows whose key is guaranteed to be unique."""


def split_possible_duplicates(df: DataFrame, keys: Sequence[str]) -> DuplicateSplit:
    """Split rows into possible duplicates and rows with unique keys. Null keys compare equal."""
    duplicate_hashes = (
        df.groupBy(F.xxhash64(*keys).alias("_hash")).count().filter("count > 1")
    )
    flagged = _probe_bloom_filter(df, duplicate_hashes, keys, "_suspect")
    return DuplicateSplit(
        flagged.filter("_suspect").drop("_suspect"),
        flagged.filter("NOT _suspect").drop("_suspect"),
    )


def flag_possible_matches(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add ``flag_col``, which is false only if the row's key is not in ``lookup``. Key types must match on both sides."""
    return _probe_bloom_filter(
        df, lookup.select(F.xxhash64(*keys).alias("_hash")), keys, flag_col
    )


def filter_possible_matches(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return all rows whose key is in ``lookup``, plus false positives. Key types must match on both sides."""
    return (
        flag_possible_matches(df, lookup, keys, "_possible")
        .filter("_possible")
        .drop("_possible")
    )


def _probe_bloom_filter(
    df: DataFrame, hashes: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    num_words = int(
        df.sparkSession.conf.get(FILTER_WORDS_SETTING, str(DEFAULT_FILTER_WORDS))
    )
    word_index = F.shiftrightunsigned("_hash", _BIT_OFFSETS.stop) % num_words
    bitmask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(_hash, {offset}) & 63))"
            for offset in _BIT_OFFSETS
        )
    )
    bloom = hashes.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bitmask).alias("_bits")
    )
    # An outer join lets both outcomes reuse one broadcast, and stops Spark from pushing later joins below the filter.
    probed = df.withColumn("_hash", F.xxhash64(*keys)).join(
        F.broadcast(bloom), word_index == F.col("_word"), "left"
    )
    return probed.select(
        *df.columns,
        F.col("_bits").bitwiseAND(bitmask).eqNullSafe(bitmask).alias(flag_col),
    )
