"""Near-duplicate document detection using SimHash (Charikar, 2002) and a self-join of binary tries.

Two fingerprints within a small Hamming distance match exactly on some blocks of bits (Manku et al., 2007). One trie
is built for each combination of blocks, which forms a prefix that must match exactly. The subtries below the prefixes
are independent, so Spark distributes them and each is self-joined using the full distance threshold.
"""

from functools import partial
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcellar.llm.batches import Columns, annotate, group_bounds, map_groups
from starcellar.llm.documents import (
    DOCUMENT_KEY,
    join_selected_documents,
    select_key_and_text,
)
from starcellar.llm.grouping import TILE_KEY, tile_groups, union_sets
from starcellar.llm.hamming_trie import Tries
from starcellar.llm.storage import CheckpointManager
from starcellar.llm.words import split_words
from starcellar.operators.components import connected_components
from starcellar.operators.joins import skew_join
from starcellar.sources.scratch import checkpoint

BITS = 64
SEED = 42

_SUBTRIE_KEY = ["trie", "prefix"]
_TARGET_SUBTRIE_SIZE = 64
_SHINGLES_PER_BATCH = 50_000


def simhash_groups(
    docs: DataFrame, shingle: int = 4, max_distance: int = 4, lane_rows: int = 1000
) -> DataFrame:
    """Group near-duplicates and return ``doc_id``, ``digest``, ``fingerprint``, ``component_id`` and ``kept`` per row.

    Text is split on whitespace and ASCII-lowercased. A text with fewer than ``shingle`` words is a single shingle.
    Every pair of fingerprints with a Hamming distance of at most ``max_distance`` is connected. ``component_id`` is
    the minimum id in the connected component, and that document is the one kept.

    Fingerprints are deduplicated before the join, and subtries with more than ``lane_rows`` keys are tiled. Texts
    without words have fingerprint zero and are matched like any other. Null ids sort last, and ties are broken by
    text digest. Duplicate rows get identical results.
    """
    with CheckpointManager() as checkpoints:
        hashed_df = annotate(
            select_key_and_text(docs),
            partial(_compute_fingerprints, shingle=shingle),
            "fingerprint bigint",
        )
        hashed_df = checkpoints.table(hashed_df.drop("text"))
        fingerprints_df = checkpoints.table(hashed_df.select("fingerprint").distinct())
        components_df = connected_components(
            _find_near_duplicate_edges(
                fingerprints_df, max_distance, lane_rows, checkpoints
            )
        )
        grouped_df = skew_join(
            hashed_df,
            components_df.withColumnRenamed("node", "fingerprint"),
            ["fingerprint"],
        )
        grouped_df = checkpoints.table(
            grouped_df.withColumn("root", F.coalesce("root", "fingerprint"))
        )
        sort_key = F.struct(F.isnull("doc_id").alias("unnamed"), *DOCUMENT_KEY)
        canonical_df = grouped_df.groupBy("root").agg(F.min(sort_key).alias("leader"))
        result_cols = F.col("leader.doc_id").alias("component_id"), (
            sort_key == F.col("leader")
        ).alias("kept")
        return checkpoint(
            skew_join(grouped_df, canonical_df, ["root"], "inner").select(
                *DOCUMENT_KEY, "fingerprint", *result_cols
            )
        )


def drop_near_duplicates(
    docs: DataFrame, shingle: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return one row, with all its columns, for each group found by ``simhash_groups``."""
    return join_selected_documents(
        docs,
        simhash_groups(docs, shingle, max_distance)
        .filter("kept")
        .select(*DOCUMENT_KEY)
        .distinct(),
    )


def _compute_fingerprints(texts: pa.Array, shingle: int) -> Columns:
    words = split_words(texts, lower=True)
    word_buffer, offsets = words.spaced()
    hash_fn = xxhash.xxh64_intdigest
    majority_bits = np.zeros((len(texts), BITS), bool)
    for row, (word_start, word_end) in enumerate(pairwise(words.bounds.tolist())):
        shingle_size = min(shingle, word_end - word_start) or 1
        starts = offsets[word_start : word_end - shingle_size + 1]
        ends = offsets[word_start + shingle_size : word_end + 1] - 1
        bit_counts = np.zeros(BITS, np.int64)
        for batch_start in range(0, len(starts), _SHINGLES_PER_BATCH):
            batch_slice = slice(batch_start, batch_start + _SHINGLES_PER_BATCH)
            shingle_ranges = zip(
                starts[batch_slice].tolist(), ends[batch_slice].tolist(), strict=True
            )
            hashes = np.array(
                [
                    hash_fn(word_buffer[start:end], SEED)
                    for start, end in shingle_ranges
                ],
                np.uint64,
            )
            bit_counts += (
                np.unpackbits(hashes.view(np.uint8))
                .reshape(-1, BITS)
                .sum(axis=0, dtype=np.uint16)
            )
        majority_bits[row] = 2 * bit_counts > len(starts)
    return {"fingerprint": np.packbits(majority_bits).view(np.int64)}


def _prefix_masks(num_keys: int, max_distance: int) -> list[int]:
    """Return a trie prefix mask for each combination of all but ``max_distance`` blocks. Prefixes grow with ``num_keys``."""
    if not 0 <= max_distance <= BITS // 4:
        raise ValueError(f"The distance must be from 0 to {BITS // 4} bits")
    prefix_blocks = 2
    while prefix_blocks < 5 and num_keys > _TARGET_SUBTRIE_SIZE * 2 ** (
        BITS * prefix_blocks / (prefix_blocks + max_distance)
    ):
        prefix_blocks += 1
    block_bounds = (
        np.linspace(0, BITS, prefix_blocks + max_distance + 1).astype(int).tolist()
    )
    block_masks = [(1 << end) - (1 << start) for start, end in pairwise(block_bounds)]
    return (
        np.array(
            [sum(subset) for subset in combinations(block_masks, prefix_blocks)],
            np.uint64,
        )
        .view(np.int64)
        .tolist()
    )


def _find_near_duplicate_edges(
    fingerprints_df: DataFrame,
    max_distance: int,
    lane_rows: int,
    checkpoints: CheckpointManager,
) -> DataFrame:
    masks = _prefix_masks(fingerprints_df.count(), max_distance)
    prefixes = F.array(*(F.col("fingerprint").bitwiseAND(mask) for mask in masks))
    prefixed_df = fingerprints_df.select(
        "fingerprint", F.posexplode(prefixes).alias(*_SUBTRIE_KEY)
    )
    tiled_df = tile_groups(
        prefixed_df, _SUBTRIE_KEY, "fingerprint", lane_rows, checkpoints
    )
    join_fn = partial(_join_tiles, max_distance=max_distance)
    return map_groups(
        tiled_df,
        [*_SUBTRIE_KEY, *TILE_KEY],
        ["lane", "fingerprint"],
        join_fn,
        "node bigint, root bigint",
    )


def _join_tiles(batch: pa.RecordBatch, max_distance: int) -> Columns:
    """Return a spanning forest of the matches in a batch of tiles. Each tile has one or two lanes, with a trie per lane."""
    fingerprints = batch["fingerprint"].to_numpy()
    lane_bounds = group_bounds(batch, [*_SUBTRIE_KEY, *TILE_KEY, "lane"])
    tile_bounds = np.searchsorted(
        lane_bounds, group_bounds(batch, [*_SUBTRIE_KEY, *TILE_KEY])
    )
    roots = np.arange(len(batch))
    for left, right in Tries(fingerprints.view(np.uint64), lane_bounds).close_pairs(
        tile_bounds[:-1], tile_bounds[1:] - 1, max_distance
    ):
        union_sets(roots, left, right)
    has_parent = roots != np.arange(len(batch))
    return {"node": fingerprints[has_parent], "root": fingerprints[roots[has_parent]]}
