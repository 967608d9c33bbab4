"""Exact substring deduplication using relative Lempel-Ziv parsing against a partitioned reference.

A passage's reference is all the text that precedes it in the corpus. Searching every block of it would be quadratic,
so blocks are partitioned by content. A window's anchor is its minimiser, the minimum hash of the short shingles it
contains (Schleimer et al., 2003), and a passage is a run of windows that share an anchor. Identical windows have the
same anchor, so an anchor's block contains every possible source of its passages. Hashes are only used for
partitioning; factors are matched word by word.

1. Count the anchors. A passage with a unique anchor has an empty reference, so its text is never shuffled.
2. Shuffle the remaining passages to their blocks and factorise each against the preceding ones, in corpus order.
3. Treat windows not covered by a factor as original. The rest form each document's duplicate spans.
"""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcellar.llm.batches import (
    Columns,
    annotate,
    group_bounds,
    map_groups,
    map_texts,
)
from starcellar.llm.documents import DOCUMENT_KEY, select_key_and_text
from starcellar.llm.lempel_ziv import ReferenceBlock
from starcellar.llm.spans import SPANS_TYPE, replace_ranges
from starcellar.llm.storage import CheckpointManager
from starcellar.llm.words import (
    encode,
    extend_hashes,
    hash_strings,
    concat_ranges,
    split_words,
)
from starcellar.operators.joins import skew_join
from starcellar.sources.scratch import checkpoint

# A run of consecutive windows in a document: ``first`` is the starting word index and ``windows`` is the window count.
_WINDOW_SCHEMA = "doc_id bigint, digest bigint, first int, windows int"


def remove_repeats(
    docs: DataFrame, width: int = 20, block_passages: int = 1000
) -> DataFrame:
    """Add ``n_words``, ``n_removed``, the duplicate ``spans``, and ``kept_text`` with those spans removed.

    Text is split on whitespace. A word is removed if it lies in a window of ``width`` words that also occurs earlier
    in the input, either under a smaller ``doc_id`` or at an earlier offset in the same text.

    An anchor with more than ``block_passages`` passages is a hot key, so its windows are partitioned by content hash.
    Identical passages are deduplicated to their first occurrence before the shuffle, since each later one is a single
    factor.

    Null, empty and short texts have no windows and are left unchanged. Null ids sort first, and ties are broken by
    digest. Rows with the same id and text are treated as one document and get identical results.
    """
    texts = select_key_and_text(docs)
    with CheckpointManager() as checkpoints:
        candidates_df = _find_candidate_passages(
            texts, width, block_passages, checkpoints
        )
        passages_df = map_texts(
            skew_join(texts, candidates_df, DOCUMENT_KEY, "inner"),
            partial(_extract_passage_words, width=width),
            f"{_WINDOW_SCHEMA}, block bigint, words binary",
        )
        earliest_df = passages_df.groupBy("block", "words").agg(
            F.min(F.struct(*DOCUMENT_KEY, "first")).alias("at")
        )
        earliest_df = earliest_df.select("block", "words", "at.*")
        original_df = map_groups(
            earliest_df,
            ["block"],
            [*DOCUMENT_KEY, "first"],
            partial(_factorise_blocks, width=width),
            _WINDOW_SCHEMA,
        )
        removals = checkpoint(
            checkpoints.table(
                _compute_removal_ranges(
                    candidates_df, checkpoints.table(original_df), width
                )
            )
        )
    deduplicated_df = annotate(
        docs,
        _remove_ranges,
        f"n_words bigint, n_removed bigint, spans {SPANS_TYPE}, kept_text string",
        removals,
    )
    return deduplicated_df.withColumn("kept_text", F.coalesce("kept_text", "text"))


def _find_candidate_passages(
    texts: DataFrame, width: int, block_passages: int, checkpoints: CheckpointManager
) -> DataFrame:
    """Return the passages whose anchor occurs more than once, grouped by document."""
    with CheckpointManager() as temp_checkpoints:
        passages_df = temp_checkpoints.table(
            map_texts(
                texts,
                partial(_split_by_minimiser, width=width),
                f"{_WINDOW_SCHEMA}, anchor bigint",
            )
        )
        shared_anchors_df = checkpoints.table(
            passages_df.groupBy("anchor").count().filter("count > 1")
        )
        candidate = F.struct(
            "first",
            "windows",
            "anchor",
            (F.col("count") > block_passages).alias("crowded"),
        )
        candidates_df = skew_join(passages_df, shared_anchors_df, ["anchor"], "inner")
        return checkpoints.table(
            candidates_df.groupBy(*DOCUMENT_KEY).agg(
                F.collect_set(candidate).alias("suspects")
            )
        )


def _split_by_minimiser(batch: pa.RecordBatch, width: int) -> Columns:
    """Split texts into passages: runs of windows that share the same leftmost minimum-hash shingle."""
    words = split_words(batch["text"])
    codes, vocabulary = encode(words.strings())
    shingle_size = max(1, width * 2 // 5)
    hashes = word_hashes = hash_strings(vocabulary)[codes]
    for length in range(1, shingle_size):
        hashes = extend_hashes(hashes[:-1], word_hashes[length:])

    min_hashes, min_offsets = _sliding_minimum(hashes, width - shingle_size + 1)
    window_counts = np.maximum(words.counts() - width + 1, 0)
    window_starts = concat_ranges(words.bounds[:-1], window_counts)
    boundary_indices = np.flatnonzero(
        np.diff(window_starts + min_offsets[window_starts], prepend=-1)
    )
    passage_starts = window_starts[boundary_indices]
    row_indices = np.searchsorted(words.bounds, passage_starts, "right") - 1
    return {
        **{name: batch[name].take(row_indices) for name in DOCUMENT_KEY},
        "first": passage_starts - words.bounds[row_indices],
        "windows": np.diff(boundary_indices, append=len(window_starts)),
        "anchor": min_hashes[passage_starts].view(np.int64),
    }


def _sliding_minimum(
    values: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum of each sliding window and the offset of its first occurrence, using range doubling."""
    offsets = np.zeros(len(values), np.int32)
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        offsets = np.where(
            values[step:] < values[:-step], offsets[step:] + step, offsets[:-step]
        )
        values = np.minimum(values[step:], values[:-step])
        current_size += step
    return values, offsets


def _extract_passage_words(batch: pa.RecordBatch, width: int) -> Columns:
    """Extract the words of each candidate passage and assign it to a block."""
    words = split_words(batch["text"])
    word_buffer, offsets = words.spaced()
    fields = batch["suspects"].flatten().flatten()
    passage_starts, window_counts, anchors, is_hot_key = (
        field.to_numpy(zero_copy_only=False) for field in fields
    )
    split_counts = np.where(is_hot_key, window_counts, 1)
    row_indices = np.repeat(
        np.repeat(np.arange(len(batch)), batch["suspects"].value_lengths().to_numpy()),
        split_counts,
    )
    passage_starts = concat_ranges(passage_starts, split_counts)
    window_counts = np.repeat(window_counts // split_counts, split_counts)

    word_starts = words.bounds[row_indices] + passage_starts
    byte_ranges = zip(
        offsets[word_starts].tolist(),
        offsets[word_starts + window_counts + width - 1].tolist(),
        strict=True,
    )
    passages = pa.array(
        [word_buffer[start:end] for start, end in byte_ranges], pa.binary()
    )
    block_keys = np.repeat(anchors, split_counts)
    is_hot_key = np.repeat(is_hot_key, split_counts)
    block_keys[is_hot_key] = hash_strings(passages.filter(is_hot_key)).view(np.int64)
    doc_keys = {name: batch[name].take(row_indices) for name in DOCUMENT_KEY}
    return {
        **doc_keys,
        "first": passage_starts,
        "windows": window_counts,
        "block": block_keys,
        "words": passages,
    }


def _factorise_blocks(batch: pa.RecordBatch, width: int) -> Columns:
    """Factorise each block's passages in corpus order and return the windows not covered by any factor."""
    passages = batch["words"].to_pylist()
    original_runs = []
    for start_row, end_row in pairwise(group_bounds(batch, ["block"]).tolist()):
        reference = ReferenceBlock(width)
        for row in range(start_row, end_row):
            passage = tuple(passages[row].split())
            next_window = 0
            for factor in reference.factors(passage) if row > start_row else ():
                original_runs.append((row, next_window, factor.start))
                next_window = factor.end - width + 1
            original_runs.append((row, next_window, len(passage) - width + 1))
            if row + 1 < end_row:
                reference.add(passage)
    row_indices, starts, ends = np.array(
        [run for run in original_runs if run[1] < run[2]]
    ).T
    doc_keys = {name: batch[name].take(row_indices) for name in DOCUMENT_KEY}
    return {
        **doc_keys,
        "first": batch["first"].to_numpy()[row_indices] + starts,
        "windows": ends - starts,
    }


def _compute_removal_ranges(
    candidates_df: DataFrame, original_df: DataFrame, width: int
) -> DataFrame:
    """Return each document's word ``ranges`` covered by candidate windows that are not first occurrences."""

    @F.arrow_udf("array<array<int>>")
    def merge_duplicate_windows(
        candidate_runs: pa.Array, original_runs: pa.Array
    ) -> pa.Array:
        ranges = []
        for runs in zip(candidate_runs, original_runs, strict=True):
            starts = np.sort(
                np.setdiff1d(*map(_window_starts, runs), assume_unique=True)
            )
            is_range_start = np.diff(starts, prepend=-width - 1) > width
            ranges.append(
                np.column_stack(
                    [
                        starts[is_range_start],
                        starts[np.roll(is_range_start, -1)] + width,
                    ]
                ).tolist()
            )
        return pa.array(ranges, pa.list_(pa.list_(pa.int32())))

    original_runs_df = original_df.groupBy(*DOCUMENT_KEY).agg(
        F.collect_list(F.struct("first", "windows")).alias("original")
    )
    return skew_join(candidates_df, original_runs_df, DOCUMENT_KEY).select(
        *DOCUMENT_KEY, merge_duplicate_windows("suspects", "original").alias("ranges")
    )


def _window_starts(runs: pa.ListScalar) -> np.ndarray:
    if not runs.is_valid:
        return np.zeros(0, np.int64)
    return concat_ranges(
        runs.values.field("first").to_numpy(), runs.values.field("windows").to_numpy()
    )


def _remove_ranges(texts: pa.Array, removals: pa.Array) -> Columns:
    words = split_words(texts)
    n_removed = [0] * len(texts)
    spans = [[] for _ in range(len(texts))]
    cleaned_texts = [None] * len(texts)
    for row, removal in enumerate(removals.to_pylist()):
        if removal and removal["ranges"]:
            char_starts, char_ends = words.characters(row)
            n_removed[row] = sum(end - start for start, end in removal["ranges"])
            spans[row] = [
                (int(char_starts[start]), int(char_ends[end - 1]))
                for start, end in removal["ranges"]
            ]
            cleaned_texts[row] = replace_ranges(
                texts[row].as_py(), ((*span, "") for span in spans[row])
            )
    return {
        "n_words": words.counts(),
        "n_removed": n_removed,
        "spans": spans,
        "kept_text": cleaned_texts,
    }
