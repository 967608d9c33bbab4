"""Score texts with an unpruned n-gram model of the corpus that is too large for a single machine.

The corpus is tokenised once into blocks. Counts are aggregated across blocks from the highest order down to unigrams,
and each block receives global counts for only the n-grams it contains. It then builds its part of the backoff
automaton from those counts and uses it to score its texts.
"""

import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcellar.llm.backoff_automaton import (
    END,
    FIRST_WORD,
    START,
    BackoffAutomaton,
    NGramCounts,
    extract_ngrams,
)
from starcellar.llm.batches import Columns, map_texts
from starcellar.llm.documents import text_or_empty
from starcellar.llm.shared_counts import (
    REQUEST_SCHEMA,
    aggregate_requests,
    ask,
    pack,
    read_responses,
    unpack,
)
from starcellar.llm.storage import CheckpointManager
from starcellar.llm.words import encode, extend_hashes, hash_bytes, split_words
from starcellar.operators.joins import union_all
from starcellar.sources.scratch import checkpoint

_BLOCK_SCHEMA = "doc_ids array<bigint>, trained array<boolean>, tokens bigint, stream binary, vocabulary binary"
_SCORE_SCHEMA = (
    "doc_id bigint, trained boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, "
    "score double"
)
# Each block is one large row, so the Parquet writer must check the row group size after every row.
_LARGE_ROW_WRITE_OPTIONS = {
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}
# Placeholder tokens hashed for START and END. Words never contain spaces, so they cannot clash with these.
_BOUNDARY_TOKENS = [" start", " end"]


class _CorpusStats(NamedTuple):
    """Aggregate counts over the training texts."""

    vocabulary: int
    unigram_counts: int
    tokens: int


def score_texts(
    docs: DataFrame,
    train: Column,
    order: int = 3,
    discount: float = 0.9,
    block_bytes: int = 3 << 20,
    team_size: int = 2048,
) -> DataFrame:
    """Train on the rows where ``train`` is true, and score every row.

    Tokens are whitespace-separated words, with A-Z lowercased, plus one end token. The result has ``doc_id``,
    ``trained``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, and two log10 probabilities of
    the text: ``score`` under the Kneser-Ney model with the given ``order`` and ``discount``, and ``base_score`` under
    a unigram model with add-one smoothing. To score one corpus against another, pass their union. N-grams are
    identified by 64-bit hashes.

    Each task holds about ``block_bytes`` of text at a time, or a single longer text, and aggregates counts from at
    most about ``team_size`` blocks. Neither setting affects the results.

    A null or empty text consists of just the end token. Duplicate rows are counted once per occurrence and get
    identical scores, and ids may be null. With no training rows only the unknown token exists, so both scores are 0.
    """
    if order < 1 or not 0 < discount <= 1:
        raise ValueError(
            "The order must be positive, and the discount above 0 and at most 1"
        )
    if team_size < 2:
        raise ValueError("A team needs at least two blocks")
    is_training = F.coalesce(train, F.lit(False)).alias("trained")
    texts = docs.select(
        F.col("doc_id").cast("bigint"), is_training, text_or_empty().alias("text")
    )
    with CheckpointManager() as checkpoints:
        blocks = map_texts(texts, _tokenise, _BLOCK_SCHEMA, block_bytes).withColumn(
            "block", F.monotonically_increasing_id()
        )
        blocks = checkpoints.table(blocks, _LARGE_ROW_WRITE_OPTIONS)
        num_blocks, num_tokens = blocks.agg(F.count("*"), F.sum("tokens")).first()
        # Sized so that a shard receives about two blocks' worth of keys from each group of team_size blocks.
        shards = (
            ceil(num_tokens * 4 / block_bytes / ceil(num_blocks / team_size))
            if num_blocks
            else 1
        )

        replies: list[DataFrame] = []
        for length in range(order, 0, -1):
            requests = _map_blocks(
                blocks,
                replies[-1:],
                partial(_count_ngrams, length, shards),
                REQUEST_SCHEMA,
            )
            with CheckpointManager() as agg_checkpoints:
                responses = aggregate_requests(
                    requests, num_blocks, shards, team_size, agg_checkpoints
                )
                replies.append(
                    checkpoints.table(
                        responses.withColumn("length", F.lit(length)),
                        _LARGE_ROW_WRITE_OPTIONS,
                    )
                )

        totals = (
            replies[-1]
            .agg(*(F.sum(F.element_at("owned_sums", index)) for index in (1, 2, -1)))
            .first()
        )
        corpus = _CorpusStats(*(total or 0 for total in totals))
        return checkpoint(
            checkpoints.table(
                _map_blocks(
                    blocks,
                    replies,
                    partial(_score_block, order, discount, corpus),
                    _SCORE_SCHEMA,
                )
            )
        )


def _map_blocks(
    blocks: DataFrame,
    replies: list[DataFrame],
    func: Callable[[pa.Table, pa.Table | None], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each block and its matching rows from ``replies``."""

    def map_without_replies(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                yield from func(pa.table(batch[row : row + 1]), None).to_batches()

    if not replies:
        return blocks.mapInArrow(map_without_replies, schema)
    cogrouped = blocks.groupBy("block").cogroup(
        union_all(replies).drop("owned_sums").groupBy("block")
    )
    return cogrouped.applyInArrow(
        lambda block, block_replies: func(block, block_replies), schema
    )


def _tokenise(batch: pa.RecordBatch) -> Columns:
    words = split_words(batch["text"], lower=True)
    token_ids, vocabulary = encode(words.strings())
    # Give frequent words small ids and sort the many ties by word, so the stream and vocabulary compress better.
    ranking = pa.table({"rarity": -np.bincount(token_ids), "word": vocabulary})
    by_frequency = pc.sort_indices(
        ranking, [("rarity", "ascending"), ("word", "ascending")]
    ).to_numpy()
    stream = np.append(
        START,
        np.insert(
            np.argsort(by_frequency)[token_ids] + FIRST_WORD, words.bounds[1:], END
        ),
    )
    vocabulary_text = "\n".join(
        [
            *_BOUNDARY_TOKENS,
            *vocabulary.take(by_frequency).to_numpy(zero_copy_only=False),
        ]
    )
    return {
        "doc_ids": [batch["doc_id"].to_pylist()],
        "trained": [batch["trained"].to_pylist()],
        "tokens": [len(stream) - 1],
        "stream": [pack(stream[None])],
        "vocabulary": [zlib.compress(vocabulary_text.encode(), level=4)],
    }


class _NGramBlock:
    """A block's n-grams up to a maximum length, with the hash keys that identify them across blocks."""

    def __init__(self, row: pa.Table, max_length: int):
        stream = unpack(row["stream"][0].as_py())[0]
        vocabulary = zlib.decompress(row["vocabulary"][0].as_py()).split(b"\n")
        self.tokens = stream[1:]
        self.sizes = np.diff(np.flatnonzero(stream == END), prepend=0)
        self.trained = np.array(row["trained"][0].as_py())
        self.levels = extract_ngrams(stream, max_length)
        self.keys = [hash_bytes(vocabulary)]
        for level in self.levels[1:]:
            self.keys.append(
                extend_hashes(self.keys[-1][level.prefix], self.keys[0][level.word])
            )

    def occurrences(self, length: int) -> np.ndarray:
        """Count the occurrences of each n-gram in the block's training texts."""
        level = self.levels[length - 1]
        return np.bincount(
            level.at[1:][np.repeat(self.trained, self.sizes)], minlength=len(level.word)
        )

    def read(self, replies: pa.Table, length: int) -> tuple[np.ndarray, np.ndarray]:
        return read_responses(
            self.keys[length - 1], replies.filter(pc.equal(replies["length"], length))
        )


def _count_ngrams(
    length: int, shards: int, row: pa.Table, replies: pa.Table | None
) -> pa.Table:
    """Compute a block's partial ``NGramCounts`` for one length, plus occurrence counts for unigrams.

    Highest-order n-grams have only a raw count. Lower-order counts are derived from the longer n-grams the block owns.
    """
    block = _NGramBlock(row, length + (replies is not None))
    keys = block.keys[length - 1]
    if replies is None:
        counts = [block.occurrences(length)]
    else:
        owned, global_counts = block.read(replies, length + 1)
        suffixes = block.levels[length].suffix[owned]
        prefixes = block.levels[length].prefix[owned]
        count_by_key = partial(np.bincount, minlength=len(keys))
        counts = [
            count_by_key(suffixes),
            count_by_key(prefixes, global_counts[0][owned]).astype(np.int64),
            count_by_key(prefixes),
        ]
    if length == 1:
        counts.append(block.occurrences(1))
    return ask(row["block"][0].as_py(), keys, np.vstack(counts), shards)


def _score_block(
    order: int, discount: float, corpus: _CorpusStats, row: pa.Table, replies: pa.Table
) -> pa.Table:
    block = _NGramBlock(row, order)
    global_counts = [block.read(replies, length)[1] for length in range(1, order + 1)]
    empty_history = NGramCounts(
        *np.array([[0], [corpus.unigram_counts], [corpus.vocabulary]])
    )
    counts = [
        empty_history,
        *(NGramCounts(*lower_order[:3]) for lower_order in global_counts[:-1]),
        NGramCounts(global_counts[-1][0], None, None),
    ]
    automaton = BackoffAutomaton(block.levels, counts, corpus.vocabulary + 1, discount)
    occurrences = global_counts[0][-1][block.tokens]
    sum_per_text = partial(
        np.add.reduceat, indices=np.cumsum(block.sizes) - block.sizes
    )
    return pa.table(
        {
            "doc_id": pc.list_flatten(row["doc_ids"]),
            "trained": block.trained,
            "n_tokens": block.sizes,
            "n_known": sum_per_text((occurrences > 0).astype(np.int64)),
            "train_tokens": np.full(len(block.sizes), corpus.tokens),
            "base_score": sum_per_text(
                np.log10((occurrences + 1) / (corpus.tokens + corpus.vocabulary + 1))
            ),
            "score": sum_per_text(automaton.log_probabilities(block.tokens)),
        }
    )
