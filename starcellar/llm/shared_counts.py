"""Aggregating counts by key across all blocks of a corpus, and returning to each block the totals for its keys.

A block's request includes its local counts, so aggregation and lookup share one shuffle, and the full key table is never
broadcast or collected. Keys are deduplicated within each block. Requests and responses are serialised as packed
arrays, one per block and shard, at a few bytes per key.

With many blocks, requests are merged by tree aggregation: each group of blocks (a ``team``) acts as a single block at
the next level. This bounds each task's fan-in, even for a hot key present in every block, and avoids many small arrays.
"""

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcellar.llm.storage import CheckpointManager
from starcellar.llm.words import stable_argsort

REQUEST_SCHEMA = "block bigint, shard int, numbers binary"
_RESPONSE_SCHEMA = "block bigint, shard int, numbers binary, owned_sums array<bigint>"


def pack(matrix: np.ndarray) -> bytes:
    """Serialise and compress a 2-D array of 64-bit integers.

    Each row is stored as byte planes, omitting the high-order planes that are zero for all of its values.
    """
    rows = np.ascontiguousarray(matrix, "<i8").view("<u8")
    widths = [(int(row.max(initial=0)).bit_length() + 7) // 8 for row in rows]
    planes = b"".join(plane.copy() for plane in _byte_planes(rows, widths))
    return np.array([*rows.shape, *widths], np.int32).tobytes() + pa.compress(
        planes, "zstd", asbytes=True
    )


def unpack(packed: bytes) -> np.ndarray:
    """Deserialise an array written by ``pack``."""
    num_rows, row_length = np.frombuffer(packed, np.int32, 2).tolist()
    widths = np.frombuffer(packed, np.int32, num_rows, offset=8).tolist()
    decompressed = np.frombuffer(
        pa.decompress(packed[8 + 4 * num_rows :], sum(widths) * row_length, "zstd"),
        np.uint8,
    )
    rows = np.zeros((num_rows, row_length), "<i8")
    for plane, values in zip(
        _byte_planes(rows, widths),
        decompressed.reshape(sum(widths), row_length),
        strict=True,
    ):
        plane[:] = values
    return rows


def _byte_planes(rows: np.ndarray, widths: list[int]) -> list[np.ndarray]:
    """Return views of each row's byte planes, from the least significant byte up to the row's width."""
    return [
        row.view(np.uint8)[byte::8]
        for row, width in zip(rows, widths, strict=True)
        for byte in range(width)
    ]


def _request_order(keys: np.ndarray) -> np.ndarray:
    """Return the indices that sort keys by their upper 32 bits, which determine the shard."""
    return stable_argsort((keys >> 32).view(np.int64))


def ask(
    block_id: int, keys: np.ndarray, counts: np.ndarray, num_shards: int
) -> pa.Table:
    """Build a block's requests (``REQUEST_SCHEMA``). ``keys`` are hashes; ``counts`` has one row per metric to sum."""
    order = _request_order(keys)
    keys = keys[order]
    counts = counts.take(order, axis=1)
    shard_ids, shard_starts = np.unique(
        (keys >> 32) * np.uint64(num_shards) >> 32, return_index=True
    )
    shard_slices = zip(
        np.split(keys.view(np.int64), shard_starts[1:]),
        np.split(counts, shard_starts[1:], axis=1),
        strict=True,
    )
    payloads = [
        pack(np.vstack([np.diff(shard_keys, prepend=0), shard_counts]))
        for shard_keys, shard_counts in shard_slices
    ]
    return pa.table(
        {
            "block": np.full(len(shard_ids), block_id),
            "shard": shard_ids.astype(np.int32),
            "numbers": payloads,
        }
    )


def aggregate_requests(
    requests: DataFrame,
    num_blocks: int,
    num_shards: int,
    fan_in: int,
    checkpoints: CheckpointManager,
) -> DataFrame:
    """Sum counts by key across ``num_blocks`` blocks and ``num_shards`` shards, returning one response per request.

    Each key whose first count is positive in any block is owned by exactly one such block, so distinct keys are counted
    once. ``owned_sums`` holds the number of owned keys in a response and their sums, so it adds up to the grand totals.
    Each task receives requests from at most about ``fan_in`` blocks.
    """
    num_groups = ceil(num_blocks / fan_in)
    if num_groups <= 1:
        return requests.groupBy("shard").applyInArrow(
            lambda shard_requests: _ShardAggregate(shard_requests).reply(),
            _RESPONSE_SCHEMA,
        )

    # Shards are key ranges, so each of a group's shards splits into exactly this many shards at the next level.
    split_factor = min(num_groups, fan_in)
    assigned_requests = checkpoints.table(
        requests.withColumn("team", F.pmod(F.xxhash64("block"), F.lit(num_groups)))
    )
    grouped_requests = assigned_requests.groupBy("team", "shard")
    merged_requests = grouped_requests.applyInArrow(
        lambda shard_requests: _ShardAggregate(shard_requests).ask(
            num_shards * split_factor
        ),
        REQUEST_SCHEMA,
    )
    responses = checkpoints.table(
        aggregate_requests(
            merged_requests, num_groups, num_shards * split_factor, fan_in, checkpoints
        )
    )
    responses = responses.withColumn(
        "whole", F.floor(F.col("shard") / split_factor).cast("int")
    ).groupBy("block", "whole")
    return grouped_requests.cogroup(responses).applyInArrow(
        lambda shard_requests, group_responses: _ShardAggregate(shard_requests).reply(
            group_responses
        ),
        _RESPONSE_SCHEMA,
    )


def read_responses(
    keys: np.ndarray, responses: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ownership mask and sums for a block's requested keys, in the order of ``keys``."""
    values = np.hstack(
        [unpack(packed) for packed in responses.sort_by("shard")["numbers"].to_pylist()]
    )
    inverse_order = np.empty(len(keys), np.int64)
    inverse_order[_request_order(keys)] = np.arange(len(keys))
    ordered_values = values.take(inverse_order, axis=1)
    return ordered_values[0] > 0, ordered_values[1:]


class _ShardAggregate:
    """Requests from multiple blocks to one shard, with counts summed by key."""

    def __init__(self, requests: pa.Table):
        self.questions = requests.sort_by("block")
        payloads = [unpack(packed) for packed in self.questions["numbers"].to_pylist()]
        self.cuts = np.cumsum([payload.shape[1] for payload in payloads])[:-1]
        requested_keys = np.concatenate(
            [np.cumsum(payload[0]) for payload in payloads]
        ).view(np.uint64)
        self.keys, self.key_of = np.unique(requested_keys, return_inverse=True)
        counts = np.hstack([payload[1:] for payload in payloads])
        self.sums = np.vstack(
            [np.bincount(self.key_of, values) for values in counts]
        ).astype(np.int64)
        self.claims = np.flatnonzero(counts[0])

    def ask(self, num_shards: int) -> pa.Table:
        """Build the group's merged requests for the next aggregation level."""
        return ask(self.questions["team"][0].as_py(), self.keys, self.sums, num_shards)

    def reply(self, group_responses: pa.Table | None = None) -> pa.Table:
        """Build each block's response from ``group_responses``, or from the local sums at the root of the tree."""
        group_owns_key = np.ones(len(self.keys), bool)
        sums = self.sums
        if group_responses is not None:
            group_owns_key, sums = read_responses(self.keys, group_responses)
        owner_indices = np.full(len(self.keys), len(self.key_of))
        np.minimum.at(owner_indices, self.key_of[self.claims], self.claims)
        block_owns_key = group_owns_key[self.key_of] & (
            owner_indices[self.key_of] == np.arange(len(self.key_of))
        )
        responses = np.split(
            np.vstack([block_owns_key, sums.take(self.key_of, axis=1)]),
            self.cuts,
            axis=1,
        )
        return pa.table(
            {
                "block": self.questions["block"],
                "shard": self.questions["shard"],
                "numbers": [pack(response) for response in responses],
                "owned_sums": [response @ response[0] for response in responses],
            }
        )
