"""Near-duplicate detection using spherical k-means cells (Dhillon and Modha, 2001) and blockwise cosine similarity.

Each vector is assigned to several of its nearest cells, so pairs near a cell boundary are still compared. A pair is
counted only in the first cell it shares, which lets tasks count links without emitting them.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from math import ceil, isqrt, log2

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcellar.llm.grouping import TILE_KEY, tile_groups, union_sets
from starcellar.llm.storage import CheckpointManager
from starcellar.llm.words import concat_ranges
from starcellar.operators.components import connected_components
from starcellar.operators.joins import skew_join
from starcellar.sources.scratch import checkpoint

_KMEANS_ITERATIONS = 10
_SAMPLES_PER_CELL = 32
_MIN_SAMPLES_PER_CELL = 4
_DOT_PRODUCTS_PER_BATCH = 1 << 21


def embedding_groups(
    vectors: DataFrame,
    min_cosine: float = 0.9,
    probes: int | None = None,
    sample_values: int = 1 << 24,
    lane_rows: int = 2000,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and a ``kept`` flag for each (``vec_id``, ``embedding``) row.

    Two rows are linked if they share a cell and their cosine similarity, in double precision, is at least
    ``min_cosine``. Each row is assigned to its ``probes`` nearest cells; the default grows with the number of cells.
    ``component_id`` is the minimum id in the connected component, and the row with that id is kept.

    Centroids are fitted on a sample of at most ``sample_values`` scalar values, which also bounds their size. All rows
    are then assigned and compared. Identical vectors are compared once, and cells larger than ``lane_rows`` are tiled.

    Vectors of different dimensions are never linked. A row with a null id, or whose vector is null, zero, or contains
    a null or non-finite value, has no links and is kept. Duplicate rows link to each other and get identical results.
    """
    rows = vectors.select(F.col("vec_id").cast("bigint"), "embedding")
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_valid = F.coalesce(
        F.isnotnull("vec_id")
        & is_finite
        & F.exists("embedding", lambda value: value != 0),
        F.lit(False),
    )
    hashed = rows.filter(is_valid).withColumn(
        "content", F.unhex(F.sha2(F.col("embedding").cast("string"), 256))
    )
    with CheckpointManager() as checkpoints:
        hashed = checkpoints.table(hashed)
        distinct = hashed.groupBy("content").agg(
            F.min("vec_id").alias("least_id"),
            F.count("*").alias("copies"),
            F.first("embedding").alias("embedding"),
        )
        distinct = checkpoints.table(distinct)
        # Assign ids after checkpointing, so that a retried task sees the rows in the same order.
        distinct = checkpoints.table(
            distinct.withColumn("node", F.monotonically_increasing_id())
        )
        assigned = checkpoints.table(
            _assign_cells(distinct, _fit_centroids(distinct, sample_values), probes)
        )
        members = assigned.select(
            "*", F.explode("cells").alias("cell"), F.size("embedding").alias("length")
        )
        tiles = tile_groups(
            members, ["cell", "length"], "node", lane_rows, checkpoints
        ).groupBy("cell", "length", *TILE_KEY)
        edges = checkpoints.table(
            tiles.applyInArrow(
                lambda tile: _link_similar_vectors(tile, min_cosine),
                "node bigint, root bigint, links bigint",
            )
        )
        labelled = skew_join(
            hashed.select("vec_id", "content"),
            _build_duplicate_groups(distinct, edges, checkpoints),
            ["content"],
            "inner",
        )
        labelled = checkpoint(labelled.drop("content"))
    invalid_rows = rows.filter(~is_valid).select(
        "vec_id", F.lit(0).alias("n_links"), F.col("vec_id").alias("component_id")
    )
    return labelled.unionByName(invalid_rows).withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id"))
    )


def _build_duplicate_groups(
    distinct: DataFrame, edges: DataFrame, checkpoints: CheckpointManager
) -> DataFrame:
    """Compute ``n_links`` and ``component_id`` for each distinct ``content`` hash."""
    link_counts = edges.groupBy("node").agg(F.sum("links").alias("links"))
    nodes = distinct.join(link_counts, "node", "left").join(
        connected_components(edges), "node", "left"
    )
    n_links = F.coalesce("links", F.lit(0)) + F.col("copies") - 1
    nodes = checkpoints.table(
        nodes.select(
            "content",
            "least_id",
            n_links.alias("n_links"),
            F.coalesce("root", "node").alias("root"),
        )
    )
    component_ids = nodes.groupBy("root").agg(F.min("least_id").alias("component_id"))
    return skew_join(nodes, component_ids, ["root"], "inner").select(
        "content", "n_links", "component_id"
    )


def _fit_centroids(distinct: DataFrame, sample_values: int) -> np.ndarray:
    """Fit unit centroids for the most common dimension. About 2 * sqrt(n) cells balances assignment and comparison cost."""
    dim_counts = distinct.groupBy(F.size("embedding").alias("length")).count()
    dim, num_vectors = dim_counts.orderBy(F.desc("count"), "length").first() or (1, 0)
    if not num_vectors:
        return np.ones((1, 1), np.float32)
    num_cells = 2 * isqrt(num_vectors)
    sample_size = max(
        1, min(num_vectors, num_cells * _SAMPLES_PER_CELL, sample_values // dim)
    )
    sample = (
        distinct.filter(F.size("embedding") == dim)
        .orderBy("content")
        .limit(sample_size)
        .select("embedding")
    )
    points = np.vstack(
        [
            _to_unit_vectors(batch["embedding"], dim)
            for batch in sample.toArrow().to_batches(1000)
        ]
    )

    centroids = points[
        : min(num_cells, ceil(sample_size / _MIN_SAMPLES_PER_CELL))
    ].copy()
    for _ in range(_KMEANS_ITERATIONS):
        sums = np.zeros_like(centroids)
        np.add.at(sums, _nearest_centroids(points, centroids, 1)[:, 0], points)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        np.divide(sums, norms, out=centroids, where=norms > 0)
    return centroids


def _assign_cells(
    distinct: DataFrame, centroids: np.ndarray, probes: int | None
) -> DataFrame:
    probes = min(probes or 2 + ceil(log2(len(centroids)) / 2), len(centroids))
    rows = distinct.select("node", "copies", "embedding")
    return rows.mapInArrow(
        partial(_add_cells, centroids, probes),
        f"{rows.schema.toDDL()}, cells array<int>",
    )


def _add_cells(
    centroids: np.ndarray, probes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        cells = _nearest_centroids(
            _to_unit_vectors(batch["embedding"], centroids.shape[1]), centroids, probes
        )
        yield batch.append_column(
            "cells", pa.array(list(cells.astype(np.int32)), pa.list_(pa.int32()))
        )


def _scale_embeddings(embeddings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return flattened values and vector lengths, scaling each vector by a power of two so squares don't overflow."""
    lengths = pc.list_value_length(embeddings).to_numpy()
    values = pc.list_flatten(embeddings).to_numpy().astype(np.float64)
    _, exponents = np.frexp(
        np.maximum.reduceat(np.abs(values), np.cumsum(lengths) - lengths)
    )
    return np.ldexp(values, -np.repeat(exponents, lengths)), lengths


def _to_unit_vectors(embeddings: pa.Array, dim: int) -> np.ndarray:
    """Return ``dim``-dimensional unit vectors for cell assignment, zero-padding shorter ones and wrapping longer ones."""
    values, lengths = _scale_embeddings(embeddings)
    flat_indices = (
        np.repeat(np.arange(len(lengths)) * dim, lengths)
        + concat_ranges(np.zeros_like(lengths), lengths) % dim
    )
    points = np.bincount(flat_indices, values, len(lengths) * dim).reshape(-1, dim)
    return (
        points / np.maximum(np.linalg.norm(points, axis=1, keepdims=True), 1e-30)
    ).astype(np.float32)


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray, k: int) -> np.ndarray:
    blocks = np.array_split(
        points, ceil(len(points) * len(centroids) / _DOT_PRODUCTS_PER_BATCH)
    )
    return np.vstack(
        [
            np.argpartition(block @ centroids.T, -k, axis=1)[:, -k:].copy()
            for block in blocks
        ]
    )


def _link_similar_vectors(tile: pa.Table, min_cosine: float) -> pa.Table:
    """Return each linked vector's number of linked rows and its component root, both local to the tile."""
    num_rows = len(tile)
    points = _scale_embeddings(tile["embedding"].combine_chunks())[0].reshape(
        num_rows, -1
    )
    squared_norms = np.einsum("ij,ij->i", points, points)
    cells = pc.list_flatten(tile["cells"]).to_numpy().reshape(num_rows, -1)
    earlier_cells = np.where(cells < tile["cell"][0].as_py(), cells, -1)
    nodes, copies, lanes = (
        tile[name].to_numpy() for name in ("node", "copies", "lane")
    )
    low_rows, high_rows = (
        np.flatnonzero(lanes == tile[name][0].as_py()) for name in TILE_KEY
    )

    link_counts = np.zeros(num_rows, np.int64)
    roots = np.arange(num_rows)
    high_points = points[high_rows].T
    for block in np.array_split(
        low_rows,
        len(low_rows) * len(high_rows) * cells.shape[1] // _DOT_PRODUCTS_PER_BATCH + 1,
    ):
        a, b = np.nonzero(
            points[block]
            @ high_points
            / np.sqrt(np.outer(squared_norms[block], squared_norms[high_rows]))
            >= min_cosine
        )
        a, b = block[a], high_rows[b]
        shares_earlier_cell = (
            earlier_cells[a][:, :, None] == cells[b][:, None, :]
        ).any(axis=(1, 2))
        is_new_pair = ((a < b) | (lanes[a] != lanes[b])) & ~shares_earlier_cell
        a, b = a[is_new_pair], b[is_new_pair]
        np.add.at(link_counts, a, copies[b])
        np.add.at(link_counts, b, copies[a])
        union_sets(roots, a, b)
    has_links = link_counts > 0
    return pa.table(
        {
            "node": nodes[has_links],
            "root": nodes[roots[has_links]],
            "links": link_counts[has_links],
        }
    )
