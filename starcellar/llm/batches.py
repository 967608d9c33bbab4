"""Helpers for applying vectorised functions to Spark's Arrow batches in chunks of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starcellar.llm.documents import columns_except, join_findings, text_or_empty

Columns = Mapping[str, Sequence | np.ndarray | pa.Array]

CHUNK_BYTES = 1 << 20
_ROW_BYTES = 64


def annotate(
    docs: DataFrame,
    func: Callable[..., Columns],
    schema: str,
    findings: DataFrame | None = None,
    piece_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns in ``schema``, computed by applying ``func`` to arrays of texts.

    Only the text column leaves the JVM. If ``findings`` is given, ``func`` also receives an array of per-document
    findings, with null for documents that have none.
    """
    output_schema = arrow_schema(schema)

    def process_batch(*columns: pa.Array) -> pa.Array:
        chunks = (
            [column[row_slice] for column in columns]
            for row_slice in _chunk_slices(columns[0], piece_bytes)
        )
        return pa.concat_arrays(
            [
                to_record_batch(func(*chunk), output_schema).to_struct_array()
                for chunk in chunks
            ]
        )

    input_df, *findings_cols = (
        (docs,) if findings is None else join_findings(docs, findings)
    )
    result = F.arrow_udf(process_batch, schema)(text_or_empty(), *findings_cols)
    # The inline generator stops the optimiser from re-evaluating the UDF for a filter on its result.
    return input_df.select(
        *columns_except(docs, output_schema.names), F.inline(F.array(result))
    )


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    piece_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Split ``df`` into chunks by the byte size of ``text``, and return the rows that ``func`` produces for each."""
    output_schema = arrow_schema(schema)

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in _chunk_slices(batch["text"], piece_bytes):
                yield to_record_batch(func(batch[row_slice]), output_schema)

    return df.mapInArrow(process_batches, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to batches of complete, sorted groups. Requires bounded group sizes and non-null numeric keys."""
    output_schema = arrow_schema(schema)

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            batch = pa.concat_batches([*pending, batch])
            last_group_start = group_bounds(batch, keys)[-2]
            pending = [batch[last_group_start:]]
            if last_group_start:
                yield to_record_batch(func(batch[:last_group_start]), output_schema)
        for batch in pending:
            yield to_record_batch(func(batch), output_schema)

    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys, *order_by)
        .mapInArrow(process_batches, schema)
    )


def group_bounds(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the total row count."""
    columns = [batch[key].to_numpy() for key in keys]
    key_changed = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.concatenate([[0], np.flatnonzero(key_changed) + 1, [len(batch)]])


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a Spark DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch with the given ``schema`` from a mapping of column names to values."""
    return pa.record_batch(
        [pa.array(columns[field.name], field.type) for field in schema], schema=schema
    )


def _chunk_slices(texts: pa.Array, piece_bytes: int) -> Iterator[slice]:
    """Return row slices such that each chunk holds at most ``piece_bytes``, excluding its first text."""
    cumulative_bytes = np.cumsum(
        pc.binary_length(texts).to_numpy().astype(np.int64) + _ROW_BYTES
    )
    split_points = np.flatnonzero(np.diff(cumulative_bytes // piece_bytes)) + 1
    return (
        slice(*bounds) for bounds in pairwise([0, *split_points.tolist(), len(texts)])
    )
