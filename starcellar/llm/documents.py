"""Document keys and helpers for joining results back to documents, regardless of their other columns.

A document is keyed by its ``doc_id`` and a digest of its text, so results join to the correct text even when ids are
null or duplicated. Rows that match on both are treated as the same document.
"""

from collections.abc import Iterable
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DOCUMENT_KEY = ["doc_id", "digest"]


def text_or_empty() -> Column:
    """Return the ``text`` column as valid UTF-8, replacing null with an empty string."""
    return F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit(""))


def key_columns() -> list[Column]:
    """Return the expressions that compute the ``DOCUMENT_KEY`` columns from a corpus."""
    return [
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.xxhash64(F.col("text").cast("string")).alias("digest"),
    ]


def select_key_and_text(docs: DataFrame) -> DataFrame:
    """Select only the document key and full text of each row."""
    return docs.select(*key_columns(), text_or_empty().alias("text"))


def columns_except(docs: DataFrame, names: Iterable[str]) -> list[Column]:
    """Return all columns except those in ``names``, compared case-insensitively."""
    excluded = {name.lower() for name in names}
    return [
        F.col("`" + name.replace("`", "``") + "`")
        for name in docs.columns
        if name.lower() not in excluded
    ]


def join_findings(docs: DataFrame, findings: DataFrame) -> tuple[DataFrame, Column]:
    """Left-join ``findings`` (at most one row per key). Return the result and a struct of their non-key columns."""
    key_col, payload_col = _temp_column_names(2)
    packed = findings.select(
        F.struct(*DOCUMENT_KEY).alias(key_col),
        F.struct(*columns_except(findings, DOCUMENT_KEY)).alias(payload_col),
    )
    return docs.join(packed, F.struct(*key_columns()) == F.col(key_col), "left"), F.col(
        payload_col
    )


def join_selected_documents(
    docs: DataFrame, selected: DataFrame, **extra_keys: Column
) -> DataFrame:
    """Return one row of ``docs`` per row of ``selected``, adding the non-key columns of ``selected``.

    The join key is ``DOCUMENT_KEY`` plus ``extra_keys``. Multiple matches are deduplicated by keeping the row that
    sorts first by its other columns.
    """
    key_col, payload_col, row_number_col = _temp_column_names(3)
    join_keys = [*DOCUMENT_KEY, *extra_keys]
    added_columns = [name for name in selected.columns if name not in join_keys]
    packed = selected.select(
        F.struct(*join_keys).alias(key_col), F.struct(*added_columns).alias(payload_col)
    )
    doc_key = F.struct(
        *key_columns(), *(column.alias(name) for name, column in extra_keys.items())
    )
    dedup_window = Window.partitionBy(key_col).orderBy(
        F.struct(*columns_except(docs, ["text"])).cast("string")
    )
    matched = (
        docs.withColumn(key_col, doc_key)
        .join(packed, key_col)
        .withColumn(row_number_col, F.row_number().over(dedup_window))
    )
    return matched.filter(F.col(row_number_col) == 1).select(
        *columns_except(docs, added_columns), f"{payload_col}.*"
    )


def _temp_column_names(count: int) -> list[str]:
    return [f"column_{uuid4().hex}" for _ in range(count)]
