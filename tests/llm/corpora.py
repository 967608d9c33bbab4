"""Small synthetic corpora for the tests."""

import random
from collections.abc import Iterable, Sequence

import duckdb
import numpy
import pyarrow
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from starcellar.sql_files import read_sql

# Null, empty, whitespace-only, a single word, unusual whitespace, and multi-byte characters (two to four bytes).
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "word",
    "no break\x1fhere \x00",
    "Élan ÉLAN ſ 日本語 😀 x",
]
# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    "digest",
    "row",
    "found",
    "count",
    "size",
    "spans",
    "N_WORDS",
    "root",
    "copies",
    "toxicity",
    "a.b`c",
]


def make_corpus(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a corpus DataFrame from (``doc_id``, ``text``) tuples."""
    return table(spark, rows, doc_id=pyarrow.int64(), text=pyarrow.string())


def table(
    spark: SparkSession, rows: Iterable[tuple], **column_types: pyarrow.DataType
) -> DataFrame:
    records = [dict(zip(column_types, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pyarrow.Table.from_pylist(records, pyarrow.schema(column_types))
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def random_text(
    seed: int, num_words: int, vocabulary: int | Sequence[str] = 5000
) -> str:
    """Generate random text. ``vocabulary`` is either a word list or the size of a synthetic vocabulary."""
    choices = (
        [f"w{i}" for i in range(vocabulary)]
        if isinstance(vocabulary, int)
        else vocabulary
    )
    return " ".join(random.Random(seed).choices(choices, k=num_words))


def collect_by_id(df: DataFrame) -> dict[int, Row]:
    return {row[0]: row for row in df.collect()}


def label_components(adjacency: numpy.ndarray) -> list[int]:
    """Label each node of a symmetric adjacency matrix with the smallest index in its connected component."""
    labels = numpy.arange(len(adjacency))
    while (
        (neighbour_min := numpy.where(adjacency, labels, labels[:, None]).min(axis=1))
        < labels
    ).any():
        labels = numpy.minimum(labels, neighbour_min)
    return labels.tolist()


def run_reference_sql(name: str, folder: str) -> pyarrow.Table:
    with duckdb.connect() as connection:
        for view in ("documents", "benchmark"):
            connection.execute(f"CREATE VIEW {view} AS FROM '{folder}/{view}.parquet'")
        return connection.sql(read_sql(name)).to_arrow_table()
