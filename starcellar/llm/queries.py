"""Reports over a folder of corpus tables: each applies one operator to a whole table and returns a row per input row.

Long operator outputs are reported as digests, so that two runs are cheap to compare.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starcellar.llm.decontamination import decontaminate
from starcellar.llm.embeddings import embedding_groups
from starcellar.llm.language_model import score_texts
from starcellar.llm.mixing import cycling_weights, plan_mix
from starcellar.llm.personal_data import PII_PATTERNS, sanitise
from starcellar.llm.secret_scan import SUSPECTED_SECRET_PATTERNS, scan_secrets
from starcellar.llm.simhash import simhash_groups
from starcellar.llm.spans import Pattern
from starcellar.llm.storage import read_table
from starcellar.llm.substrings import remove_repeats
from starcellar.llm.toxicity import (
    ToxicityModel,
    fit_toxicity,
    sample_labelled_texts,
    score_toxicity,
)


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's suspected secrets (counts by kind and a digest), and all suspected and confirmed spans."""
    spans = F.concat("suspected", "confirmed")
    return scan_secrets(_read_texts(spark, folder)).select(
        "doc_id",
        *_counts_by_kind("suspected", SUSPECTED_SECRET_PATTERNS),
        F.sha2(
            _format_spans(
                F.col("suspected"), SUSPECTED_SECRET_PATTERNS, "start", "rank"
            ),
            256,
        ).alias("base_sha256"),
        _format_spans(spans, SUSPECTED_SECRET_PATTERNS, "start", "rank").alias("spans"),
        F.size("confirmed").cast("bigint").alias("n_confirmed"),
    )


def personal_data_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's identifiers (counts by kind and a digest), and all identifier and revealing-term spans."""
    spans = F.concat("identifiers", "revealing")
    return sanitise(_read_texts(spark, folder)).select(
        "doc_id",
        *_counts_by_kind("identifiers", PII_PATTERNS),
        F.sha2(
            _format_spans(F.col("identifiers"), PII_PATTERNS, "rank", "start"), 256
        ).alias("base_sha256"),
        _format_spans(spans, PII_PATTERNS, "rank", "start").alias("spans"),
        F.size("revealing").cast("bigint").alias("n_revealing"),
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many of each document's words overlap benchmark passages, and which benchmark items they match."""
    return decontaminate(
        _read_texts(spark, folder), read_table(spark, folder, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """Train a toxicity classifier on the folder's labels, holding out a fifth of the ids for evaluation."""
    labels = read_table(spark, folder, "labels").filter(~_in_fold(0, of=5))
    return fit_toxicity(sample_labelled_texts(_read_texts(spark, folder), labels))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's toxicity score, its predicted class, and whether its label was held out."""
    return score_toxicity(
        _read_texts(spark, folder), toxicity_model(spark, folder)
    ).select(
        "doc_id",
        _in_fold(0, of=5).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many of each document's words duplicate an earlier passage, and a digest of the remaining words."""
    normalised_text = F.trim(
        F.regexp_replace(
            F.coalesce("kept_text", F.lit("")), r"[ \t-\r]{2,}|[\t-\r]", " "
        )
    )
    return remove_repeats(_read_texts(spark, folder)).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalised_text, 256).alias("kept_sha256"),
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's SimHash fingerprint and near-duplicate group."""
    return simhash_groups(_read_texts(spark, folder)).select(
        "doc_id",
        F.format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
        "kept",
    )


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Report each vector's near-duplicate count and group."""
    return embedding_groups(read_table(spark, folder, "embeddings"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Report the words sampled from each document for a corpus-sized mix with round-robin source weights 1, 2, 3."""
    return plan_mix(read_table(spark, folder, "documents"), cycling_weights()).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("copies") * F.col("size")).alias("taken"),
        "copies",
        "rate",
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's log probability under a model trained on the corpus. A seventh of the ids is held out."""
    return score_texts(_read_texts(spark, folder), train=~_in_fold(2, of=7)).select(
        "doc_id",
        (~F.col("trained")).alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def _read_texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents").select("doc_id", "text")


def _in_fold(fold: int, of: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % of == fold


def _counts_by_kind(spans_column: str, patterns: Sequence[Pattern]) -> list[Column]:
    return [
        (F.size(spans_column) - F.size(F.array_remove(F.col(spans_column).kind, kind)))
        .cast("bigint")
        .alias(f"n_{kind}")
        for kind, *_ in patterns
    ]


def _format_spans(spans: Column, patterns: Sequence[Pattern], *order_by: str) -> Column:
    """Format spans as comma-separated ``kind:start:end``. Kinds rank in pattern order, with unlisted kinds last."""
    kinds = F.lit([pattern.kind for pattern in patterns])

    def to_sort_struct(span: Column) -> Column:
        sort_keys = {
            "rank": F.array_position(F.array_append(kinds, span.kind), span.kind),
            "start": span.start,
        }
        label = F.concat_ws(":", span.kind, span.start, span.end)
        return F.struct(
            *(sort_keys[name].alias(name) for name in order_by), label.alias("label")
        )

    return F.array_join(F.sort_array(F.transform(spans, to_sort_struct)).label, ",")
