"""Five-stage pipeline that turns raw documents into a training mix. Each stage consumes the previous stage's output.

Every stage's output is written to Parquet and read back, so losing an executor recomputes at most part of one stage.
The input directory contains ``documents``, their ``labels`` and the ``benchmark`` used for decontamination. All stages
treat null text as empty, allow null ids, pass extra columns through, and return empty output for empty input.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starcellar.llm.decontamination import decontaminate
from starcellar.llm.mixing import cycling_weights, mix_sources
from starcellar.llm.personal_data import sanitise
from starcellar.llm.queries import toxicity_model
from starcellar.llm.simhash import drop_near_duplicates
from starcellar.llm.storage import read_table
from starcellar.llm.toxicity import score_toxicity
from starcellar.sources.folders import escape_glob
from starcellar.sources.scratch import make_temp_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on ``labels``. Duplicate rows get the same result."""
    scored_df = score_toxicity(_pack_rows(docs), toxicity_model(spark, sf_dir))
    return scored_df.filter(F.col("toxicity") < 0.5).select("row.*")


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash group, keeping the row with the lowest id. Texts with no words form a single group."""
    return drop_near_duplicates(docs, shingle=4, max_distance=4)


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop contaminated documents and strip benchmark passages from the rest. Duplicate rows get the same result."""
    flagged_df = decontaminate(_pack_rows(docs), read_table(spark, sf_dir, "benchmark"))
    return _unpack_with_text(
        flagged_df.filter(~F.col("contaminated")), F.col("clean_text")
    )


def sanitise_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Mask personal identifiers, and generalise or remove the terms that reveal them. No rows are dropped."""
    return _unpack_with_text(sanitise(_pack_rows(docs)), F.col("sanitised_text"))


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Upsample or downsample sources to weights that cycle through 1, 2, 3. ``copy_no`` numbers a document's copies."""
    return mix_sources(docs, cycling_weights())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", remove_benchmark_passages),
    ("personal_data", sanitise_personal_data),
    ("mixing", mix_to_target_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Each output is kept in the shared directory under its stage name."""
    docs = read_table(spark, sf_dir, "documents")
    output_dir = make_temp_path(spark, "corpus")
    for name, stage in STAGES:
        stage_df = stage(spark, docs, sf_dir)
        stage_df.write.parquet(f"{output_dir}/{name}")
        docs = spark.read.schema(stage_df.schema).parquet(
            escape_glob(f"{output_dir}/{name}")
        )
    return docs


def _pack_rows(docs: DataFrame) -> DataFrame:
    """Pack each row into a struct, so that columns added by an operator cannot overwrite the input columns."""
    return docs.select("doc_id", "text", F.struct("*").alias("row"))


def _unpack_with_text(packed_df: DataFrame, text: Column) -> DataFrame:
    """Unpack the original rows and replace their text. Update ``n_chars``, if present, where the text changed."""
    row = F.col("row").withField("text", text)
    if "n_chars" in packed_df.schema["row"].dataType.names:
        row = row.withField(
            "n_chars",
            F.when(text != F.col("text"), F.length(text)).otherwise(
                F.col("row.n_chars")
            ),
        )
    return packed_df.select(row.alias("row")).select("row.*")
