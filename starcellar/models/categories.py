"""Item category prediction from item descriptions.

The model is a bag-of-words naive Bayes classifier. Its weights stay in a DataFrame and are applied with a join, so
neither the vocabulary nor the set of categories has to fit on one machine.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starcellar.functions.logic import first_matching_label, last_not_null
from starcellar.functions.parsing import normalise_id
from starcellar.operators.joins import skew_join
from starcellar.schemas import ARRIVAL_ORDER, STAGING_SALES
from starcellar.sources.scratch import checkpoint
from starcellar.sources.warehouse import open_warehouse

SMOOTHING = 0.1
"""Additive smoothing: the pseudo-count added to every (word, category) pair, whether observed or not."""


def predict_missing_category(spark: SparkSession, location: str) -> DataFrame:
    """Predict a category for every item with a description, including 'unlabelled' ones a load would store as Unknown.

    Labelled items whose id ends in 0 or 5 are held out as the 'test' set, so the output can be used for evaluation.
    """
    staged = (
        open_warehouse(spark, location)
        .read(STAGING_SALES)
        .filter(F.isnotnull("itemno"))
    )
    split = first_matching_label(
        {
            "unlabelled": F.isnull("known_category"),
            "test": F.col("itemno").rlike(r"[05]\z"),
        },
        "train",
    )
    items = checkpoint(
        staged.groupBy(normalise_id("itemno").alias("itemno"))
        .agg(
            last_not_null("im_desc", ARRIVAL_ORDER).alias("im_desc"),
            last_not_null("category", ARRIVAL_ORDER).alias("known_category"),
        )
        .filter(F.isnotnull("im_desc"))
        .withColumn("role", split)
    )
    label = F.when(F.col("role") == "train", F.col("known_category"))
    texts = items.select(
        F.col("itemno").alias("id"),
        F.col("im_desc").alias("text"),
        label.alias("label"),
    )
    return items.join(
        predict_labels(texts).toDF("itemno", "predicted_category"), "itemno"
    )


def predict_labels(texts: DataFrame) -> DataFrame:
    """Train on the labelled rows of (``id``, ``text``, ``label``), and predict a ``label`` for every id.

    A text with no words in the training vocabulary falls back to the most frequent label.
    """
    # Uppercase and then lowercase, so that case variants of letters such as the German sharp s compare equal.
    tokens = F.transform(
        F.regexp_extract_all(F.upper("text"), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0), F.lower
    )
    words = checkpoint(
        texts.select("id", "label", F.explode(F.array_distinct(tokens)).alias("word"))
    )
    label_counts = (
        texts.filter(F.isnotnull("label"))
        .groupBy("label")
        .agg(F.count("*").alias("examples"))
    )
    word_counts = (
        words.filter(F.isnotnull("label"))
        .groupBy("word", "label")
        .agg(F.count("*").alias("uses"))
    )

    # Only observed (word, label) pairs need a row: every other in-vocabulary word adds the same smoothing term.
    word_scores = (
        skew_join(words.drop("label"), word_counts, ["word"], "inner")
        .groupBy("id", "label")
        .agg(F.sum(_fixed_point_log(1 + F.col("uses") / SMOOTHING)).alias("evidence"))
    )
    in_vocab_counts = (
        skew_join(words, word_counts, ["word"], "left_semi")
        .groupBy("id")
        .agg(F.count("*").alias("known_words"))
    )
    num_examples = F.col("examples")
    score = (
        _fixed_point_log(num_examples)
        + F.col("evidence")
        - F.col("known_words") * _fixed_point_log(2 + num_examples / SMOOTHING)
    )
    predictions = (
        skew_join(word_scores.join(in_vocab_counts, "id"), label_counts, ["label"])
        .groupBy("id")
        .agg(F.min_by("label", F.struct(-score, "label")).alias("label"))
    )
    most_frequent = label_counts.agg(
        F.min_by("label", F.struct(-num_examples, "label"))
    ).scalar()
    return (
        texts.select("id")
        .join(predictions, "id", "left")
        .select("id", F.coalesce("label", most_frequent).alias("label"))
    )


def _fixed_point_log(value: Column) -> Column:
    """Return the natural log as a fixed-point integer, so sums are independent of row order and ties are exact."""
    return F.floor(F.ln(value) * 1_000_000)
