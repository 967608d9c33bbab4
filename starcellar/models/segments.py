"""Store segmentation by category mix."""

import math

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcellar.plans.star import read_known_store_facts, with_labels
from starcellar.schemas import ITEM
from starcellar.session import run_concurrently
from starcellar.sources.scratch import checkpoint
from starcellar.sources.warehouse import open_warehouse

RESTARTS = 3
MAX_ITERATIONS = 50
_MIN_TASKS = 8
_STORES_PER_TASK = 100_000


def segment_stores(spark: SparkSession, location: str, segments: int = 5) -> DataFrame:
    """Cluster stores by the share of their sales lines in each category.

    ``distance`` is the Euclidean distance from a store's category shares to its segment's centroid.
    """
    warehouse = open_warehouse(spark, location)
    facts = with_labels(
        read_known_store_facts(warehouse), warehouse, ITEM, "category_name"
    )
    counts = checkpoint(facts.groupBy("store", "category_name").count())
    stores = counts.groupBy("store").agg(
        F.sum("count").alias("line_count"),
        F.map_from_entries(F.collect_list(F.struct("category_name", "count"))).alias(
            "lines"
        ),
    )
    stores = stores.withColumn(
        "categories", counts.agg(F.sort_array(F.collect_set("category_name"))).scalar()
    )
    shares = F.transform(
        "categories",
        lambda name: F.coalesce(F.col("lines")[name], F.lit(0)) / F.col("line_count"),
    )
    profiles = stores.select("store", "line_count", shares.alias("profile"))
    return cluster(profiles, "store", segments).select(
        "store", "line_count", "segment", "distance"
    )


def cluster(df: DataFrame, key: str, segments: int) -> DataFrame:
    """Run k-means on the ``profile`` array, adding each row's ``segment`` and its ``distance`` to the centroid.

    Uses the lowest-cost model from several seeded restarts. No segment is left empty if there are at least
    ``segments`` distinct profiles.
    """
    row_count = df.count()
    if not row_count:
        return df.withColumns(
            {"segment": F.lit(0).cast("bigint"), "distance": F.lit(0.0)}
        )
    # K-means samples its initial centroids per partition, so reproducibility requires fixed partitioning and row order.
    num_partitions = max(_MIN_TASKS, math.ceil(row_count / _STORES_PER_TASK))
    df = checkpoint(df.repartition(num_partitions, key).sortWithinPartitions(key))
    features = df.withColumn("features", array_to_vector(F.col("profile")))

    def fit(seed: int) -> KMeansModel:
        return KMeans(k=segments, maxIter=MAX_ITERATIONS, tol=1e-6, seed=seed).fit(
            features
        )

    model = min(
        run_concurrently(df.sparkSession, fit, range(RESTARTS)),
        key=lambda fitted: fitted.summary.trainingCost,
    )
    clustered = model.transform(features).select(
        *df.columns, F.col("prediction").cast("bigint").alias("segment")
    )
    non_empty_segments = {
        segment for segment, size in enumerate(model.summary.clusterSizes) if size
    }
    for empty_segment in sorted(set(range(segments)) - non_empty_segments):
        outlier = (
            _with_centroid_distance(clustered)
            .filter("distance > 1e-12")
            .orderBy(F.desc("distance"), key)
            .first()
        )
        if outlier is None:
            break
        matches_outlier = F.col("profile") == F.lit(outlier.profile)
        clustered = clustered.withColumn(
            "segment",
            F.when(matches_outlier, empty_segment).otherwise(F.col("segment")),
        )
    return _with_centroid_distance(clustered)


def _with_centroid_distance(clustered: DataFrame) -> DataFrame:
    centroid = vector_to_array(Summarizer.mean(array_to_vector(F.col("profile"))))
    centroids = clustered.groupBy("segment").agg(centroid.alias("mean"))
    squared_diffs = F.zip_with("profile", "mean", lambda x, mean: (x - mean) ** 2)
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    with_centroids = clustered.join(F.broadcast(centroids), "segment")
    return with_centroids.select(*clustered.columns, distance.alias("distance"))
