"""Clustering of page tests by page weight per resource type."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webvane.defaults import SEED
from webvane.errors import WebvaneError
from webvane.runtime import checkpoint, checkpoint_with_metrics
from webvane.sources.tables import read_table

RESOURCE_SIZE_COLUMNS = ("bytes_html", "bytes_css", "bytes_js", "bytes_img")
MAX_STARTS = 5
TESTS_PER_TASK = 200_000
MIN_TASKS = 4


def page_weight_profiles(
    spark: SparkSession, data_dir: str, *, profiles: int = 5, seed: int = SEED
) -> DataFrame:
    """Cluster page tests into profiles using k-means on log HTML, CSS, JavaScript and image sizes.

    Profiles are numbered in ascending order of JavaScript size.
    """
    resource_sizes = (
        read_table(spark, data_dir, "summary_pages")
        .filter(F.forall(F.array(*RESOURCE_SIZE_COLUMNS), lambda size: size > 0))
        .select("page_id", *RESOURCE_SIZE_COLUMNS)
        .distinct()
    )
    tests, test_count = checkpoint_with_metrics(resource_sizes, F.count("*"))
    # Random initialisation depends on partitioning and row order, so derive both from the data alone.
    num_partitions = MIN_TASKS + test_count // TESTS_PER_TASK
    points = (
        tests.groupBy(*RESOURCE_SIZE_COLUMNS)
        .count()
        .repartition(num_partitions, F.xxhash64(*RESOURCE_SIZE_COLUMNS))
    )
    points = checkpoint(points.sortWithinPartitions(*RESOURCE_SIZE_COLUMNS))
    num_clusters = min(profiles, points.count())
    if num_clusters < 2:
        return tests.select("page_id", F.lit(0).alias("profile"))

    features = array_to_vector(F.array(*map(F.ln, RESOURCE_SIZE_COLUMNS)))
    points = points.withColumn("features", features)
    for attempt in range(MAX_STARTS):
        model = KMeans(
            k=num_clusters,
            initSteps=num_clusters,
            maxIter=100,
            tol=5e-3,
            weightCol="count",
            seed=seed + attempt,
        ).fit(points)
        clusters = _sort_clusters_by_page_weight(model.transform(points))
        # k-means can produce an empty cluster; if it does, retry with a different seed.
        if len(clusters) == num_clusters:
            break
    else:
        raise WebvaneError(
            f"{MAX_STARTS} starts gave fewer than {num_clusters} profiles."
        )

    profile = F.array_position(F.lit(clusters), F.col("prediction")).cast("int") - 1
    predictions = model.transform(tests.withColumn("features", features))
    return predictions.select("page_id", profile.alias("profile"))


def _sort_clusters_by_page_weight(predictions: DataFrame) -> list[int]:
    mean_log_js_bytes = F.sum(F.col("count") * F.ln("bytes_js")) / F.sum("count")
    means = predictions.groupBy("prediction").agg(mean_log_js_bytes).collect()
    return [cluster for cluster, _ in sorted(means, key=lambda row: row[::-1])]
