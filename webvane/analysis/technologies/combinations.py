"""Technology co-occurrence: frequent pairs and itemsets."""

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webvane.functions.snapshots import is_snapshot
from webvane.operators.grouping import aggregate_by
from webvane.operators.lookup import Lookup
from webvane.operators.pairs import find_frequent_pairs
from webvane.pages import read_site_detections
from webvane.runtime import checkpoint, checkpoint_with_metrics
from webvane.sources.latest import get_latest_crawl_date


def technology_pairs(
    spark: SparkSession, data_dir: str, *, min_sites: int = 3
) -> DataFrame:
    """Find technology pairs that co-occur on at least `min_sites` sites, per snapshot.

    `lift` is the ratio of the observed site count to the count expected under independence.
    """
    basket_items = read_site_detections(spark, data_dir).select(
        "table_suffix", F.col("site").alias("basket"), F.col("app").alias("item")
    )
    pairs = find_frequent_pairs(basket_items, ["table_suffix"], min_sites)
    return pairs.withColumnsRenamed(
        {"first": "app_a", "second": "app_b", "baskets": "sites"}
    )


def technology_stacks(
    spark: SparkSession, data_dir: str, *, min_sites: int = 3, min_percent: float = 1.0
) -> DataFrame:
    """Find all frequent technology combinations in the latest audited mobile crawl.

    A stack is frequent if at least `min_sites` sites and `min_percent` of all sites use it. Rare
    technologies are dropped before building per-site baskets, which bounds FP-growth's basket size.
    """
    latest_crawl = get_latest_crawl_date(spark, data_dir)
    detections = read_site_detections(spark, data_dir).filter(
        is_snapshot(latest_crawl, "mobile")
    )
    site_apps = checkpoint(detections.select("site", "app").distinct())
    total_sites = site_apps.agg(F.count_distinct("site")).first()[0]
    min_count = max(min_sites, math.ceil(total_sites * min_percent / 100))

    frequent_apps = Lookup.of(
        site_apps.groupBy("app")
        .count()
        .filter(F.col("count") >= min_count)
        .select("app")
    )
    baskets, basket_count = checkpoint_with_metrics(
        aggregate_by(
            frequent_apps.join(site_apps, "app"), ["site"], items=F.collect_list("app")
        ),
        F.count("*"),
    )
    # FP-growth converts the support fraction back to a count; subtracting 0.5 avoids rounding errors.
    min_support = (min_count - 0.5) / max(basket_count, min_count)
    fp_growth = FPGrowth(
        minSupport=min_support, numPartitions=spark.sparkContext.defaultParallelism
    )
    return fp_growth.fit(baskets).freqItemsets.select(
        F.array_join(F.sort_array("items"), "|").alias("stack"),
        F.size("items").alias("size"),
        F.col("freq").alias("sites"),
        (F.col("freq") / total_sites).alias("support"),
    )
