"""Technology additions, removals and replacements between monthly mobile crawls."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webvane.functions.columns import kilobytes
from webvane.functions.snapshots import is_monthly_mobile
from webvane.operators.changes import detect_presence_changes
from webvane.operators.pairs import count_cross_pairs
from webvane.pages import read_site_detections
from webvane.runtime import checkpoint
from webvane.sources.tables import read_table


def technology_switches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sites that replaced one technology with another in the same category, per month.

    Each site is compared with the most recent earlier monthly crawl in which it had any detections.
    """
    detections = read_site_detections(spark, data_dir).filter(
        is_monthly_mobile() & F.col("category").isNotNull()
    )
    changes = detect_presence_changes(
        detections,
        detections.select("site", "table_suffix"),
        "site",
        ["category", "app"],
    ).select("after.table_suffix", "category", "site", "app", "added")
    keys = ["table_suffix", "category"]
    pairs = count_cross_pairs(
        checkpoint(changes.toDF(*keys, "basket", "item", "is_second")), keys
    )
    return pairs.toDF(*keys, "from_app", "to_app", "sites")


def technology_adoption_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare pages' JavaScript weight before and after adding or removing each technology.

    Each page is compared with the most recent earlier monthly crawl that has both its detections
    and its weight.
    """
    detections = read_site_detections(spark, data_dir).filter(is_monthly_mobile())
    keys = ["url", "table_suffix"]
    observations = (
        read_table(spark, data_dir, "summary_pages")
        .filter(is_monthly_mobile() & (F.col("bytes_js") > 0))
        .groupBy(*keys)
        .agg(F.max("bytes_js").alias("bytes_js"))
        .join(detections.select(*keys).distinct(), keys)
    )
    bytes_before = F.col("before.bytes_js")
    bytes_after = F.col("after.bytes_js")
    return (
        detect_presence_changes(detections, observations, "url", ["app"])
        .groupBy(
            "app", F.when(F.col("added"), "added").otherwise("removed").alias("change")
        )
        .agg(
            F.count("*").alias("events"),
            kilobytes(F.avg(bytes_before)).alias("before_kb"),
            kilobytes(F.avg(bytes_after)).alias("after_kb"),
            F.count_if(bytes_after > bytes_before).alias("heavier"),
        )
    )
