"""Adoption of each technology and of its latest version."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from webvane.functions.snapshots import device
from webvane.operators.grouping import aggregate_by
from webvane.operators.lookup import Lookup
from webvane.operators.quantiles import with_rank
from webvane.pages import read_site_detections
from webvane.runtime import checkpoint, stage

_VERSION_PATTERN = r"\A[0-9]{1,9}(\.[0-9]{1,9}){0,2}\z"


def technology_adoption_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each technology's share of sites and its rank per snapshot.

    `previous_share` comes from the previous snapshot for the same device. It is 0 if the technology
    was absent from that snapshot, and null if there is no previous snapshot.
    """
    site_apps = stage(
        read_site_detections(spark, data_dir)
        .select("table_suffix", "site", "app")
        .distinct()
    )
    previous_snapshot = F.lag("table_suffix").over(
        Window.partitionBy(device()).orderBy("table_suffix")
    )
    snapshots = Lookup.of(
        site_apps.groupBy("table_suffix")
        .agg(F.count_distinct("site").alias("all_sites"))
        .withColumn("snapshot_before", previous_snapshot)
    )
    app_counts = checkpoint(
        site_apps.groupBy("table_suffix", "app").agg(F.count("*").alias("sites"))
    )
    app_window = Window.partitionBy("app", device()).orderBy("table_suffix")
    previous_share = F.when(
        F.lag("table_suffix").over(app_window) == F.col("snapshot_before"),
        F.lag("share").over(app_window),
    ).when(F.col("snapshot_before").isNotNull(), 0.0)
    return (
        snapshots.join(with_rank(app_counts, "table_suffix", "sites"), "table_suffix")
        .withColumn("share", F.col("sites") / F.col("all_sites"))
        .withColumn("previous_share", previous_share)
        .select("table_suffix", "app", "sites", "share", "position", "previous_share")
    )


def technology_version_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sites on each technology's latest observed version and on older major versions.

    Versions have one to three components and compare numerically: 2.10 > 2.9 and 2.10 == 2.10.0.
    Each site's highest version is used. Detections with any other `info` format are skipped.
    """
    version_parts = F.split(F.concat("info", F.lit(".0.0")), r"\.").cast("array<int>")
    keys = ["table_suffix", "app"]

    def build_version_aggs(
        site_count_col: str, version_col: str, version_count_col: str
    ) -> list:
        return [
            F.sum(site_count_col).alias("sites"),
            F.max(version_col).alias("newest"),
            F.max_by(version_count_col, version_col).alias("on_newest"),
        ]

    versioned = read_site_detections(spark, data_dir).filter(
        F.col("info").rlike(_VERSION_PATTERN)
    )
    return (
        aggregate_by(
            versioned, [*keys, "site"], version=F.max(F.slice(version_parts, 1, 3))
        )
        .groupBy(*keys, "version")
        .count()
        .groupBy(*keys, F.get("version", 0))
        .agg(*build_version_aggs("count", "version", "count"))
        .groupBy(*keys)
        .agg(
            *build_version_aggs("sites", "newest", "on_newest"),
            (F.sum("sites") - F.max_by("sites", "newest")).alias("major_behind"),
        )
        .withColumn("newest", F.array_join(F.col("newest").cast("array<string>"), "."))
    )
