"""Per-site scorecard of the latest metrics, used to drill down from the reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webvane.defaults import COMMON_NAMESPACE
from webvane.functions.audit_json import with_performance
from webvane.functions.columns import kilobytes
from webvane.functions.snapshots import is_mobile
from webvane.functions.urls import site_of
from webvane.operators.grouping import aggregate_by, union_by_name, window_by
from webvane.operators.lookup import Lookup
from webvane.origins import get_origins_by_country
from webvane.sinks.warehouse import Warehouse
from webvane.sources.audits import read_audits
from webvane.sources.tables import read_table

SCORECARD_TABLE = "origin_scorecard"


def origin_scorecard(
    spark: SparkSession,
    data_dir: str,
    *,
    common_namespace: str = COMMON_NAMESPACE,
    audits_dir: str | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Write each local site's latest fast FCP share, lab score, page weight and technologies.

    Each metric comes from the site's latest month or mobile crawl with a value, and is null if
    there is none. The sources are unioned and aggregated once, to one row per origin, before the
    join.
    """
    local_origins = Lookup.of(get_origins_by_country(spark, data_dir))
    audits, summaries, detections = (
        local_origins.prefilter(
            df.filter(is_mobile()).withColumn("origin", site_of("url")), "origin"
        )
        for df in (
            read_audits(spark, data_dir, audits_dir),
            read_table(spark, data_dir, "summary_pages"),
            read_table(spark, data_dir, "page_technologies"),
        )
    )
    monthly_fcp = (
        local_origins.prefilter(
            read_table(spark, data_dir, "metrics_summary"), "origin"
        )
        .filter(F.col("fast_fcp").isNotNull())
        .groupBy("origin", "yyyymm")
        .agg(F.avg("fast_fcp").alias("fast_fcp"))
    )
    nonempty_pages = summaries.filter(F.col("bytes_total") > 0)
    weights = nonempty_pages.withColumn("weight_kb", kilobytes("bytes_total"))
    sources = {
        "fast_fcp": (monthly_fcp, "yyyymm"),
        "performance": (with_performance(audits), "table_suffix"),
        "weight_kb": (weights, "table_suffix"),
        "apps": (_get_latest_apps(detections), "last_seen"),
    }
    metric_history = union_by_name(
        df.select("origin", F.struct(time_col, metric).alias(metric))
        for metric, (df, time_col) in sources.items()
    )
    latest = aggregate_by(
        metric_history, ["origin"], **{name: F.max(name)[name] for name in sources}
    )
    scorecard = local_origins.rows.join(latest, "origin", "left").select(
        "country", "origin", *sources
    )
    return Warehouse(spark, warehouse_dir).replace(
        common_namespace, SCORECARD_TABLE, scorecard
    )


def _get_latest_apps(detections: DataFrame) -> DataFrame:
    """Return (origin, last_seen, apps), listing the apps in each site's latest snapshot."""
    valid_detections = detections.filter(F.col("app").isNotNull())
    app_last_seen = aggregate_by(
        valid_detections, ["origin", "app"], last_seen=F.max("table_suffix")
    )
    apps = F.array_join(F.sort_array(F.collect_list("app")), "|")
    recency_rank = F.rank().over(window_by("origin").orderBy(F.desc("last_seen")))
    latest = app_last_seen.withColumn("recency", recency_rank).filter(
        F.col("recency") == 1
    )
    return aggregate_by(latest, ["origin", "last_seen"], apps=apps)
