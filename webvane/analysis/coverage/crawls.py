"""Coverage checks to run on the crawl tables before a monthly run."""

import operator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from webvane.functions.columns import string_array_literal
from webvane.functions.snapshots import crawl_day, device, is_snapshot
from webvane.functions.urls import home_page_origin, origin_of, site_of
from webvane.operators.grouping import union_by_name
from webvane.operators.lookup import Lookup
from webvane.origins import get_origins_by_country
from webvane.sources.latest import get_latest_crawl_date
from webvane.sources.schemas import CRAWL_PAGE_COLUMNS
from webvane.sources.tables import read_table

_COVERAGE_COLUMNS = {
    "with_audit": "audit_reports",
    "with_summary": "summary_pages",
    "with_technologies": "page_technologies",
    "with_bodies": "response_bodies",
}

# Functions that derive an origin join key from a URL, strictest first.
_URL_JOIN_KEYS = {"one_slash": home_page_origin, "trimmed": site_of, "loose": origin_of}


def _read_crawled_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read (source, table_suffix, page) from all crawl tables, skipping their text payloads."""
    return union_by_name(
        read_table(spark, data_dir, source).select(
            F.lit(source).alias("source"), "table_suffix", F.col(column).alias("page")
        )
        for source, column in CRAWL_PAGE_COLUMNS.items()
    )


def snapshot_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and pages per crawl table and snapshot, with zeros for missing snapshots.

    `is_latest` marks each table's latest snapshot per device.
    """
    metrics = {
        "row_count": F.count("*"),
        "pages": F.count_distinct("page"),
        "null_pages": F.count_if(F.col("page").isNull()),
    }
    all_sources = F.explode(string_array_literal(CRAWL_PAGE_COLUMNS))
    source_metrics = F.col("by_source")[F.col("source")]
    latest_suffix = F.max(F.when(F.col("row_count") > 0, F.col("table_suffix"))).over(
        Window.partitionBy("source", "device")
    )
    return (
        _read_crawled_pages(spark, data_dir)
        .groupBy("source", "table_suffix")
        .agg(
            F.struct(*(metric.alias(name) for name, metric in metrics.items())).alias(
                "sizes"
            )
        )
        .groupBy("table_suffix")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("source", "sizes"))).alias(
                "by_source"
            )
        )
        .withColumn("source", all_sources)
        .select(
            "source",
            "table_suffix",
            crawl_day().alias("crawl_date"),
            device().alias("device"),
            *(
                F.coalesce(source_metrics[name], F.lit(0)).alias(name)
                for name in metrics
            ),
        )
        .withColumn("is_latest", F.col("table_suffix").eqNullSafe(latest_suffix))
    )


def url_key_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tested pages by the strictest URL join key that matches a known origin, or `none`.

    `one_slash` pages appear in all reports, and `trimmed` pages only in single-crawl counts.
    `loose` pages belong to a known origin, but are not matched by any report.
    """
    known_origins = (
        read_table(spark, data_dir, "country_summary").select("origin").distinct()
    )
    tested_pages = read_table(spark, data_dir, "summary_pages")

    def explode_candidate_origins(df: DataFrame) -> DataFrame:
        """Return a row per distinct candidate origin of each URL. Nearly all URLs have just one."""
        keyed_df = df.withColumn(
            "keys", F.array(*(key_fn("url") for key_fn in _URL_JOIN_KEYS.values()))
        )
        return keyed_df.withColumn("origin", F.explode(F.array_distinct("keys")))

    url_counts = tested_pages.groupBy("table_suffix", "url").agg(
        F.count("*").alias("row_count")
    )
    strictest_position = F.min(
        F.when(F.col("known"), F.array_position("keys", F.col("origin")))
    )
    match_type = F.coalesce(
        F.get(string_array_literal(_URL_JOIN_KEYS), strictest_position.cast("int") - 1),
        F.lit("none"),
    )
    return (
        Lookup.of(known_origins.withColumn("known", F.lit(True)))
        .join(
            explode_candidate_origins(url_counts),
            "origin",
            "left",
            keys_from=explode_candidate_origins(tested_pages),
        )
        .groupBy("table_suffix", "url", "row_count")
        .agg(match_type.alias("kind"))
        .groupBy("table_suffix", "kind")
        .agg(F.sum("row_count").alias("row_count"), F.count("url").alias("urls"))
    )


def crawl_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the local origins covered by the latest audited mobile crawl, by country and table."""
    latest_crawl_date = get_latest_crawl_date(spark, data_dir)
    source_flags = (
        F.bool_or(F.col("source") == source).alias(name)
        for name, source in _COVERAGE_COLUMNS.items()
    )
    crawled_origins = (
        _read_crawled_pages(spark, data_dir)
        .filter(is_snapshot(latest_crawl_date, "mobile"))
        .groupBy(site_of("page").alias("origin"))
        .agg(*source_flags)
    )
    in_all_sources = reduce(operator.and_, map(F.col, _COVERAGE_COLUMNS))
    return (
        get_origins_by_country(spark, data_dir)
        .join(crawled_origins, "origin", "left")
        .groupBy("country")
        .agg(
            F.count("*").alias("origins"),
            *(F.count_if(name).alias(name) for name in _COVERAGE_COLUMNS),
            F.count_if(in_all_sources).alias("in_all"),
            F.count_if(in_all_sources.isNull()).alias("in_none"),
        )
    )
