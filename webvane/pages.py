"""Views of the crawl tables shared by several jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webvane.functions.urls import home_page_origin, site_of
from webvane.operators.lookup import Lookup
from webvane.sources.tables import read_table


def read_successful_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read successful page tests, defined as those with a positive total size."""
    return read_table(spark, data_dir, "summary_pages").filter(F.col("bytes_total") > 0)


def get_local_home_page_tests(
    summaries: DataFrame, origins: Lookup, *extra_columns: str
) -> DataFrame:
    """Return the home page tests for an origin set, deduplicating resent tests.

    The result has the set's columns, page_id, table_suffix, bytes_total and any `extra_columns`.
    """
    tests = summaries.select(
        home_page_origin("url").alias("origin"),
        "page_id",
        "table_suffix",
        "bytes_total",
        *extra_columns
    )
    return origins.join(
        origins.prefilter(tests, "origin").distinct(), "origin", keys_from=tests
    )


def read_site_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read technology detections with a non-null `url` and `app`, and add the page's `site`."""
    return (
        read_table(spark, data_dir, "page_technologies")
        .filter(F.col("url").isNotNull() & F.col("app").isNotNull())
        .withColumn("site", site_of("url"))
    )
