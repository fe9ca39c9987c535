"""Resources loaded by pages. Map-side aggregation limits skew from pages that poll continuously."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webvane.functions.columns import with_columns_evaluated_once
from webvane.functions.patterns import API_PATTERNS, matches_pattern
from webvane.functions.urls import host_of, site_of
from webvane.sources.tables import read_table

# A sketch of this size overestimates counts by less than 0.05% of the rows. A 0.15% threshold
# therefore includes every item above 0.2% and none below 0.1%, yielding fewer than 1000 items.
TRACKED_RESOURCES = 6000
FREQUENT_SHARE_THRESHOLD = 0.0015
MAX_FREQUENT_RESOURCES = 1000
SKETCH_SALT_BUCKETS = 64


def api_adoption_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of sites using each markup or API feature anywhere in their responses.

    The standard adoption report counts responses instead, and anchors most patterns to the start
    of the body.
    """
    usage_flags = (
        F.bool_or(matches_pattern(F.col("body"), pattern.removeprefix("^"))).alias(
            label
        )
        for label, pattern in API_PATTERNS.items()
    )
    site_counts = (F.count_if(label).alias(label) for label in API_PATTERNS)
    return (
        read_table(spark, data_dir, "response_bodies")
        .filter(F.col("page").isNotNull())
        .groupBy("table_suffix", site_of("page"))
        .agg(*usage_flags)
        .groupBy("table_suffix")
        .agg(F.count("*").alias("all_sites"), *site_counts)
        .unpivot(["table_suffix", "all_sites"], list(API_PATTERNS), "apis", "sites")
        .withColumn("share", F.col("sites") / F.col("all_sites"))
        .drop("all_sites")
    )


def third_party_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count text responses, distinct sites and body bytes per third-party host and snapshot.

    A site is a page's host without `www.`. That host and its subdomains count as first party.
    """
    host, site = F.col("host"), F.col("site")
    responses = with_columns_evaluated_once(
        read_table(spark, data_dir, "response_bodies"),
        host=host_of("url"),
        site=F.regexp_replace(host_of("page"), r"^www\.", ""),
    )
    return (
        responses.filter((host != site) & ~host.endswith(F.concat(F.lit("."), site)))
        .groupBy("table_suffix", "host")
        .agg(
            F.count("*").alias("responses"),
            F.count_distinct(site).alias("sites"),
            F.coalesce(F.sum(F.octet_length("body")), F.lit(0)).alias("body_bytes"),
        )
    )


def frequent_response_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find resource URLs that account for about 0.15% or more of a crawl's responses.

    Query strings and fragments are stripped. Most resources are loaded only once, so frequent-item
    sketches are shuffled instead of the URLs. The sketches are merged by salt bucket first, so no
    single task has to merge the sketches of all input splits.
    """
    resource = F.substring_index(F.substring_index("url", "?", 1), "#", 1)
    max_items_tracked = F.lit(TRACKED_RESOURCES)
    sketch = F.call_function("approx_top_k_accumulate", resource, max_items_tracked)
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), max_items_tracked
    )
    estimates = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), F.lit(MAX_FREQUENT_RESOURCES)
    )
    return (
        read_table(spark, data_dir, "response_bodies")
        .filter(F.col("url").isNotNull())
        .select(
            "table_suffix",
            "url",
            (F.spark_partition_id() % SKETCH_SALT_BUCKETS).alias("lane"),
        )
        .groupBy("table_suffix", "lane")
        .agg(sketch.alias("sketch"), F.count("*").alias("total"))
        .groupBy("table_suffix")
        .agg(merged_sketch.alias("sketch"), F.sum("total").alias("total"))
        .select(
            "table_suffix", F.inline(estimates).alias("resource", "responses"), "total"
        )
        .filter(F.col("responses") >= FREQUENT_SHARE_THRESHOLD * F.col("total"))
    )
