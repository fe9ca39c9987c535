"""Graph analyses of the crawled sites."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webvane.functions import audit_json
from webvane.functions.columns import with_columns_evaluated_once
from webvane.functions.urls import origin_of, site_of
from webvane.operators.graphs import (
    connected_components,
    resolve_pointer_chains,
    page_rank,
)
from webvane.operators.grouping import aggregate_by
from webvane.operators.lookup import Lookup
from webvane.runtime import checkpoint
from webvane.sources.tables import read_table

ACCOUNT_PATTERN = r'data-account="(pub-[0-9]+)"'
LINK_PATTERN = r'href="([^"]*)"'


def resolve_site_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve redirect chains to their final origins, using each origin's latest redirect.

    This keeps trends continuous across domain migrations and HTTPS upgrades. `final_origin` and
    `hops` are null if the chain leads to a redirect loop.
    """
    reports = read_table(spark, data_dir, "audit_reports")
    redirects = with_columns_evaluated_once(
        audit_json.with_sections(reports, "finalUrl"),
        node=origin_of("url"),
        target=origin_of(F.try_variant_get("finalUrl", "$", "string")),
    )
    valid_redirects = redirects.dropna(subset=["node", "target"])
    by_snapshot = aggregate_by(
        valid_redirects, ["node", "table_suffix"], target=F.min("target")
    )
    latest_targets = aggregate_by(
        by_snapshot, ["node"], target=F.max_by("target", "table_suffix")
    )
    return resolve_pointer_chains(latest_targets).select(
        F.col("node").alias("origin"),
        F.col("end").alias("final_origin"),
        F.col("hops").cast("int"),
        F.col("end").isNull().alias("in_loop"),
    )


def site_owner_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group sites that share publisher accounts, directly or transitively.

    Each group is identified by its lexicographically smallest site. Sites are linked to their
    account's smallest site instead of pairwise, so a widely used account adds only one edge per site.
    """
    accounts = F.regexp_extract_all("body", F.lit(ACCOUNT_PATTERN))
    site_accounts = checkpoint(
        read_table(spark, data_dir, "response_bodies")
        .filter(F.col("page").isNotNull())
        .select(site_of("page").alias("site"), F.explode(accounts).alias("account"))
        .distinct()
    )
    min_sites = Lookup.of(
        site_accounts.groupBy("account").agg(F.min("site").alias("other"))
    )
    edges = min_sites.join(site_accounts, "account").select(
        F.col("site").alias("one"), "other"
    )
    components = connected_components(edges)
    groups = components.groupBy("component").agg(
        F.min("node").alias("group_site"), F.count("*").alias("group_size")
    )
    return (
        Lookup.of(groups)
        .join(components, "component")
        .select(F.col("node").alias("site"), "group_site", "group_size")
    )


def origin_link_rank(
    spark: SparkSession, data_dir: str, *, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Rank the crawled origins by PageRank over the links between them, across all snapshots."""
    responses = read_table(spark, data_dir, "response_bodies")
    nodes = responses.select(origin_of("page").alias("node")).dropna().distinct()
    hrefs = F.regexp_extract_all("body", F.lit(LINK_PATTERN))
    links = (
        responses.withColumn("source", origin_of("page"))
        .select("source", F.explode(hrefs).alias("address"))
        .select("source", origin_of("address").alias("target"))
    )
    return page_rank(nodes, links, iterations, damping).withColumnRenamed(
        "node", "origin"
    )
