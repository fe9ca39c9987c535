"""Data quality checks for source table issues that silently distort the reports."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from webvane.functions import audit_json
from webvane.operators.grouping import aggregate_by, union_by_name
from webvane.origins import read_field_data_for_months
from webvane.sources.latest import get_latest_field_months
from webvane.sources.schemas import SIZE_COLUMNS, SNAPSHOT_COLUMNS
from webvane.sources.tables import read_table

SHARE_TOLERANCE = 0.05


def source_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and share of rows failing each quality check, by source and snapshot.

    Reports either skip invalid rows or use them as is, so review any snapshot whose failure rate
    deviates from earlier ones before publishing. Each table is scanned once.
    """

    def read_source(source: str) -> DataFrame:
        df = read_table(spark, data_dir, source)
        return (
            audit_json.with_sections(df, "categories")
            if source == "audit_reports"
            else df
        )

    return union_by_name(
        _count_violations(read_source(source), source, checks)
        for source, checks in _build_quality_checks().items()
    )


def _build_quality_checks() -> dict[str, dict[str, Column]]:
    total_share = F.col("fast_fcp") + F.col("avg_fcp") + F.col("slow_fcp")
    return {
        "country_summary": {"no_country": F.isnull("country")},
        "country_histograms": {
            "no_connection_type": F.isnull("effective_connection_type.name")
        },
        "metrics_summary": {
            "missing_share": F.isnull(total_share),
            "shares_off_total": F.abs(total_share - 1) > SHARE_TOLERANCE,
        },
        "audit_reports": {
            "no_url": F.isnull("url"),
            "unreadable_report": ~F.col("well_formed"),
            "no_performance_score": F.isnull(
                audit_json.score("categories", "performance")
            ),
        },
        "summary_pages": {
            "no_url": F.isnull("url"),
            "failed_test": F.isnull("bytes_total") | (F.col("bytes_total") == 0),
            "negative_size": F.least(*SIZE_COLUMNS) < 0,
            "part_above_total": F.greatest(*SIZE_COLUMNS) > F.col("bytes_total"),
        },
        "page_technologies": {
            "no_url": F.isnull("url"),
            "no_app": F.isnull("app"),
            "padded_app": F.col("app") != F.trim("app"),
        },
        "response_bodies": {"no_page": F.isnull("page"), "cut_off": F.col("truncated")},
    }


def _count_violations(
    df: DataFrame, source: str, checks: Mapping[str, Column]
) -> DataFrame:
    counts = (
        F.count_if(is_violation).alias(name) for name, is_violation in checks.items()
    )
    return (
        df.groupBy(F.col(SNAPSHOT_COLUMNS[source]).alias("snapshot"))
        .agg(F.lit(source).alias("source"), F.count("*").alias("row_count"), *counts)
        .unpivot(["source", "snapshot", "row_count"], list(checks), "fault", "faulty")
        .withColumn("share", F.col("faulty") / F.col("row_count"))
    )


def origin_locality_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the origins visited in each country's latest month by why they are or aren't local.

    The local set consists of `local` and `listed_elsewhere` origins, although the latter are listed
    only under another country. `shared` origins are correctly excluded. `unlisted` origins and those
    with a `repeated_listing` for a single country are excluded due to missing or duplicate listings.
    """
    visits, listings = read_field_data_for_months(
        spark, data_dir, get_latest_field_months(spark, data_dir)
    )
    listing_stats = aggregate_by(
        listings.filter(F.col("country").isNotNull()),
        ["yyyymm", "origin"],
        appearances=F.count("*"),
        only_country=F.when(F.min("country") == F.max("country"), F.min("country")),
    )
    reason = (
        F.when(F.col("appearances").isNull(), "unlisted")
        .when(F.col("only_country").isNull(), "shared")
        .when(F.col("appearances") > 1, "repeated_listing")
        .when(F.col("only_country") != F.col("country"), "listed_elsewhere")
        .otherwise("local")
    )
    return (
        visits.select("country", "yyyymm", "origin")
        .distinct()
        .join(listing_stats, ["yyyymm", "origin"], "left")
        .groupBy("country", F.col("yyyymm").alias("month"), reason.alias("reason"))
        .agg(F.count("*").alias("origins"))
    )
