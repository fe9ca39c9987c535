"""Standard reports for local sites, segmented by technology.

`technologies` defaults to the tracked technologies. If `warehouse_dir` is set, the reports read
each technology's stored origins instead of recomputing them.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from webvane.defaults import HOME_COUNTRY, REPORT_YEAR
from webvane.origins import resolve_technologies
from webvane.reports.standard import StandardReports
from webvane.runtime import create_string_df


def category_scores_by_technology(
    spark: SparkSession,
    data_dir: str,
    *,
    country: str = HOME_COUNTRY,
    technologies: Sequence[str] | None = None,
    as_of: str | None = None,
    warehouse_dir: str | None = None,
    audits_dir: str | None = None,
) -> DataFrame:
    """Return monthly median audit category scores for local sites, by technology."""
    reports = StandardReports(
        spark, data_dir, country, as_of, warehouse_dir, audits_dir
    )
    return reports.category_scores(reports.users_of(technologies))


def audit_passes_by_technology(
    spark: SparkSession,
    data_dir: str,
    *,
    country: str = HOME_COUNTRY,
    technologies: Sequence[str] | None = None,
    as_of: str | None = None,
    warehouse_dir: str | None = None,
    audits_dir: str | None = None,
) -> DataFrame:
    """Count local sites' audit passes in the latest mobile crawl by technology, including zeros."""
    reports = StandardReports(
        spark, data_dir, country, as_of, warehouse_dir, audits_dir
    )
    names = resolve_technologies(spark, data_dir, technologies)
    return reports.audit_passes(
        reports.users_of(names), create_string_df(spark, "technology", names)
    )


def fcp_by_technology(
    spark: SparkSession,
    data_dir: str,
    *,
    country: str = HOME_COUNTRY,
    technologies: Sequence[str] | None = None,
    as_of: str | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Return monthly shares of fast, average and slow FCP for local sites, by technology."""
    reports = StandardReports(spark, data_dir, country, as_of, warehouse_dir)
    return reports.paint_shares(reports.users_of(technologies))


def connection_types_by_technology(
    spark: SparkSession,
    data_dir: str,
    *,
    country: str = HOME_COUNTRY,
    technologies: Sequence[str] | None = None,
    as_of: str | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Return monthly connection type counts for local sites, by technology."""
    reports = StandardReports(spark, data_dir, country, as_of, warehouse_dir)
    return reports.connection_types(reports.users_of(technologies))


def page_weight_by_technology(
    spark: SparkSession,
    data_dir: str,
    *,
    country: str = HOME_COUNTRY,
    technologies: Sequence[str] | None = None,
    year: int = REPORT_YEAR,
    as_of: str | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Return monthly page weight percentiles for local sites in `year`, by technology."""
    reports = StandardReports(spark, data_dir, country, as_of, warehouse_dir)
    return reports.page_weights(reports.users_of(technologies), year)


def resource_weight_by_technology(
    spark: SparkSession,
    data_dir: str,
    *,
    country: str = HOME_COUNTRY,
    technologies: Sequence[str] | None = None,
    as_of: str | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Return the monthly median weight of six resource types for local sites, by technology."""
    reports = StandardReports(spark, data_dir, country, as_of, warehouse_dir)
    return reports.resource_weights(reports.users_of(technologies))
