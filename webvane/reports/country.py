"""Standard reports for all local sites of one country.

If `warehouse_dir` is set, the reports read the stored local origins instead of recomputing them.
"""

from pyspark.sql import DataFrame, SparkSession

from webvane.defaults import HOME_COUNTRY, REPORT_YEAR
from webvane.reports.standard import StandardReports


def category_scores_monthly(
    spark: SparkSession,
    data_dir: str,
    *,
    country: str = HOME_COUNTRY,
    as_of: str | None = None,
    warehouse_dir: str | None = None,
    audits_dir: str | None = None,
) -> DataFrame:
    """Return monthly median scores in the five audit categories for a country's local sites."""
    reports = StandardReports(
        spark, data_dir, country, as_of, warehouse_dir, audits_dir
    )
    return reports.category_scores(reports.local_sites())


def audit_pass_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    country: str = HOME_COUNTRY,
    as_of: str | None = None,
    warehouse_dir: str | None = None,
    audits_dir: str | None = None,
) -> DataFrame:
    """Count the local pages that pass each standard audit in the latest mobile crawl."""
    reports = StandardReports(
        spark, data_dir, country, as_of, warehouse_dir, audits_dir
    )
    return reports.audit_passes(reports.local_sites())


def fcp_monthly(
    spark: SparkSession,
    data_dir: str,
    *,
    country: str = HOME_COUNTRY,
    as_of: str | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Return local sites' monthly mean shares of fast, average and slow first contentful paints."""
    reports = StandardReports(spark, data_dir, country, as_of, warehouse_dir)
    return reports.paint_shares(reports.local_sites())


def connection_types_monthly(
    spark: SparkSession,
    data_dir: str,
    *,
    country: str = HOME_COUNTRY,
    as_of: str | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Return monthly connection type counts for visits from a country to its local sites."""
    reports = StandardReports(spark, data_dir, country, as_of, warehouse_dir)
    return reports.connection_types(reports.local_sites())


def page_weight_monthly(
    spark: SparkSession,
    data_dir: str,
    *,
    country: str = HOME_COUNTRY,
    year: int = REPORT_YEAR,
    as_of: str | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Return five percentiles of the total weight of local home pages for each month of `year`."""
    reports = StandardReports(spark, data_dir, country, as_of, warehouse_dir)
    return reports.page_weights(reports.local_sites(), year)


def resource_weight_monthly(
    spark: SparkSession,
    data_dir: str,
    *,
    country: str = HOME_COUNTRY,
    as_of: str | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Return the monthly median weight of six resource types on local home pages."""
    reports = StandardReports(spark, data_dir, country, as_of, warehouse_dir)
    return reports.resource_weights(reports.local_sites())


def technologies_used(
    spark: SparkSession,
    data_dir: str,
    *,
    country: str = HOME_COUNTRY,
    device: str = "mobile",
    as_of: str | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Count detections per technology on local sites in the latest audited crawl, for `device`."""
    reports = StandardReports(spark, data_dir, country, as_of, warehouse_dir)
    return reports.technology_counts(reports.local_sites(), device)


def api_adoption(
    spark: SparkSession,
    data_dir: str,
    *,
    country: str = HOME_COUNTRY,
    as_of: str | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Count the local sites' latest mobile responses that contain each markup or API feature."""
    reports = StandardReports(spark, data_dir, country, as_of, warehouse_dir)
    return reports.api_counts(reports.local_sites())
