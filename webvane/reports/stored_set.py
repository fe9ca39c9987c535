"""Run a standard report on a stored table of origins."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from webvane.defaults import HOME_COUNTRY, ORIGINS_TABLE, REPORT_YEAR
from webvane.errors import WebvaneError
from webvane.operators.lookup import Lookup
from webvane.reports.standard import StandardReports, sort_for_publishing
from webvane.sinks.warehouse import Warehouse


def report_on_stored_set(
    spark: SparkSession,
    data_dir: str,
    *,
    report: str = "category_scores_monthly",
    country: str = HOME_COUNTRY,
    table: str = ORIGINS_TABLE,
    year: int = REPORT_YEAR,
    as_of: str | None = None,
    audits_dir: str | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Run one standard report on any stored table of origins, without rebuilding the set.

    `report` names one of the eight country reports. `table` is either `name`, in the namespace of
    `country`, or `namespace.name`. Null and duplicate origins are dropped. The output is sorted
    like the published files: by label, then by month.
    """
    standard = StandardReports(spark, data_dir, country, as_of, audits_dir=audits_dir)
    builders = {
        "category_scores_monthly": standard.category_scores,
        "audit_pass_counts": standard.audit_passes,
        "fcp_monthly": standard.paint_shares,
        "connection_types_monthly": standard.connection_types,
        "page_weight_monthly": partial(standard.page_weights, year=year),
        "resource_weight_monthly": standard.resource_weights,
        "technologies_used": standard.technology_counts,
        "api_adoption": standard.api_counts,
    }
    if report not in builders:
        raise WebvaneError(
            f"There is no report {report!r}. Choose from {', '.join(builders)}."
        )
    namespace, _, name = table.rpartition(".")
    origins = Warehouse(spark, warehouse_dir).read(
        namespace or country, name, "origin string"
    )
    report_df = builders[report](
        Lookup.of(origins.select("origin").dropna().distinct())
    )
    is_sorted_trend = "month" in report_df.columns
    return report_df if is_sorted_trend else sort_for_publishing(report_df)
