"""Monthly job that publishes six reports on a country's local origins, overall and per technology.

All origin sets are joined to each source at once, so the job needs six source scans regardless of
the number of technologies or countries. A single Spark action renders every file.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webvane.defaults import (
    APPEARANCES_TABLE,
    COMMON_NAMESPACE,
    HOME_COUNTRY,
    ORIGINS_TABLE,
    REPORT_YEAR,
)
from webvane.files import safe_name
from webvane.functions.columns import lookup_value, string_array_literal
from webvane.operators.grouping import union_by_name
from webvane.operators.lookup import Lookup
from webvane.origins import (
    get_origins_for_months,
    resolve_technologies,
    map_tables_to_technologies,
)
from webvane.plans.origin_sets import build_origin_sets, get_listed_country_months
from webvane.reports import measures
from webvane.runtime import get_output_dir, create_string_df
from webvane.sinks.publish import Publisher, Report
from webvane.sinks.warehouse import Warehouse
from webvane.sources.audits import read_latest_mobile_audits, read_audits
from webvane.sources.latest import require_field_month
from webvane.sources.tables import read_table

PAINT_FILE = "fcp_monthly"


def publish_monthly_reports(
    spark: SparkSession,
    data_dir: str,
    *,
    country: str = HOME_COUNTRY,
    technologies: Sequence[str] | None = None,
    year: int = REPORT_YEAR,
    as_of: str | None = None,
    paint_by_technology: bool = False,
    audits_dir: str | None = None,
    warehouse_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the monthly reports as CSV and JSON for the origin sets written by the setup job.

    A technology's files have the suffix `_<table>`. Its first contentful paint (FCP) file has
    historically repeated the metrics for all local origins; set `paint_by_technology` to compute
    them per technology. Reads back and returns the published rows as (file, month, label, value).
    """
    technology_by_table = map_tables_to_technologies(
        resolve_technologies(spark, data_dir, technologies)
    )
    suffixes = {ORIGINS_TABLE: ""} | {
        table: f"_{table}" for table in technology_by_table
    }
    warehouse = Warehouse(spark, warehouse_dir)
    origin_dfs = {
        table: warehouse.read(country, table, "origin string") for table in suffixes
    }
    origin_sets = union_by_name(
        df.withColumn("origin_set", F.lit(table)) for table, df in origin_dfs.items()
    )
    segments_df = create_string_df(spark, "origin_set", suffixes)
    report_dfs = _build_reports(
        data_dir,
        audits_dir,
        Lookup.of(origin_sets),
        segments_df,
        [country],
        year,
        as_of,
    )
    if not paint_by_technology:
        metrics = read_table(spark, data_dir, "metrics_summary", as_of)
        overall_fcp = measures.paint_shares(
            metrics, Lookup.of_stored(origin_dfs[ORIGINS_TABLE])
        )
        report_dfs[PAINT_FILE] = overall_fcp.withColumn(
            "origin_set", F.explode(string_array_literal(suffixes))
        )
    target_dir = output_dir or get_output_dir(spark, f"published-{safe_name(country)}")
    return _publish_by_segment(
        Publisher(spark, target_dir), report_dfs, "origin_set", suffixes
    )


def refresh_and_publish(
    spark: SparkSession,
    data_dir: str,
    *,
    country: str = HOME_COUNTRY,
    common_namespace: str = COMMON_NAMESPACE,
    appearances_table: str = APPEARANCES_TABLE,
    technologies: Sequence[str] | None = None,
    year: int = REPORT_YEAR,
    as_of: str | None = None,
    paint_by_technology: bool = False,
    audits_dir: str | None = None,
    warehouse_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the monthly pipeline: rebuild a country's origin sets, then publish their reports."""
    common_kwargs = {
        "country": country,
        "technologies": resolve_technologies(spark, data_dir, technologies),
        "as_of": as_of,
        "warehouse_dir": warehouse_dir or get_output_dir(spark, "tables"),
    }
    build_origin_sets(
        spark,
        data_dir,
        common_namespace=common_namespace,
        appearances_table=appearances_table,
        **common_kwargs,
    )
    return publish_monthly_reports(
        spark,
        data_dir,
        year=year,
        paint_by_technology=paint_by_technology,
        audits_dir=audits_dir,
        output_dir=output_dir,
        **common_kwargs,
    )


def reports_as_of_month(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: str = "201910",
    country: str = HOME_COUNTRY,
    technologies: Sequence[str] | None = None,
    year: int = REPORT_YEAR,
    audits_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Rerun the monthly pipeline for a past month, ignoring later snapshots.

    Tables are written to `<output_dir>/tables` and files to `<output_dir>/published`, separate from
    the current month's output, although the session catalog then points to these tables. Returns
    the published rows plus one row per table, with its name as `file`, the field month and its row
    count under the label `rows`.
    """
    month = require_field_month(spark, data_dir, country, as_of)
    target_dir = output_dir or get_output_dir(
        spark, f"as-of-{as_of}-{safe_name(country)}"
    )
    technology_names = resolve_technologies(spark, data_dir, technologies)
    common_kwargs = {
        "country": country,
        "technologies": technology_names,
        "as_of": as_of,
        "warehouse_dir": f"{target_dir}/tables",
    }
    written_df = build_origin_sets(spark, data_dir, **common_kwargs)
    published_df = publish_monthly_reports(
        spark,
        data_dir,
        year=year,
        audits_dir=audits_dir,
        output_dir=f"{target_dir}/published",
        **common_kwargs,
    )
    table_names = [
        f"{country}.{table}"
        for table in (ORIGINS_TABLE, *map_tables_to_technologies(technology_names))
    ]
    table_names.append(f"{COMMON_NAMESPACE}.{APPEARANCES_TABLE}")
    table_names_df = create_string_df(spark, "table_name", table_names)
    row_counts = (
        union_by_name([written_df, table_names_df])
        .groupBy("table_name")
        .agg(F.count("origin").alias("n"))
    )
    return published_df.union(
        row_counts.select("table_name", F.lit(month), F.lit("rows"), "n")
    )


def publish_listed_countries(
    spark: SparkSession,
    data_dir: str,
    *,
    country_file: str | None = None,
    year: int = REPORT_YEAR,
    as_of: str | None = None,
    audits_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the six monthly reports for every listed country, all from the same six scans.

    A country's files end in `_<code>`. Returns the published rows as (file, month, label, value).
    """
    month_by_country = get_listed_country_months(spark, data_dir, country_file, as_of)
    suffixes = {country: f"_{country}" for country in month_by_country}
    origin_sets = Lookup.of(
        get_origins_for_months(spark, data_dir, month_by_country).drop("month")
    )
    segments_df = create_string_df(spark, "country", month_by_country)
    report_dfs = _build_reports(
        data_dir,
        audits_dir,
        origin_sets,
        segments_df,
        list(month_by_country),
        year,
        as_of,
    )
    return _publish_by_segment(
        Publisher(spark, output_dir), report_dfs, "country", suffixes
    )


def _build_reports(
    data_dir: str,
    audits_dir: str | None,
    origin_sets: Lookup,
    segments_df: DataFrame,
    countries: Sequence[str],
    year: int,
    as_of: str | None,
) -> dict[str, DataFrame]:
    """Build the reports for all `origin_sets`, keyed by the file names that dashboards expect."""
    spark = segments_df.sparkSession
    histograms, metrics, summaries = (
        read_table(spark, data_dir, name, as_of)
        for name in ("country_histograms", "metrics_summary", "summary_pages")
    )
    histograms = histograms.filter(F.col("country").isin(*countries))
    audits = read_audits(spark, data_dir, audits_dir, as_of)
    latest_audits = read_latest_mobile_audits(spark, data_dir, audits_dir, as_of)
    return {
        "lighthouse_monthly": measures.category_scores(audits, origin_sets),
        "efconn_monthly": measures.connection_types(histograms, origin_sets),
        PAINT_FILE: measures.paint_shares(metrics, origin_sets),
        "page_weight_monthly": measures.page_weights(summaries, origin_sets, year),
        "page_weight_med_monthly": measures.resource_weights(summaries, origin_sets),
        "lighthouse_audits": measures.audit_passes(
            latest_audits, origin_sets, segments_df
        ),
    }


def _publish_by_segment(
    publisher: Publisher,
    report_dfs: Mapping[str, DataFrame],
    segment_col: str,
    suffixes: Mapping[str, str],
) -> DataFrame:
    """Publish each report once per value of `segment_col`, using that value's file name suffix."""
    reports = [
        _to_segmented_report(name, df, segment_col, suffixes)
        for name, df in report_dfs.items()
    ]
    publisher.publish(*reports)
    return union_by_name(_read_published_rows(publisher, report) for report in reports)


def _to_segmented_report(
    name: str, df: DataFrame, segment_col: str, suffixes: Mapping[str, str]
) -> Report:
    """Build a report with one file per origin set, sorted by label and then month."""
    *month_cols, label_col, _ = df.drop(segment_col).columns
    file_names = {segment: name + suffix for segment, suffix in suffixes.items()}
    report_df = df.withColumn("file", lookup_value(segment_col, file_names)).drop(
        segment_col
    )
    return Report(report_df, list(file_names.values()), order=[label_col, *month_cols])


def _read_published_rows(publisher: Publisher, report: Report) -> DataFrame:
    *month_cols, label_col, value_col = report.schema.names
    return publisher.read_back(report.names, report.schema).select(
        "file",
        F.col("month") if month_cols else F.lit(None).cast("string").alias("month"),
        F.col(label_col).alias("label"),
        F.col(value_col).cast("double").alias("value"),
    )
