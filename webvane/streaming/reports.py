"""Streaming jobs that maintain the listing counts and two standard reports as data arrives.

All three are additive, so each batch is aggregated on its own and added to the stored totals. The
reports' origin sets are frozen on the first call so that all batches are counted consistently.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webvane.defaults import HOME_COUNTRY
from webvane.files import safe_name
from webvane.functions import audit_json
from webvane.functions.columns import string_array_literal
from webvane.functions.urls import site_of
from webvane.operators.grouping import aggregate_by
from webvane.operators.lookup import Lookup
from webvane.origins import get_origins_by_country, get_country_origins
from webvane.reports import measures
from webvane.runtime import get_output_dir
from webvane.sinks.merge import ReportTable, make_aggregate_rule
from webvane.sinks.segments import SegmentedTable
from webvane.sinks.warehouse import read_or_compute
from webvane.sources.tables import stream_table
from webvane.streaming.runner import (
    make_append_sink,
    run_available_now,
    make_merge_sink,
)


def stream_origin_appearances(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Maintain each origin's monthly listing count, with `only_country` set while it equals 1."""
    job_dir = output_dir or get_output_dir(spark, "appearances")

    def sum_appearances(counts_df: DataFrame) -> DataFrame:
        return aggregate_by(
            counts_df,
            ["month", "origin"],
            appearances=F.sum("appearances"),
            only_country=F.when(F.sum("appearances") == 1, F.max("only_country")),
        )

    listings_df = stream_table(
        spark, data_dir, "country_summary", files_per_batch
    ).select(
        F.col("yyyymm").alias("month"),
        "origin",
        F.col("country").isNotNull().cast("long").alias("appearances"),
        F.col("country").alias("only_country"),
    )
    table = SegmentedTable(
        spark, f"{job_dir}/table", listings_df.schema, sum_appearances, "month"
    )
    run_available_now(listings_df, make_append_sink(table), job_dir)
    return table.read()


def stream_connection_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Update each country's connection type report as histogram rows arrive."""
    job_dir = output_dir or get_output_dir(spark, "connection-counts")
    table = ReportTable(
        spark, job_dir, "country string, month string, name string, counts bigint"
    )
    local_origins = Lookup.of_stored(
        read_or_compute(
            spark, f"{job_dir}/origins", lambda: get_origins_by_country(spark, data_dir)
        )
    )
    sink = make_merge_sink(
        table,
        make_aggregate_rule(["country", "month", "name"], counts=F.sum),
        lambda batch_df: measures.connection_types(batch_df, local_origins),
    )
    histograms_df = stream_table(
        spark, data_dir, "country_histograms", files_per_batch
    ).select("origin", "country", "yyyymm", "effective_connection_type")
    run_available_now(histograms_df, sink, job_dir)
    return table.read()


def stream_audit_pass_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    country: str = HOME_COUNTRY,
    files_per_batch: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Count a country's audit passes per snapshot, so results are available before a crawl ends.

    `reports` counts all reports received for local sites; an invalid report passes no audits.
    """
    job_dir = output_dir or get_output_dir(spark, f"audit-passes-{safe_name(country)}")
    schema = "table_suffix string, audit string, reports bigint, passed bigint"
    table = ReportTable(spark, job_dir, schema)
    local_origins = Lookup.of_stored(
        read_or_compute(
            spark,
            f"{job_dir}/origins",
            lambda: get_country_origins(spark, data_dir, country),
        )
    )

    def count_passes(batch_df: DataFrame) -> DataFrame:
        pages_df = batch_df.withColumn("origin", site_of("url"))
        audits = audit_json.STANDARD_AUDITS
        pass_counts = F.array(
            *(F.count_if(F.array_contains("passed", audit)) for audit in audits)
        )
        passes_by_audit = F.map_from_arrays(string_array_literal(audits), "passes")
        return (
            local_origins.join(pages_df, "origin", narrow=audit_json.with_passed_audits)
            .groupBy("table_suffix")
            .agg(F.count("*").alias("reports"), pass_counts.alias("passes"))
            .select(
                "table_suffix",
                "reports",
                F.explode(passes_by_audit).alias("audit", "passed"),
            )
        )

    merge_rule = make_aggregate_rule(
        ["table_suffix", "audit"], reports=F.sum, passed=F.sum
    )
    reports_df = stream_table(spark, data_dir, "audit_reports", files_per_batch)
    run_available_now(
        reports_df, make_merge_sink(table, merge_rule, count_passes), job_dir
    )
    return table.read()
