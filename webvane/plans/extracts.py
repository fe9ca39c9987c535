"""Per-country extracts of the source tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from webvane.files import safe_name
from webvane.functions.columns import lookup_value
from webvane.functions.urls import site_of
from webvane.operators.grouping import union_by_name
from webvane.operators.lookup import Lookup
from webvane.origins import get_origins_for_months
from webvane.plans.origin_sets import get_listed_country_months
from webvane.runtime import run_in_parallel, get_output_dir
from webvane.sinks.partitions import overwrite_partitions
from webvane.sources.latest import require_field_month
from webvane.sources.schemas import CRAWL_PAGE_COLUMNS, SCHEMAS, SNAPSHOT_COLUMNS
from webvane.sources.tables import read_table, table_path

SOURCES = ("country_histograms", "metrics_summary", *CRAWL_PAGE_COLUMNS)


def extract_country_datasets(
    spark: SparkSession,
    data_dir: str,
    *,
    only: str | None = None,
    country_file: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Write each listed country's histograms and all measurements of its local sites, unchanged.

    Each source is read once for all countries and written to `<source>.parquet/extract=<country>`;
    see `read_extract`. Set `only` to overwrite a single country's extract and leave the others
    untouched. Returns row counts and distinct origin counts by country, source and snapshot.
    """
    if only is None:
        month_by_country = get_listed_country_months(spark, data_dir, country_file)
    else:
        month_by_country = {only: require_field_month(spark, data_dir, only)}
    target_dir = output_dir or get_output_dir(spark, "extracts")
    partitions = {country: safe_name(country) for country in month_by_country}
    origin_lookup = Lookup.of(
        get_origins_for_months(spark, data_dir, month_by_country).select(
            "country", "origin"
        )
    )
    origin_lookup = origin_lookup.named("country", "site")

    def write_extract(source: str) -> DataFrame:
        source_df = read_table(spark, data_dir, source)
        if source == "country_histograms":
            country_df = source_df.filter(F.col("country").isin(*month_by_country))
        else:
            country_df = origin_lookup.join(
                source_df.withColumn("site", _site_column(source)), "site"
            )
        extract_df = country_df.select(
            *source_df.columns, lookup_value("country", partitions).alias("extract")
        )
        written_df = overwrite_partitions(
            extract_df, table_path(target_dir, source), "extract", partitions.values()
        )
        return written_df.select(
            lookup_value(
                "extract", {name: country for country, name in partitions.items()}
            ).alias("country"),
            F.lit(source).alias("source"),
            F.col(SNAPSHOT_COLUMNS[source]).alias("snapshot"),
            _site_column(source).alias("site"),
        )

    return (
        union_by_name(run_in_parallel(write_extract, SOURCES))
        .groupBy("country", "source", "snapshot")
        .agg(F.count("*").alias("row_count"), F.count_distinct("site").alias("origins"))
    )


def read_extract(
    spark: SparkSession, extracts_dir: str, country: str, source: str
) -> DataFrame:
    """Read one source from a country's extract without listing other countries' partitions."""
    path = f"{table_path(extracts_dir, source)}/extract={safe_name(country)}"
    return spark.read.schema(SCHEMAS[source]).parquet(path)


def _site_column(source: str) -> Column:
    return (
        site_of(CRAWL_PAGE_COLUMNS[source])
        if source in CRAWL_PAGE_COLUMNS
        else F.col("origin")
    )
