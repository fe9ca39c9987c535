"""Identify each country's local origins and the technologies they use.

An origin is local to a country in a month if it was visited from there and has exactly one country
listing in that month. Every step reduces its input to one row per origin before joining, so
high-volume origins do not skew the join.
"""

import operator
from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webvane.defaults import ORIGINS_TABLE
from webvane.errors import WebvaneError
from webvane.functions.urls import site_of
from webvane.runtime import collect_small
from webvane.sources.latest import get_latest_field_month, get_latest_field_months
from webvane.sources.tables import read_table


def count_appearances(listings: DataFrame) -> DataFrame:
    """Count listings with a non-null country, including duplicates.

    Returns (yyyymm, origin, appearances).
    """
    return listings.groupBy("yyyymm", "origin").agg(
        F.count("country").alias("appearances")
    )


def find_local_origins(histograms: DataFrame, appearances: DataFrame) -> DataFrame:
    """Return local origins as (country, month, origin) for every month present in both inputs."""
    visited = histograms.select("country", "yyyymm", "origin").distinct()
    listed_once = appearances.filter(F.col("appearances") == 1)
    # Avoid a semi join: Catalyst may push it below the `distinct`, where hot origins would skew it.
    return visited.join(listed_once, ["yyyymm", "origin"]).select(
        "country", F.col("yyyymm").alias("month"), "origin"
    )


def find_technology_users(
    origins: DataFrame, detections: DataFrame, technologies: Sequence[str]
) -> DataFrame:
    """Return each row of `origins` once for each of the `technologies` detected on it."""
    technology_users = (
        detections.filter(F.col("app").isin(*technologies))
        .select(F.col("app").alias("technology"), site_of("url").alias("origin"))
        .distinct()
    )
    return origins.join(technology_users, "origin").select(
        "technology", *origins.columns
    )


def get_local_origin_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return local origins as (country, month, origin) for all countries and months."""
    appearances = count_appearances(read_table(spark, data_dir, "country_summary"))
    return find_local_origins(
        read_table(spark, data_dir, "country_histograms"), appearances
    )


def read_field_data_for_months(
    spark: SparkSession, data_dir: str, month_by_country: Mapping[str, str]
) -> tuple[DataFrame, DataFrame]:
    """Read each country's histograms for its given month, and all listings for those months."""
    countries_by_month = defaultdict(list)
    for country, month in month_by_country.items():
        countries_by_month[month].append(country)
    predicates = (
        (F.col("yyyymm") == month) & F.col("country").isin(codes)
        for month, codes in countries_by_month.items()
    )
    histograms = read_table(spark, data_dir, "country_histograms")
    listings = read_table(spark, data_dir, "country_summary")
    return (
        histograms.filter(reduce(operator.or_, predicates, F.lit(False))),
        listings.filter(F.col("yyyymm").isin(*countries_by_month)),
    )


def get_origins_for_months(
    spark: SparkSession, data_dir: str, month_by_country: Mapping[str, str]
) -> DataFrame:
    """Return local origins as (country, month, origin) for each given country and month."""
    histograms, listings = read_field_data_for_months(spark, data_dir, month_by_country)
    return find_local_origins(histograms, count_appearances(listings))


def get_origins_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return local origins as (country, origin) for each country's latest month."""
    month_by_country = get_latest_field_months(spark, data_dir)
    return get_origins_for_months(spark, data_dir, month_by_country).drop("month")


def get_country_origins(
    spark: SparkSession, data_dir: str, country: str, as_of: str | None = None
) -> DataFrame:
    """Return a country's local origins for its latest month, or no rows if it has no data."""
    month = get_latest_field_month(spark, data_dir, country, as_of)
    return get_origins_for_months(
        spark, data_dir, {country: month} if month else {}
    ).select("origin")


def resolve_technologies(
    spark: SparkSession, data_dir: str, technologies: Sequence[str] | None = None
) -> list[str]:
    """Return `technologies`, defaulting to the tracked technologies in list order."""
    if technologies is not None:
        return list(technologies)
    tracked_rows = collect_small(
        read_table(spark, data_dir, "tracked_technologies"), "technologies"
    )
    return [row.technology for row in sorted(tracked_rows, key=lambda row: row.list_no)]


def table_id(technology: str) -> str:
    """Return the normalized name used for a technology's origins table and report files."""
    return technology.lower().translate(str.maketrans(". ", "__"))


def map_tables_to_technologies(technologies: Sequence[str]) -> dict[str, str]:
    """Map table IDs to technology names. If IDs collide, the last name listed takes precedence."""
    technology_by_table = {table_id(name): name for name in technologies}
    if ORIGINS_TABLE in technology_by_table:
        raise WebvaneError(
            f"Technology {technology_by_table[ORIGINS_TABLE]!r} would replace the table of all local origins."
        )
    return technology_by_table
