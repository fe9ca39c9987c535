"""Setup jobs that compute the origin sets used by reports and write them as tables.

Tables are written to `warehouse_dir` and registered in the session catalog. Each country has a
namespace with an `origins` table and one table per technology; listing counts are stored in a
common namespace.
"""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webvane import origins
from webvane.defaults import (
    APPEARANCES_TABLE,
    COMMON_NAMESPACE,
    HOME_COUNTRY,
    ORIGINS_TABLE,
)
from webvane.errors import NoSnapshotError
from webvane.functions.columns import lookup_value
from webvane.functions.snapshots import is_crawl
from webvane.operators.grouping import union_by_name
from webvane.runtime import collect_distinct_values, stage, create_string_df
from webvane.sinks.warehouse import Warehouse
from webvane.sources.csv_files import read_country_list
from webvane.sources.latest import (
    get_latest_field_months,
    require_crawl_date,
    require_field_month,
)
from webvane.sources.tables import read_table

SHARED_TABLE = "shared"

log = logging.getLogger(__name__)


def build_origin_sets(
    spark: SparkSession,
    data_dir: str,
    *,
    country: str = HOME_COUNTRY,
    common_namespace: str = COMMON_NAMESPACE,
    appearances_table: str = APPEARANCES_TABLE,
    technologies: Sequence[str] | None = None,
    as_of: str | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Write the listing counts, a country's local origins and the subset using each technology.

    Uses the latest field month and crawl, up to the month `as_of` if given. No table is overwritten
    unless both exist. Returns every written row as (table_name, origin, appearances).
    """
    technology_by_table = origins.map_tables_to_technologies(
        origins.resolve_technologies(spark, data_dir, technologies)
    )
    month = require_field_month(spark, data_dir, country, as_of)
    crawl_date = require_crawl_date(spark, data_dir, as_of)
    warehouse = Warehouse(spark, warehouse_dir)

    appearances = warehouse.replace(
        common_namespace,
        appearances_table,
        _count_month_appearances(spark, data_dir, month),
    )
    local_df = warehouse.replace(
        country,
        ORIGINS_TABLE,
        _get_local_origins(spark, data_dir, country, month, appearances),
    )
    technology_users = _stage_technology_users(
        spark, data_dir, local_df, crawl_date, list(technology_by_table.values())
    )
    origin_dfs = {
        ORIGINS_TABLE: local_df,
        **_write_technology_tables(
            warehouse, country, technology_users, technology_by_table
        ),
    }

    written_dfs = {f"{common_namespace}.{appearances_table}": appearances}
    written_dfs |= {f"{country}.{table}": df for table, df in origin_dfs.items()}
    return union_by_name(
        df.select(F.lit(name).alias("table_name"), "*")
        for name, df in written_dfs.items()
    )


def latest_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's latest field month and the latest audit crawl, used by other jobs."""
    month_by_country = get_latest_field_months(spark, data_dir)
    if not month_by_country:
        raise NoSnapshotError("country_histograms has no snapshot.")
    crawl_date = require_crawl_date(spark, data_dir)
    return create_string_df(spark, "country", month_by_country).withColumns(
        {
            "field_month": lookup_value("country", month_by_country),
            "crawl_date": F.lit(crawl_date),
        }
    )


def origin_appearances(
    spark: SparkSession,
    data_dir: str,
    *,
    country: str = HOME_COUNTRY,
    common_namespace: str = COMMON_NAMESPACE,
    appearances_table: str = APPEARANCES_TABLE,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Write each origin's country listing count for the latest field month of `country`."""
    month = require_field_month(spark, data_dir, country)
    appearances = _count_month_appearances(spark, data_dir, month)
    return Warehouse(spark, warehouse_dir).replace(
        common_namespace, appearances_table, appearances
    )


def local_origins(
    spark: SparkSession,
    data_dir: str,
    *,
    country: str = HOME_COUNTRY,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Write the origins that are visited only from `country`."""
    month = require_field_month(spark, data_dir, country)
    local_df = _get_local_origins(
        spark,
        data_dir,
        country,
        month,
        _count_month_appearances(spark, data_dir, month),
    )
    return Warehouse(spark, warehouse_dir).replace(country, ORIGINS_TABLE, local_df)


def shared_origins(
    spark: SparkSession,
    data_dir: str,
    *,
    country: str = HOME_COUNTRY,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Write origins visited from `country` that have multiple listings to the `shared` table."""
    month = require_field_month(spark, data_dir, country)
    histograms, _ = origins.read_field_data_for_months(
        spark, data_dir, {country: month}
    )
    multi_listed_df = _count_month_appearances(spark, data_dir, month).filter(
        F.col("appearances") > 1
    )
    shared_df = (
        histograms.select("origin")
        .distinct()
        .join(multi_listed_df, "origin")
        .select("origin")
    )
    return Warehouse(spark, warehouse_dir).replace(country, SHARED_TABLE, shared_df)


def technology_origins(
    spark: SparkSession,
    data_dir: str,
    *,
    country: str = HOME_COUNTRY,
    technologies: Sequence[str] | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Write the local origins using each technology, as detected in the latest audited crawl."""
    technology_names = origins.resolve_technologies(spark, data_dir, technologies)
    technology_by_table = origins.map_tables_to_technologies(technology_names)
    month = require_field_month(spark, data_dir, country)
    crawl_date = require_crawl_date(spark, data_dir)
    local_df = _get_local_origins(
        spark,
        data_dir,
        country,
        month,
        _count_month_appearances(spark, data_dir, month),
    )
    technology_users = _stage_technology_users(
        spark, data_dir, local_df, crawl_date, technology_names
    )
    _write_technology_tables(
        Warehouse(spark, warehouse_dir), country, technology_users, technology_by_table
    )
    table_id = lookup_value(
        "technology", {name: origins.table_id(name) for name in technology_names}
    )
    return technology_users.select("technology", table_id.alias("table_id"), "origin")


def build_listed_origin_sets(
    spark: SparkSession,
    data_dir: str,
    *,
    country_file: str | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Write the local origins of every listed country in a single pass over the field tables.

    Countries are read from the CSV `country_file` if given, otherwise from the `country_list`
    table. Countries without data are logged as a warning and their tables are left unchanged.
    """
    month_by_country = get_listed_country_months(spark, data_dir, country_file)
    local_df = stage(
        origins.get_origins_for_months(spark, data_dir, month_by_country),
        partition_by="country",
    )
    Warehouse(spark, warehouse_dir).replace_all(
        {
            (country, ORIGINS_TABLE): local_df.filter(
                F.col("country") == country
            ).select("origin")
            for country in month_by_country
        }
    )
    return local_df.select("country", "month", "origin")


def get_listed_country_months(
    spark: SparkSession,
    data_dir: str,
    country_file: str | None,
    as_of: str | None = None,
) -> dict[str, str]:
    """Map each listed country that has data to its latest field month, ordered by country code."""
    codes = collect_distinct_values(
        read_country_list(spark, data_dir, country_file), "code"
    )
    month_by_country = get_latest_field_months(spark, data_dir, as_of)
    if missing_codes := [code for code in codes if code not in month_by_country]:
        log.warning("Listed countries without field data: %s", ", ".join(missing_codes))
    return {code: month_by_country[code] for code in codes if code in month_by_country}


def _count_month_appearances(
    spark: SparkSession, data_dir: str, month: str
) -> DataFrame:
    listings = read_table(spark, data_dir, "country_summary").filter(
        F.col("yyyymm") == month
    )
    return origins.count_appearances(listings).drop("yyyymm")


def _get_local_origins(
    spark: SparkSession, data_dir: str, country: str, month: str, appearances: DataFrame
) -> DataFrame:
    histograms, _ = origins.read_field_data_for_months(
        spark, data_dir, {country: month}
    )
    month_appearances = appearances.withColumn("yyyymm", F.lit(month))
    return origins.find_local_origins(histograms, month_appearances).select("origin")


def _stage_technology_users(
    spark: SparkSession,
    data_dir: str,
    local_df: DataFrame,
    crawl_date: str,
    technologies: Sequence[str],
) -> DataFrame:
    detections = read_table(spark, data_dir, "page_technologies").filter(
        is_crawl(crawl_date)
    )
    technology_users = origins.find_technology_users(local_df, detections, technologies)
    return stage(technology_users, partition_by="technology")


def _write_technology_tables(
    warehouse: Warehouse,
    country: str,
    technology_users: DataFrame,
    technology_by_table: Mapping[str, str],
) -> dict[str, DataFrame]:
    written_dfs = warehouse.replace_all(
        {
            (country, table): technology_users.filter(
                F.col("technology") == technology
            ).select("origin")
            for table, technology in technology_by_table.items()
        }
    )
    return dict(zip(technology_by_table, written_dfs))
