"""Find the latest snapshots of the source tables.

These lookups read only the snapshot columns. They return plain strings, so filters built from them
use literals and can prune partitions and row groups. None means there is no snapshot; filtering on
it matches no rows.
"""

from collections import defaultdict
from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from webvane.errors import NoSnapshotError
from webvane.files import Files
from webvane.functions.snapshots import validate_month, is_mobile
from webvane.runtime import collect_small
from webvane.sources.schemas import SNAPSHOT_COLUMNS
from webvane.sources.tables import list_partition_values, read_table, table_path


def list_field_months(
    spark: SparkSession, data_dir: str, as_of: str | None = None
) -> dict[str, list[str]]:
    """List each country's field data months, oldest first, from partition paths when possible."""
    snapshots = _list_field_partitions(
        Files(spark), table_path(data_dir, "country_histograms")
    )
    if not snapshots:
        histograms_df = read_table(spark, data_dir, "country_histograms")
        snapshots = collect_small(
            histograms_df.select("yyyymm", "country").distinct(), "snapshots"
        )
    months_by_country = defaultdict(list)
    for month, country in sorted(snapshots):
        if as_of is None or month <= validate_month(as_of):
            months_by_country[country].append(month)
    return dict(sorted(months_by_country.items()))


def get_latest_field_months(
    spark: SparkSession, data_dir: str, as_of: str | None = None
) -> dict[str, str]:
    """Return the latest field data month for each country."""
    return {
        country: months[-1]
        for country, months in list_field_months(spark, data_dir, as_of).items()
    }


def get_latest_field_month(
    spark: SparkSession, data_dir: str, country: str, as_of: str | None = None
) -> str | None:
    return _find_latest_snapshot(
        spark, data_dir, "country_histograms", F.col("country") == country, as_of
    )


def get_latest_crawl_date(
    spark: SparkSession, data_dir: str, as_of: str | None = None
) -> str | None:
    """Return the latest crawl date (`YYYY_MM_DD`) with audits. Later crawls are still running."""
    snapshot = _find_latest_snapshot(
        spark, data_dir, "audit_reports", F.lit(True), as_of
    )
    return snapshot and snapshot[:10]


def read_latest_mobile_snapshot(
    spark: SparkSession, data_dir: str, table: str, as_of: str | None = None
) -> DataFrame:
    """Read the latest mobile snapshot present in the given crawl table."""
    snapshot = _find_latest_snapshot(spark, data_dir, table, is_mobile(), as_of)
    return read_table(spark, data_dir, table).filter(F.col("table_suffix") == snapshot)


def require_field_month(
    spark: SparkSession, data_dir: str, country: str, as_of: str | None = None
) -> str:
    """Return the latest field data month or raise, so an empty source cannot wipe output tables."""
    month = get_latest_field_month(spark, data_dir, country, as_of)
    if month is None:
        raise NoSnapshotError(
            f"country_histograms has no snapshot for country {country!r}."
        )
    return month


def require_crawl_date(
    spark: SparkSession, data_dir: str, as_of: str | None = None
) -> str:
    date = get_latest_crawl_date(spark, data_dir, as_of)
    if date is None:
        raise NoSnapshotError("audit_reports has no snapshot.")
    return date


def find_latest_nonempty_partition(
    df: DataFrame, column: str, partitions: Iterable[str]
) -> str | None:
    """Return the latest of `partitions` that has rows in `df`, without scanning older ones."""
    values_df = df.select(column)
    newest_first = sorted(partitions, reverse=True)
    return next(
        (
            value
            for value in newest_first
            if values_df.filter(values_df[0] == value).head()
        ),
        None,
    )


def _list_field_partitions(fs: Files, table_dir: str) -> list[tuple[str, str]]:
    return [
        (
            month_dir.removeprefix("yyyymm="),
            unquote(country_dir.removeprefix("country="), "latin-1"),
        )
        for month_dir, country_dir in fs.nested_names(table_dir, "yyyymm=", "country=")
        if fs.has_content(f"{table_dir}/{month_dir}/{country_dir}")
    ]


def _find_latest_snapshot(
    spark: SparkSession, data_dir: str, table: str, predicate: Column, as_of: str | None
) -> str | None:
    """Return the latest snapshot with rows matching `predicate`.

    If the table is partitioned by snapshot, partitions are checked newest first, so the files of
    older snapshots are never opened.
    """
    column = SNAPSHOT_COLUMNS[table]
    snapshots_df = (
        read_table(spark, data_dir, table, as_of).filter(predicate).select(column)
    )
    if partitions := list_partition_values(spark, data_dir, table, column):
        return find_latest_nonempty_partition(snapshots_df, column, partitions)
    latest_row = snapshots_df.orderBy(F.desc(column)).head()
    return latest_row and latest_row[column]
