"""Helpers for snapshot names: `YYYYMM` for field data and `YYYY_MM_DD_<device>` for crawls.

Both formats sort chronologically as strings. The predicates reference only `table_suffix`, which
enables partition pruning.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from webvane.errors import WebvaneError


def crawl_date(suffix: Column | str = "table_suffix") -> Column:
    return F.substring(suffix, 1, 10)


def device() -> Column:
    return F.substr("table_suffix", F.lit(12))


def crawl_day() -> Column:
    """Parse the crawl date into a DateType column."""
    return F.try_to_date(crawl_date(), "yyyy_MM_dd")


def crawl_month() -> Column:
    """Return the crawl month in the `YYYYMM` format used by field data."""
    return F.concat(
        F.substring("table_suffix", 1, 4), F.substring("table_suffix", 6, 2)
    )


def snapshot_month(snapshot_column: str) -> Column:
    """Return the `YYYYMM` month of a crawl or field data snapshot."""
    return (
        crawl_month() if snapshot_column == "table_suffix" else F.col(snapshot_column)
    )


def is_mobile() -> Column:
    return F.col("table_suffix").endswith("_mobile")


def is_monthly_mobile() -> Column:
    """Match the mobile crawl on the first of each month, which represents that month in trends."""
    return F.col("table_suffix").endswith("01_mobile")


def is_crawl(date: str | None) -> Column:
    """Match snapshots for the given crawl date on any device."""
    return F.col("table_suffix").startswith(date) if date else F.lit(False)


def is_snapshot(date: str | None, device_name: str) -> Column:
    return F.col("table_suffix") == f"{date}_{device_name}" if date else F.lit(False)


def validate_month(month: str) -> str:
    """Validate that `month` is a `YYYYMM` string and return it.

    Months are compared as strings, so any other format would silently select the wrong snapshots.
    """
    if not isinstance(month, str) or not re.fullmatch(
        r"[0-9]{4}(0[1-9]|1[0-2])", month
    ):
        raise WebvaneError(f"A month must be text of the form YYYYMM, not {month!r}.")
    return month


def month_to_index(month: Column | str) -> Column:
    """Convert `YYYYMM` to a month index that is consecutive across year boundaries."""
    return (
        F.substring(month, 1, 4).cast("int") * 12
        + F.substring(month, 5, 2).cast("int")
        - 1
    )


def index_to_month(month_index: Column) -> Column:
    """Convert a month index back to `YYYYMM`; the inverse of `month_to_index`."""
    return F.format_string("%04d%02d", F.floor(month_index / 12), month_index % 12 + 1)
