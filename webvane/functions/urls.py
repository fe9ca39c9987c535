"""Expressions that normalize a URL to a site key, ordered from strictest to loosest."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from webvane.functions.columns import as_column


def home_page_origin(url: Column | str) -> Column:
    """Convert a home page URL, `<origin>/`, to its origin; null if it has no trailing slash."""
    url = as_column(url)
    return F.when(url.endswith("/"), _drop_last_byte(url))


def site_of(url: Column | str) -> Column:
    """Strip all trailing slashes from `url`, preserving case, path and whitespace."""
    url = as_column(url)
    has_one_slash = url.endswith("/") & ~url.endswith("//")
    return F.when(has_one_slash, _drop_last_byte(url)).otherwise(
        F.rtrim(url, F.lit("/"))
    )


def origin_of(address: Column | str) -> Column:
    """Extract the lowercase scheme, host and port of an HTTP(S) URL; null for other input."""
    return F.regexp_substr(F.lower(address), F.lit(r"^https?://[^/?# ]+"))


def host_of(address: Column | str) -> Column:
    """Extract the lowercase host of an HTTP(S) URL, without the port; null for other input."""
    return F.nullif(
        F.regexp_extract(F.lower(address), r"^https?://([^/?#: ]+)", 1), F.lit("")
    )


def _drop_last_byte(text: Column) -> Column:
    """Drop the last byte by slicing the string as binary.

    This is several times faster than a string substring or trim, which iterates over characters.
    """
    return F.substr(text.cast("binary"), F.lit(1), F.octet_length(text) - 1).cast(
        "string"
    )
