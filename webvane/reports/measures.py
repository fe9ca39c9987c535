"""Aggregations that compute the standard reports for any origin set.

An origin set is a `Lookup` of distinct rows with an `origin` column. Any other columns, such as
`technology` or `country`, are segment columns and come first in the output. All segments are
computed in one scan, and an origin is counted in every segment it belongs to.

Trend reports match only exact home page URLs, `<origin>/`. Single-crawl counts match an origin with
any number of trailing slashes. Rows are not deduplicated unless a report says otherwise.
"""

import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webvane.functions import audit_json
from webvane.functions.audit_json import AUDIT_LABELS, CATEGORY_LABELS, SCORE_COLUMNS
from webvane.functions.columns import kilobytes, lookup_value, string_array_literal
from webvane.functions.patterns import API_PATTERNS, matches_pattern
from webvane.functions.snapshots import crawl_date, is_monthly_mobile
from webvane.functions.urls import home_page_origin, site_of
from webvane.operators.lookup import Lookup
from webvane.operators.quantiles import approximate_quantile

# The published series index 101 percentile boundaries from 1, so each level is one percentile
# below its label. Pass other levels to the reports for conventional percentiles.
MEDIAN_LEVEL = 0.49
WEIGHT_LEVELS = {
    "Pct25th": 0.24,
    "Median": 0.49,
    "Pct75th": 0.74,
    "Pct85th": 0.84,
    "Pct95th": 0.94,
}

# Maps each resource type to the size columns that are summed for it.
RESOURCE_COLUMNS = {
    "HTML": ("bytes_html",),
    "CSS": ("bytes_css",),
    "JavaScript": ("bytes_js",),
    "Images": ("bytes_img",),
    "Fonts": ("bytes_font",),
    "Others": ("bytes_html_doc", "bytes_flash", "bytes_json", "bytes_other"),
}

# Maps each first contentful paint (FCP) speed to the column with its share of page loads.
PAINT_COLUMNS = {"fast": "fast_fcp", "avg": "avg_fcp", "slow": "slow_fcp"}


def _segments(origins: Lookup) -> list[str]:
    return [name for name in origins.rows.columns if name != "origin"]


def _monthly_home_pages(
    crawl_df: DataFrame, month: Column, *value_cols: Column | str
) -> DataFrame:
    return crawl_df.filter(is_monthly_mobile()).select(
        home_page_origin("url").alias("origin"), month.alias("month"), *value_cols
    )


def category_scores(
    reports: DataFrame, origins: Lookup, level: float = MEDIAN_LEVEL
) -> DataFrame:
    """Return (month, category, score): median scores (0-100) of reports scored in all categories."""

    def extract_complete_scores(df: DataFrame) -> DataFrame:
        scores = (
            F.col(SCORE_COLUMNS[key]).alias(label)
            for key, label in CATEGORY_LABELS.items()
        )
        fully_scored = audit_json.with_category_scores(df).filter(F.col("all_rated"))
        return fully_scored.select("origin", "month", *scores)

    keys = [*_segments(origins), "month"]
    labels = list(CATEGORY_LABELS.values())
    pages = _monthly_home_pages(reports, crawl_date(), "*")
    return (
        origins.join(pages, "origin", narrow=extract_complete_scores)
        .groupBy(*keys)
        .agg(*(approximate_quantile(label, level).alias(label) for label in labels))
        .unpivot(keys, labels, "category", "score")
        .withColumn("score", (F.col("score") * 100).try_cast("decimal(38,9)"))
    )


def audit_passes(
    reports: DataFrame,
    origins: Lookup,
    all_segments: DataFrame | None = None,
    audit_labels: Mapping[str, str] = AUDIT_LABELS,
) -> DataFrame:
    """Return (audit, count): the number of reports that pass each audit.

    `audit_labels` maps audit keys to labels. An audit with no passes has count 0. A segmented
    origin set requires `all_segments`, the full list of segments, because segments without origins
    do not appear in the set itself.
    """
    segment_cols = _segments(origins)
    if all_segments is None:
        all_segments = reports.sparkSession.range(1)

    def extract_passed_audits(df: DataFrame) -> DataFrame:
        return audit_json.with_passed_audits(df).select("origin", "passed")

    pages = reports.withColumn("origin", site_of("url"))
    passes = origins.join(pages, "origin", narrow=extract_passed_audits).select(
        *segment_cols, F.explode("passed").alias("key"), F.lit(1).alias("passes")
    )
    zero_counts = all_segments.select(
        *segment_cols,
        F.explode(string_array_literal(audit_labels)).alias("key"),
        F.lit(0).alias("passes"),
    )
    return (
        passes.unionByName(zero_counts)
        .groupBy(*segment_cols, "key")
        .agg(F.sum("passes").alias("count"))
        .select(
            *segment_cols, lookup_value("key", audit_labels).alias("audit"), "count"
        )
        .filter(F.col("audit").isNotNull())
    )


def paint_shares(metrics: DataFrame, origins: Lookup) -> DataFrame:
    """Return (month, fcp, pct): summed page load shares by FCP speed, per distinct origin."""
    keys = [*_segments(origins), "month"]
    origin_count = F.count_distinct("origin")
    return (
        origins.join(metrics.withColumnRenamed("yyyymm", "month"), "origin")
        .groupBy(*keys)
        .agg(
            *(
                (F.sum(column) / origin_count).alias(speed)
                for speed, column in PAINT_COLUMNS.items()
            )
        )
        .unpivot(keys, list(PAINT_COLUMNS), "fcp", "pct")
    )


def connection_types(histograms: DataFrame, origins: Lookup) -> DataFrame:
    """Return (month, name, counts): histogram rows per connection type, with 0 for a null type.

    If the origin set is segmented by country, `country` is part of the join key.
    """
    segment_cols = _segments(origins)
    join_keys = ["country", "origin"] if "country" in segment_cols else ["origin"]
    visits = histograms.select(
        *join_keys, F.col("yyyymm").alias("month"), "effective_connection_type.name"
    )
    return (
        origins.join(visits, join_keys)
        .groupBy(*segment_cols, "month", "name")
        .agg(F.count("name").alias("counts"))
    )


def page_weights(
    summaries: DataFrame,
    origins: Lookup,
    year: int,
    levels: Mapping[str, float] = WEIGHT_LEVELS,
) -> DataFrame:
    """Return (month, percentile, weight): total page weight in kB, with months as `03_01_mobile`."""
    keys = [*_segments(origins), "month"]
    prefix = f"{year}_"
    pages = _monthly_home_pages(
        summaries.filter(F.col("table_suffix").startswith(prefix)),
        F.substr("table_suffix", F.lit(len(prefix) + 1)),
        "bytes_total",
    )
    weights = (
        kilobytes(F.get("sizes", index)).alias(name)
        for index, name in enumerate(levels)
    )
    return (
        origins.join(pages, "origin")
        .groupBy(*keys)
        .agg(approximate_quantile("bytes_total", list(levels.values())).alias("sizes"))
        .select(*keys, *weights)
        .unpivot(keys, list(levels), "percentile", "weight")
    )


def resource_weights(
    summaries: DataFrame, origins: Lookup, level: float = MEDIAN_LEVEL
) -> DataFrame:
    """Return (month, resources, weight): median kB per type; `month` is the full snapshot name."""
    keys = [*_segments(origins), "month"]
    weights = (
        reduce(operator.add, map(kilobytes, columns)).alias(resource)
        for resource, columns in RESOURCE_COLUMNS.items()
    )
    return (
        origins.join(
            _monthly_home_pages(summaries, F.col("table_suffix"), *weights), "origin"
        )
        .groupBy(*keys)
        .agg(
            *(
                approximate_quantile(resource, level).alias(resource)
                for resource in RESOURCE_COLUMNS
            )
        )
        .unpivot(keys, list(RESOURCE_COLUMNS), "resources", "weight")
    )


def technology_counts(detections: DataFrame, origins: Lookup) -> DataFrame:
    """Return (app, websites): the number of detections of each technology."""
    return (
        origins.join(detections.select(site_of("url").alias("origin"), "app"), "origin")
        .groupBy(*_segments(origins), "app")
        .agg(F.count("*").alias("websites"))
    )


def api_counts(
    responses: DataFrame, origins: Lookup, patterns: Mapping[str, str] = API_PATTERNS
) -> DataFrame:
    """Return (apis, websites): the number of responses whose body matches each of `patterns`."""
    match_flags = {
        label: matches_pattern(F.col("body"), pattern)
        for label, pattern in patterns.items()
    }
    segment_cols = _segments(origins)
    bodies = responses.select(site_of("page").alias("origin"), "body")
    return (
        origins.join(
            bodies, "origin", narrow=lambda df: df.withColumns(match_flags).drop("body")
        )
        .groupBy(*segment_cols)
        .agg(*(F.count_if(label).alias(label) for label in patterns))
        .unpivot(segment_cols, list(patterns), "apis", "websites")
    )
