"""Explicit schemas for the input tables.

Types are never inferred, so months and snapshot names stay strings even as partition values.
"""

SIZE_COLUMNS = (
    "bytes_total",
    "bytes_html",
    "bytes_css",
    "bytes_js",
    "bytes_img",
    "bytes_font",
    "bytes_html_doc",
    "bytes_flash",
    "bytes_json",
    "bytes_other",
)

SCHEMAS = {
    "country_list": "code string, extra string",
    "tracked_technologies": "list_no bigint, technology string",
    "country_summary": "origin string, yyyymm string, country string",
    "country_histograms": (
        "origin string, country string, yyyymm string, form_factor struct<name: string>, "
        "effective_connection_type struct<name: string>, "
        "fcp_bins array<struct<start_ms: int, end_ms: int, density: double>>"
    ),
    "metrics_summary": (
        "origin string, yyyymm string, fast_fcp double, avg_fcp double, slow_fcp double"
    ),
    "audit_reports": "url string, table_suffix string, report string",
    "summary_pages": (
        "page_id bigint, url string, table_suffix string, started_at timestamp_ntz, "
        "loaded_at timestamp_ntz, req_total int, "
        + ", ".join(f"{name} bigint" for name in SIZE_COLUMNS)
    ),
    "page_technologies": (
        "url string, table_suffix string, category string, app string, info string"
    ),
    "response_bodies": (
        "page string, table_suffix string, url string, body string, truncated boolean"
    ),
}

# The column holding the tested page's URL in each crawl table.
CRAWL_PAGE_COLUMNS = {
    "audit_reports": "url",
    "summary_pages": "url",
    "page_technologies": "url",
    "response_bodies": "page",
}

# The snapshot column of each table that grows over time.
SNAPSHOT_COLUMNS = {
    **dict.fromkeys(
        ("country_summary", "country_histograms", "metrics_summary"), "yyyymm"
    ),
    **dict.fromkeys(CRAWL_PAGE_COLUMNS, "table_suffix"),
}

# Recommended partition columns for those tables, outermost first.
PARTITION_COLUMNS = {name: (column,) for name, column in SNAPSHOT_COLUMNS.items()} | {
    "country_histograms": ("yyyymm", "country")
}
