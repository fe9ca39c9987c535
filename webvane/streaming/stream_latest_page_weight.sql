SELECT url, substr(table_suffix, 12) AS device, page_id, table_suffix, bytes_total
FROM summary_pages WHERE url IS NOT NULL AND bytes_total > 0
QUALIFY row_number() OVER (
    PARTITION BY url, device ORDER BY table_suffix DESC, started_at DESC NULLS LAST, page_id DESC
) = 1
