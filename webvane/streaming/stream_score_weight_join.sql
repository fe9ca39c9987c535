SELECT DISTINCT page_id, performance, url, table_suffix, bytes_total
FROM summary_pages JOIN performance_scores USING (url, table_suffix)
