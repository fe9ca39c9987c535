SELECT country, source, snapshot, count(*) AS row_count, count(DISTINCT origin) AS origins
FROM (
    SELECT country, 'country_histograms' AS source, yyyymm AS snapshot, origin
    FROM country_histograms
    UNION ALL
    SELECT country, source, snapshot, origin
    FROM (
        SELECT 'metrics_summary' AS source, yyyymm AS snapshot, origin FROM metrics_summary
        UNION ALL SELECT 'audit_reports', table_suffix, rtrim(url, '/') FROM audit_reports
        UNION ALL SELECT 'summary_pages', table_suffix, rtrim(url, '/') FROM summary_pages
        UNION ALL SELECT 'page_technologies', table_suffix, rtrim(url, '/') FROM page_technologies
        UNION ALL SELECT 'response_bodies', table_suffix, rtrim(page, '/') FROM response_bodies
    )
    JOIN country_origins USING (origin)
)
WHERE country IN (SELECT code FROM country_list)
GROUP BY ALL
