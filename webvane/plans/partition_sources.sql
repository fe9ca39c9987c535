SELECT source, snapshot, count(*) AS row_count
FROM (
    SELECT 'country_summary' AS source, yyyymm AS snapshot FROM country_summary
    UNION ALL SELECT 'country_histograms', yyyymm FROM country_histograms
    UNION ALL SELECT 'metrics_summary', yyyymm FROM metrics_summary
    UNION ALL SELECT 'audit_reports', table_suffix FROM audit_reports
    UNION ALL SELECT 'summary_pages', table_suffix FROM summary_pages
    UNION ALL SELECT 'page_technologies', table_suffix FROM page_technologies
    UNION ALL SELECT 'response_bodies', table_suffix FROM response_bodies
)
GROUP BY ALL
