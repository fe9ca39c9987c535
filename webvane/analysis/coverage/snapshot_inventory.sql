WITH crawled AS (
    SELECT 'audit_reports' AS source, table_suffix, url FROM audit_reports
    UNION ALL SELECT 'summary_pages', table_suffix, url FROM summary_pages
    UNION ALL SELECT 'page_technologies', table_suffix, url FROM page_technologies
    UNION ALL SELECT 'response_bodies', table_suffix, page FROM response_bodies
),
grid AS (
    SELECT table_suffix,
           unnest(['audit_reports', 'summary_pages', 'page_technologies', 'response_bodies'])
               AS source
    FROM (SELECT DISTINCT table_suffix FROM crawled)
),
sizes AS (
    SELECT g.source, g.table_suffix,
           strptime(left(g.table_suffix, 10), '%Y_%m_%d')::DATE AS crawl_date,
           substr(g.table_suffix, 12) AS device, count(c.source) AS row_count,
           count(DISTINCT url) AS pages, count(c.source) - count(url) AS null_pages
    FROM grid g LEFT JOIN crawled c ON c.source = g.source AND c.table_suffix = g.table_suffix
    GROUP BY ALL
)
SELECT *, table_suffix IS NOT DISTINCT FROM
          max(table_suffix) FILTER (row_count > 0) OVER (PARTITION BY source, device) AS is_latest
FROM sizes
