WITH paint AS (
    SELECT origin, avg(fast_fcp) AS fast_fcp FROM metrics_summary WHERE fast_fcp IS NOT NULL
    GROUP BY origin, yyyymm QUALIFY yyyymm = max(yyyymm) OVER (PARTITION BY origin)
),
lab AS (
    SELECT rtrim(url, '/') AS origin, max(performance) AS performance FROM performance_scores
    WHERE ends_with(table_suffix, '_mobile')
    GROUP BY origin, table_suffix
    QUALIFY row_number() OVER (PARTITION BY origin ORDER BY table_suffix DESC) = 1
),
weight AS (
    SELECT rtrim(url, '/') AS origin, max(bytes_total) / 1024 AS weight_kb FROM summary_pages
    WHERE ends_with(table_suffix, '_mobile') AND bytes_total > 0
    GROUP BY origin, table_suffix
    QUALIFY row_number() OVER (PARTITION BY origin ORDER BY table_suffix DESC) = 1
),
stack AS (
    SELECT site AS origin, string_agg(app, '|' ORDER BY app) AS apps FROM site_apps
    WHERE ends_with(table_suffix, '_mobile')
    GROUP BY site, table_suffix
    QUALIFY row_number() OVER (PARTITION BY site ORDER BY table_suffix DESC) = 1
)
SELECT country, origin, fast_fcp, performance, weight_kb, apps
FROM country_origins LEFT JOIN paint USING (origin) LEFT JOIN lab USING (origin)
LEFT JOIN weight USING (origin) LEFT JOIN stack USING (origin)
