WITH sizes AS (
    SELECT url, table_suffix, unnest(['total', 'html', 'css', 'js', 'img', 'font']) AS resource,
           unnest([bytes_total, bytes_html, bytes_css, bytes_js, bytes_img, bytes_font]) AS size
    FROM summary_pages
),
points AS (
    SELECT yyyymm AS month, resource, origin, log2(max(size)) AS x, max(slow_fcp) AS y
    FROM metrics_summary JOIN sizes
        ON url = origin || '/' AND table_suffix = yyyymm[1:4] || '_' || yyyymm[5:6] || '_01_mobile'
    WHERE size > 0 AND slow_fcp IS NOT NULL GROUP BY ALL
)
SELECT month, resource, count(*) AS origins,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(y, x) END AS correlation,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN regr_slope(y, x) END AS slope
FROM points GROUP BY month, resource HAVING count(*) >= 3
