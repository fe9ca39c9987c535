WITH kinds AS (
    SELECT table_suffix, url,
           CASE WHEN url IN (SELECT origin || '/' FROM country_summary) THEN 'one_slash'
                WHEN rtrim(url, '/') IN (SELECT origin FROM country_summary) THEN 'trimmed'
                WHEN nullif(regexp_extract(lower(url), '^https?://[^/?# ]+'), '')
                     IN (SELECT origin FROM country_summary) THEN 'loose'
                ELSE 'none' END AS kind
    FROM summary_pages
)
SELECT table_suffix, kind, count(*) AS row_count, count(DISTINCT url) AS urls
FROM kinds GROUP BY ALL
