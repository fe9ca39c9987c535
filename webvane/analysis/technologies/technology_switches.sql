WITH stacks AS (
    SELECT rtrim(url, '/') AS site, table_suffix, category, list(DISTINCT app) AS apps
    FROM page_technologies
    WHERE url IS NOT NULL AND category IS NOT NULL AND app IS NOT NULL
      AND ends_with(table_suffix, '01_mobile')
    GROUP BY ALL
),
visits AS (SELECT *, dense_rank() OVER (PARTITION BY site ORDER BY table_suffix) AS n FROM stacks)
SELECT b.table_suffix, b.category, from_app, to_app, count(*) AS sites
FROM visits a JOIN visits b ON a.site = b.site AND a.category = b.category AND a.n + 1 = b.n,
     unnest(a.apps) AS earlier(from_app), unnest(b.apps) AS later(to_app)
WHERE NOT list_contains(b.apps, from_app) AND NOT list_contains(a.apps, to_app)
GROUP BY ALL
