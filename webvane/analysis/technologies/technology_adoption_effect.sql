WITH detected AS (
    SELECT url, table_suffix, list(DISTINCT app) AS apps
    FROM page_technologies WHERE app IS NOT NULL GROUP BY ALL
),
weighed AS (
    SELECT url, table_suffix, max(bytes_js) AS js FROM summary_pages WHERE bytes_js > 0 GROUP BY ALL
),
observations AS (
    SELECT * FROM detected JOIN weighed USING (url, table_suffix)
    WHERE ends_with(table_suffix, '01_mobile')
),
steps AS (
    SELECT *, lag(apps) OVER history AS old_apps, lag(js) OVER history AS old_js
    FROM observations WINDOW history AS (PARTITION BY url ORDER BY table_suffix)
)
SELECT app, if(list_contains(apps, app), 'added', 'removed') AS change, count(*) AS events,
       avg(old_js / 1024) AS before_kb, avg(js / 1024) AS after_kb,
       count(*) FILTER (js > old_js) AS heavier
FROM (SELECT *, unnest(list_distinct(apps || old_apps)) AS app FROM steps)
WHERE list_contains(apps, app) <> list_contains(old_apps, app)
GROUP BY ALL
