WITH uses AS (
    SELECT *, count(*) OVER (PARTITION BY table_suffix, app) AS own,
           count(DISTINCT site) OVER (PARTITION BY table_suffix) AS total
    FROM site_apps
)
SELECT table_suffix, a.app AS app_a, b.app AS app_b, count(*) AS sites,
       count(*) * max(a.total) / (max(a.own) * max(b.own)) AS lift
FROM uses a JOIN uses b USING (table_suffix, site)
WHERE a.app < b.app
GROUP BY ALL HAVING count(*) >= 3
