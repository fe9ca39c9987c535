WITH RECURSIVE uses AS (
    SELECT site, app FROM site_apps
    WHERE table_suffix = (SELECT crawl || '_mobile' FROM newest_crawl)
),
subsets AS (
    SELECT site, app AS last, [app] AS apps FROM uses
    UNION ALL
    SELECT site, app, list_append(apps, app) FROM subsets JOIN uses USING (site) WHERE app > last
)
SELECT array_to_string(apps, '|') AS stack, len(apps)::INT AS size, count(*) AS sites,
       count(*) / (SELECT count(DISTINCT site) FROM uses) AS support
FROM subsets GROUP BY apps
HAVING count(*) >= 3 AND 100 * count(*) >= (SELECT count(DISTINCT site) FROM uses)
