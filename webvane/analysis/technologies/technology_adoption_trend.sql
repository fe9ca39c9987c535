WITH snapshots AS (
    SELECT table_suffix, count(DISTINCT site) AS total,
           lag(table_suffix) OVER (PARTITION BY substr(table_suffix, 12) ORDER BY table_suffix)
               AS earlier
    FROM site_apps GROUP BY table_suffix
),
shares AS (
    SELECT table_suffix, app, earlier, count(*) AS sites, count(*) / total AS share
    FROM site_apps JOIN snapshots USING (table_suffix) GROUP BY table_suffix, app, earlier, total
)
SELECT s.table_suffix, s.app, s.sites, s.share,
       (rank() OVER (PARTITION BY s.table_suffix ORDER BY s.sites DESC))::INT AS position,
       CASE WHEN s.earlier IS NOT NULL THEN coalesce(p.share, 0) END AS previous_share
FROM shares s LEFT JOIN shares p ON p.table_suffix = s.earlier AND p.app = s.app
