WITH tests AS (
    SELECT DISTINCT country AS c, left(table_suffix, 10) AS t, substr(table_suffix, 12) AS d,
           page_id, origin, bytes_total / 1024 AS kb
    FROM local_tests WHERE bytes_total > 0
)
SELECT coalesce(c, 'all') AS country, coalesce(t, 'all') AS crawl_date,
       coalesce(d, 'all') AS device,
       count(*) AS pages, count(DISTINCT origin) AS origins, avg(kb) AS mean_kb, max(kb) AS max_kb
FROM tests GROUP BY CUBE (c, t, d) HAVING count(*) > 0
