SELECT table_suffix, started_at::DATE AS day, count(*) AS tests,
       count(*) FILTER (coalesce(bytes_total, 0) <= 0) AS failed,
       count(*) FILTER (loaded_at > started_at + INTERVAL 48 HOURS) AS late,
       avg(bytes_total / 1024) FILTER (bytes_total > 0) AS mean_kb
FROM (SELECT DISTINCT * FROM summary_pages) GROUP BY ALL
