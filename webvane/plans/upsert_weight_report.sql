SELECT country, table_suffix, count(*) AS pages, avg(bytes_total / 1024) AS mean_kb,
       min(run) AS first_run, max(run) AS last_run, count(DISTINCT run) AS runs
FROM (SELECT DISTINCT *, strftime(loaded_at, '%Y%m') AS run FROM local_tests)
WHERE bytes_total IS NOT NULL
GROUP BY ALL
