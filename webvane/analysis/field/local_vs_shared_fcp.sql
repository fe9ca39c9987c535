WITH listed AS (
    SELECT DISTINCT country, yyyymm AS month, origin FROM country_summary WHERE country IS NOT NULL
),
per_origin AS (
    SELECT origin, yyyymm AS month, avg(slow_fcp) AS mean FROM metrics_summary GROUP BY ALL
)
SELECT country, month, if(appearances = 1, 'local', 'shared') AS reach, count(*) AS origins,
       count(*) / sum(count(*)) OVER (PARTITION BY country, month) AS share,
       count(mean) AS measured, avg(mean) AS slow
FROM listed JOIN listing_counts USING (month, origin) LEFT JOIN per_origin USING (month, origin)
GROUP BY country, month, reach
