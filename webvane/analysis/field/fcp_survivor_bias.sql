WITH means AS (
    SELECT origin, yyyymm AS month, avg(fast_fcp) AS fast
    FROM metrics_summary WHERE fast_fcp IS NOT NULL GROUP BY ALL
),
of_newest_set AS (
    SELECT country, month, count(*) AS origins, avg(fast) AS fast
    FROM means JOIN country_origins USING (origin) GROUP BY country, month
),
of_own_set AS (
    SELECT country, month, count(*) AS origins, avg(fast) AS fast
    FROM means JOIN local_history USING (origin, month) GROUP BY country, month
)
SELECT country, month,
       coalesce(n.origins, 0) AS origins_now, n.fast AS fast_now,
       coalesce(o.origins, 0) AS origins_then, o.fast AS fast_then, n.fast - o.fast AS bias
FROM of_newest_set n FULL JOIN of_own_set o USING (country, month)
