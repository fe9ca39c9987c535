WITH per_origin AS (
    SELECT origin, yyyymm AS month, avg(fast_fcp) AS mean FROM metrics_summary
    WHERE fast_fcp IS NOT NULL GROUP BY ALL
),
ranked AS (
    SELECT country, month, count(*) AS origins, avg(mean) AS fast,
           (rank() OVER (PARTITION BY month ORDER BY round(avg(mean), 9) DESC))::INT AS position
    FROM per_origin JOIN country_origins USING (origin) GROUP BY country, month
)
SELECT r.*, p.position - r.position AS moved
FROM ranked r LEFT JOIN ranked p
    ON p.country = r.country
    AND strptime(p.month, '%Y%m') + INTERVAL 1 MONTH = strptime(r.month, '%Y%m')
