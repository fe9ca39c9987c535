WITH dated AS (SELECT *, strptime(month, '%Y%m') AS day FROM local_history),
marked AS (
    SELECT *, (lag(day) OVER (PARTITION BY country, origin ORDER BY day) + INTERVAL 1 MONTH)
                  IS DISTINCT FROM day AS opens
    FROM dated
),
numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY country, origin ORDER BY day) AS span FROM marked
)
SELECT country, origin, min(s.month) AS first_month, max(s.month) AS last_month,
       count(*)::INT AS months, bool_or(s.month = n.month) AS is_current
FROM numbered s JOIN newest_months n USING (country)
GROUP BY country, origin, span
