WITH host_months AS (
    SELECT country, regexp_replace(origin, '^https?://', '') AS host, yyyymm AS month,
           bool_or(starts_with(origin, 'https://')) AS secure
    FROM country_summary WHERE country IS NOT NULL AND regexp_matches(origin, '^https?://')
    GROUP BY ALL
),
compared AS (
    SELECT *, lag(secure) OVER (PARTITION BY country, host ORDER BY month) AS was FROM host_months
)
SELECT country, month, count(*) AS hosts, count(*) FILTER (secure) AS secure_hosts,
       count(*) FILTER (secure > was) AS upgraded, count(*) FILTER (secure < was) AS downgraded
FROM compared GROUP BY ALL
