WITH listed AS (
    SELECT *, min(yyyymm) OVER (PARTITION BY country, origin) AS cohort
    FROM (SELECT DISTINCT * FROM country_summary WHERE country IS NOT NULL)
),
ages AS (
    SELECT country, cohort,
           date_diff('month', strptime(cohort, '%Y%m'), strptime(yyyymm, '%Y%m'))::INT AS age,
           count(*) AS origins
    FROM listed GROUP BY ALL
)
SELECT *, origins / first(origins) OVER (PARTITION BY country, cohort ORDER BY age) AS retention
FROM ages
