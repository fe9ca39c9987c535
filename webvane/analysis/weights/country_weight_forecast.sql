WITH points AS (
    SELECT country, 12 * table_suffix[1:4]::INT + table_suffix[6:7]::INT AS t,
           avg(ln(bytes_total / 1024)) AS y
    FROM (SELECT DISTINCT * FROM local_tests)
    WHERE bytes_total > 0 AND ends_with(table_suffix, '01_mobile') GROUP BY ALL
),
lines AS (
    SELECT country, regr_intercept(y, t) AS a, regr_slope(y, t) AS b, max(t) AS last, count(*) AS n
    FROM points GROUP BY country HAVING n >= 3
)
SELECT country, printf('%04d%02d', (last + i - 1) // 12, (last + i - 1) % 12 + 1) AS month,
       exp(a + b * (last + i)) AS forecast_kb, exp(b) AS monthly_factor, n::INT AS months_used
FROM lines, range(1, 4) AS ahead(i)
