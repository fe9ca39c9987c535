WITH listed AS (
    SELECT *, count(*) OVER (PARTITION BY yyyymm, origin) AS countries,
           count(*) OVER (PARTITION BY yyyymm, country) AS origins
    FROM (SELECT DISTINCT * FROM country_summary WHERE country IS NOT NULL)
)
SELECT yyyymm AS month, a.country AS country_a, b.country AS country_b, count(*) AS shared,
       count(*) FILTER (a.countries = 2) AS exclusive,
       count(*) / (max(a.origins) + max(b.origins) - count(*)) AS jaccard
FROM listed a JOIN listed b USING (yyyymm, origin)
WHERE a.country < b.country
GROUP BY ALL
