SELECT yyyymm AS month, origin, count(country) AS appearances,
       CASE WHEN count(country) = 1 THEN min(country) END AS only_country
FROM country_summary GROUP BY yyyymm, origin
