SELECT country, left(table_suffix, 10) AS month, key AS category, count(*) AS pages,
       100 * list_sort(list(score))[(count(*) + 1) // 2] AS median,
       count(*) FILTER (score < 0.5) AS poor, count(*) FILTER (score >= 0.9) AS good
FROM report_categories JOIN country_origins ON url = origin || '/'
WHERE ends_with(table_suffix, '01_mobile') AND score IS NOT NULL
GROUP BY ALL
