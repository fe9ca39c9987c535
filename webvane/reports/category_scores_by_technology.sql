SELECT technology, left(table_suffix, 10) AS month, label AS category,
       (100 * list_sort(list(score))[ceil(0.49::DOUBLE * count(score))::BIGINT])::DECIMAL(38, 9)
           AS score
FROM report_categories JOIN technology_sets ON url = origin || '/'
WHERE ends_with(table_suffix, '01_mobile') AND all_rated
GROUP BY ALL
