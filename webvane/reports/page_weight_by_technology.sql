SELECT technology, substr(table_suffix, 6) AS month, percentile,
       list_sort(list(bytes_total))[ceil(q * count(bytes_total))::BIGINT] / 1024 AS weight
FROM summary_pages JOIN technology_sets ON url = origin || '/', weight_levels
WHERE starts_with(table_suffix, '2019_') AND ends_with(table_suffix, '01_mobile')
GROUP BY technology, table_suffix, percentile, q
