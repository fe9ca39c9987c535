SELECT technology, table_suffix AS month, resources,
       list_sort(list(kb))[ceil(0.49::DOUBLE * count(kb))::BIGINT] AS weight
FROM resource_sizes JOIN technology_sets ON url = origin || '/'
WHERE ends_with(table_suffix, '01_mobile')
GROUP BY ALL
