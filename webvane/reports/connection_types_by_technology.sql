SELECT technology, yyyymm AS month, effective_connection_type.name AS name,
       count(effective_connection_type.name) AS counts
FROM country_histograms JOIN technology_sets USING (origin)
WHERE country = 'xa'
GROUP BY ALL
