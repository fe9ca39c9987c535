SELECT country, table_suffix,
       (row_number() OVER (
           PARTITION BY country, table_suffix ORDER BY max(bytes_total) DESC, origin
       ))::INT AS position,
       origin, max(bytes_total) AS bytes_total
FROM local_tests WHERE bytes_total > 0
GROUP BY country, table_suffix, origin
QUALIFY position <= 10
