WITH bins AS (
    SELECT country, yyyymm AS month, effective_connection_type.name AS name,
           unnest(fcp_bins, recursive := true)
    FROM country_histograms JOIN country_origins USING (country, origin)
)
SELECT country, month, name,
       sum(density) / sum(sum(density)) OVER (PARTITION BY country, month) AS traffic_share,
       sum(if(start_ms < 1000, density, 0)) / sum(density) AS fast_share,
       sum(if(start_ms >= 2500, density, 0)) / sum(density) AS slow_share
FROM bins WHERE start_ms IS NOT NULL AND density > 0
GROUP BY country, month, name
