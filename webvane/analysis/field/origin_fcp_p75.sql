WITH bins AS (
    SELECT origin, country, yyyymm AS month, bin.start_ms, max(bin.end_ms) AS end_ms,
           sum(round(bin.density * 10000)) AS own
    FROM (SELECT *, unnest(fcp_bins) AS bin FROM country_histograms)
    WHERE bin.start_ms IS NOT NULL AND round(bin.density * 10000) > 0
    GROUP BY ALL
),
running AS (
    SELECT *, sum(own) OVER (PARTITION BY origin, country, month) AS total,
           sum(own) OVER (PARTITION BY origin, country, month ORDER BY start_ms) AS reached
    FROM bins
)
SELECT origin, country, month, total::BIGINT AS mass,
       start_ms + coalesce((end_ms - start_ms) * (0.75 * total - (reached - own)) / own, 0)
           AS p75_ms
FROM running WHERE reached >= 0.75 * total
QUALIFY row_number() OVER (PARTITION BY origin, country, month ORDER BY start_ms) = 1
