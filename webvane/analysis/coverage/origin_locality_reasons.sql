WITH visited AS (
    SELECT DISTINCT country, month, origin
    FROM country_histograms JOIN newest_months USING (country) WHERE yyyymm = month
),
judged AS (
    SELECT v.country, v.month,
           CASE WHEN count(s.country) = 0 THEN 'unlisted'
                WHEN count(DISTINCT s.country) > 1 THEN 'shared'
                WHEN count(s.country) > 1 THEN 'repeated_listing'
                WHEN bool_or(s.country = v.country) THEN 'local'
                ELSE 'listed_elsewhere' END AS reason
    FROM visited v LEFT JOIN country_summary s ON s.origin = v.origin AND s.yyyymm = v.month
    GROUP BY v.country, v.month, v.origin
)
SELECT country, month, reason, count(*) AS origins FROM judged GROUP BY ALL
