SELECT 'general.origin_appearances' AS table_name, origin, appearances
FROM listing_counts JOIN newest_months USING (month) WHERE country = 'xa'
UNION ALL
SELECT 'xa.origins', origin, NULL FROM home_origins
UNION ALL
SELECT 'xa.' || table_id, origin, NULL
FROM technology_sets
JOIN (SELECT table_id, arg_max(technology, list_no) AS technology FROM technology_ids GROUP BY ALL)
    USING (technology)
