WITH bodies AS (
    SELECT body FROM response_bodies JOIN home_origins ON origin = rtrim(page, '/')
    WHERE table_suffix = (
        SELECT max(table_suffix) FROM response_bodies WHERE ends_with(table_suffix, '_mobile')
    )
)
SELECT apis, count(body) AS websites
FROM api_patterns LEFT JOIN bodies ON regexp_matches(body, pattern)
GROUP BY apis
