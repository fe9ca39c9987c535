WITH scored AS (
    SELECT *, [try_cast(found::VARCHAR AS DOUBLE) FOR found IN json_extract(
        CASE WHEN url IS NOT NULL THEN doc END,
        ['/categories/performance/score', '/categories/accessibility/score',
         '/categories/best-practices/score', '/categories/seo/score', '/categories/pwa/score']
    )] AS scores
    FROM parsed_reports
)
SELECT url, table_suffix,
       CASE WHEN url IS NULL THEN 'no_url'
            WHEN coalesce(report, '') = '' THEN 'no_report'
            WHEN doc IS NULL THEN 'malformed'
            WHEN list_count(scores) < 5 THEN 'incomplete'
            ELSE 'ok' END AS status,
       scores[1] AS performance, scores[2] AS accessibility, scores[3] AS best_practices,
       scores[4] AS seo, scores[5] AS pwa
FROM scored
