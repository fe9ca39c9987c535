WITH audits AS (
    SELECT table_suffix, doc -> '$.categories' AS categories,
           unnest(json_keys(doc, '$.audits')) AS audit, unnest(doc -> '$.audits.*') AS audit_member
    FROM parsed_reports
),
pairs AS (
    SELECT table_suffix, audit,
           try_cast((audit_member -> 'score')::VARCHAR AS DOUBLE) > 0 AS passed,
           unnest(json_keys(categories)) AS category,
           try_cast((unnest(categories -> '$.*') -> 'score')::VARCHAR AS DOUBLE) AS score
    FROM audits
)
SELECT table_suffix, audit, category,
       count(*) FILTER (passed) AS passing, count(*) FILTER (NOT passed) AS failing,
       100 * avg(score) FILTER (passed) AS mean_passing,
       100 * avg(score) FILTER (NOT passed) AS mean_failing
FROM pairs WHERE passed IS NOT NULL AND score IS NOT NULL
GROUP BY ALL
