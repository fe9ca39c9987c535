WITH passes AS (
    SELECT technology, key FROM report_audits JOIN technology_sets ON origin = rtrim(url, '/')
    WHERE score > 0 AND table_suffix = (
        SELECT max(table_suffix) FROM audit_reports WHERE ends_with(table_suffix, '_mobile')
    )
)
SELECT a.technology, label AS audit, count(p.key) AS "count"
FROM (SELECT DISTINCT technology, key, label FROM tracked_technologies, standard_audits) a
LEFT JOIN passes p ON p.key = a.key AND p.technology = a.technology
GROUP BY ALL
