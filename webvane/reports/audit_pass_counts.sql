WITH passes AS (
    SELECT key FROM report_audits JOIN home_origins ON origin = rtrim(url, '/')
    WHERE score > 0 AND table_suffix = (
        SELECT max(table_suffix) FROM audit_reports WHERE ends_with(table_suffix, '_mobile')
    )
)
SELECT label AS audit, count(p.key) AS "count"
FROM standard_audits a LEFT JOIN passes p ON p.key = a.key
GROUP BY label
