WITH taken AS (
    SELECT table_suffix, count(*) AS reports
    FROM audit_reports JOIN home_origins ON origin = rtrim(url, '/') GROUP BY ALL
),
passes AS (
    SELECT table_suffix, key, count(*) AS passed
    FROM report_audits JOIN home_origins ON origin = rtrim(url, '/') WHERE score > 0 GROUP BY ALL
)
SELECT table_suffix, key AS audit, reports, coalesce(passed, 0) AS passed
FROM (SELECT * FROM taken, standard_audits) LEFT JOIN passes USING (table_suffix, key)
