WITH rates AS (
    SELECT table_suffix, key AS audit, count(*) AS scored, count(*) FILTER (score > 0) AS passed,
           passed / scored AS pass_rate
    FROM report_audits GROUP BY table_suffix, key
)
SELECT *, lag(pass_rate) OVER (PARTITION BY audit, substr(table_suffix, 12) ORDER BY table_suffix)
              AS previous_rate
FROM rates
