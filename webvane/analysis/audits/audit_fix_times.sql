WITH observations AS (
    SELECT country, origin, key AS audit, max(score) > 0 AS passes,
           12 * table_suffix[1:4]::INTEGER + table_suffix[6:7]::INTEGER AS month
    FROM report_audits JOIN country_origins ON url = origin || '/'
    WHERE ends_with(table_suffix, '01_mobile')
    GROUP BY ALL
),
-- A spell's failures and the pass that ends it all follow the same number of passes.
numbered AS (
    SELECT *, sum(passes::INTEGER) OVER (PARTITION BY country, origin, audit ORDER BY month)
              - passes::INTEGER AS earlier_passes
    FROM observations
),
spells AS (
    SELECT country, audit, max(month) - min(month) AS months, bool_or(passes) AS is_fixed
    FROM numbered GROUP BY country, origin, audit, earlier_passes HAVING NOT bool_and(passes)
),
lengths AS (
    SELECT country, audit, months,
           (sum(count(*)) OVER (PARTITION BY country, audit ORDER BY months DESC))::BIGINT
               AS at_risk,
           count(*) FILTER (is_fixed) AS fixed, count(*) FILTER (NOT is_fixed) AS unfixed
    FROM spells GROUP BY country, audit, months
)
SELECT *, product(1 - fixed / at_risk) OVER (PARTITION BY country, audit ORDER BY months)
          AS still_failing
FROM lengths
