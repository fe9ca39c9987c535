WITH old_months AS (
    SELECT country, max(yyyymm) AS month
    FROM country_histograms JOIN newest_months n USING (country)
    WHERE yyyymm < n.month GROUP BY country
),
earlier AS (SELECT * FROM local_history JOIN old_months USING (country, month)),
later AS (SELECT * FROM local_history JOIN newest_months USING (country, month))
SELECT country, origin,
       CASE WHEN l.month IS NULL THEN 'delete' WHEN e.month IS NULL THEN 'insert' ELSE 'keep' END
           AS action,
       CASE WHEN l.month IS NOT NULL THEN coalesce(e.month, l.month) END AS since
FROM earlier e FULL JOIN later l USING (country, origin)
