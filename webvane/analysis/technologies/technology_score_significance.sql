WITH scores AS (
    SELECT table_suffix, key AS category, rtrim(url, '/') AS site, max(score) AS score
    FROM report_categories WHERE score IS NOT NULL GROUP BY ALL
),
ranked AS (
    SELECT *, count(*) OVER (PARTITION BY table_suffix, category, score) AS tied,
           rank() OVER (PARTITION BY table_suffix, category ORDER BY score) AS lowest_rank
    FROM scores SEMI JOIN site_apps USING (table_suffix, site)
),
samples AS (
    SELECT table_suffix, category, count(*) AS n, sum(tied * tied - 1) AS ties
    FROM ranked GROUP BY ALL
),
wins AS (
    SELECT table_suffix, category, app, count(*) AS users,
           sum(lowest_rank + (tied - 1) / 2) - count(*) * (count(*) + 1) / 2 AS u
    FROM ranked JOIN site_apps USING (table_suffix, site) GROUP BY ALL
)
SELECT table_suffix, category, app, users, n - users AS others,
       u / (users * (n - users)) AS win_rate,
       CASE WHEN ties < n * n * n - n THEN (u - users * (n - users) / 2)
            / sqrt(users * (n - users) / 12 * (n + 1 - ties / (n * (n - 1)))) END AS z
FROM wins JOIN samples USING (table_suffix, category)
WHERE users < n
