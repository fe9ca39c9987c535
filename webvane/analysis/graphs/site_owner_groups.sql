WITH RECURSIVE holdings AS (
    SELECT DISTINCT rtrim(page, '/') AS site,
           unnest(regexp_extract_all(body, 'data-account="(pub-[0-9]+)"', 1)) AS account
    FROM response_bodies WHERE page IS NOT NULL
),
reachable AS (
    SELECT site, site AS other FROM holdings
    UNION
    SELECT r.site, b.site
    FROM reachable r JOIN holdings a ON a.site = r.other JOIN holdings b USING (account)
)
SELECT site, min(other) AS group_site, count(DISTINCT other) AS group_size
FROM reachable GROUP BY site
