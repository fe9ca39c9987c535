WITH RECURSIVE bodies AS (
    SELECT regexp_extract(lower(page), '^https?://[^/?# ]+') AS origin, body
    FROM response_bodies WHERE origin <> ''
),
edges AS (
    SELECT DISTINCT origin AS source, regexp_extract(lower(address), '^https?://[^/?# ]+') AS target
    FROM (
        SELECT origin, unnest(regexp_extract_all(body, 'href="([^"]*)"', 1)) AS address FROM bodies
    )
    WHERE source <> target AND target IN (SELECT origin FROM bodies)
),
nodes AS (
    SELECT origin, count(target) AS degree, count(*) OVER () AS n
    FROM (SELECT DISTINCT origin FROM bodies) LEFT JOIN edges ON source = origin GROUP BY origin
),
ranks AS (
    SELECT 0 AS iteration, origin, degree, 1 / n AS score FROM nodes
    UNION ALL
    SELECT r.iteration + 1, r.origin, r.degree,
           0.15 / n + 0.85 * (coalesce(received, 0) + sum(if(r.degree = 0, score, 0)) OVER () / n)
    FROM ranks r JOIN nodes USING (origin)
    LEFT JOIN (
        SELECT target, sum(score / degree) AS received
        FROM ranks JOIN edges ON source = origin GROUP BY target
    ) ON target = r.origin
    WHERE r.iteration < 20
)
SELECT origin, (SELECT count(*) FROM edges WHERE target = origin) AS in_links, score
FROM ranks WHERE iteration = 20
