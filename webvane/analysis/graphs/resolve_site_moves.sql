WITH RECURSIVE targets AS (
    SELECT regexp_extract(lower(url), '^https?://[^/?# ]+') AS origin,
           regexp_extract(lower(doc ->> 'finalUrl'), '^https?://[^/?# ]+') AS target
    FROM parsed_reports WHERE origin <> '' AND target <> ''
    QUALIFY row_number() OVER (PARTITION BY origin ORDER BY table_suffix DESC, target) = 1
),
moves AS (SELECT * FROM targets WHERE origin <> target),
walks AS (
    SELECT origin, origin AS here, [origin] AS path FROM targets
    UNION ALL
    SELECT w.origin, target, list_append(path, target)
    FROM walks w JOIN moves m ON m.origin = here WHERE NOT list_contains(path, target)
),
ends AS (SELECT * FROM walks WHERE here NOT IN (SELECT origin FROM moves))
SELECT origin, here AS final_origin, (len(path) - 1)::INT AS hops, here IS NULL AS in_loop
FROM targets LEFT JOIN ends USING (origin)
