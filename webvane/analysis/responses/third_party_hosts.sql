WITH addressed AS (
    SELECT table_suffix, body,
           nullif(regexp_extract(lower(url), '^https?://([^/?#: ]+)', 1), '') AS host,
           regexp_replace(
               nullif(regexp_extract(lower(page), '^https?://([^/?#: ]+)', 1), ''), '^www\.', ''
           ) AS site
    FROM response_bodies
)
SELECT table_suffix, host, count(*) AS responses, count(DISTINCT site) AS sites,
       coalesce(sum(strlen(body)), 0)::BIGINT AS body_bytes
FROM addressed WHERE NOT (host = site OR ends_with(host, '.' || site))
GROUP BY ALL
