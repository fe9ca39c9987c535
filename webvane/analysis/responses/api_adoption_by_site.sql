SELECT table_suffix, apis,
       count(DISTINCT rtrim(page, '/')) FILTER (regexp_matches(body, ltrim(pattern, '^'))) AS sites,
       sites / count(DISTINCT rtrim(page, '/')) AS share
FROM response_bodies, api_patterns
WHERE page IS NOT NULL
GROUP BY table_suffix, apis
