WITH versions AS (
    SELECT table_suffix, app, rtrim(url, '/') AS site,
           max(try_cast(string_split(info || '.0.0', '.')[1:3] AS INT[])) AS version
    FROM page_technologies
    WHERE url IS NOT NULL AND app IS NOT NULL
      AND regexp_full_match(info, '[0-9]{1,9}(\.[0-9]{1,9}){0,2}')
    GROUP BY ALL
),
compared AS (SELECT *, max(version) OVER (PARTITION BY table_suffix, app) AS top FROM versions)
SELECT table_suffix, app, count(*) AS sites, array_to_string(top, '.') AS newest,
       count(*) FILTER (version = top) AS on_newest,
       count(*) FILTER (version[1] < top[1]) AS major_behind
FROM compared GROUP BY table_suffix, app, top
