WITH snapshot AS (SELECT crawl || '_mobile' AS table_suffix FROM newest_crawl),
covered AS (
    SELECT country,
           origin IN (SELECT rtrim(url, '/') FROM audit_reports NATURAL JOIN snapshot) IS TRUE AS a,
           origin IN (SELECT rtrim(url, '/') FROM summary_pages NATURAL JOIN snapshot) IS TRUE AS s,
           origin IN (SELECT rtrim(url, '/') FROM page_technologies NATURAL JOIN snapshot) IS TRUE
               AS t,
           origin IN (SELECT rtrim(page, '/') FROM response_bodies NATURAL JOIN snapshot) IS TRUE
               AS b
    FROM country_origins
)
SELECT country, count(*) AS origins, count(*) FILTER (a) AS with_audit,
       count(*) FILTER (s) AS with_summary, count(*) FILTER (t) AS with_technologies,
       count(*) FILTER (b) AS with_bodies, count(*) FILTER (a AND s AND t AND b) AS in_all,
       count(*) FILTER (NOT (a OR s OR t OR b)) AS in_none
FROM covered GROUP BY country
