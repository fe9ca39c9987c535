WITH passes AS (
    SELECT country, origin, left(table_suffix, 10) AS month,
           [try_cast(found::VARCHAR AS DOUBLE) > 0 FOR found IN json_extract(doc, [
               '/audits/is-on-https/score', '/audits/viewport/score',
               '/audits/service-worker/score',
               '/audits/works-offline/score', '/audits/webapp-install-banner/score'
           ])] AS passed
    FROM parsed_reports JOIN country_origins ON origin = rtrim(url, '/')
    WHERE ends_with(table_suffix, '01_mobile')
)
SELECT country, month, step::INT AS step,
       count(DISTINCT origin) FILTER (step = 0 OR len([1 FOR p IN passed[1:step] IF p]) = step)
           AS origins
FROM passes, range(6) AS steps(step)
GROUP BY ALL
