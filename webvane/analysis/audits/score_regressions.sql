WITH kept AS (
    SELECT url, table_suffix, doc,
           try_cast((doc -> '/categories/performance/score')::VARCHAR AS DECIMAL(37, 24)) AS score
    FROM parsed_reports WHERE url IS NOT NULL AND score IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY url, table_suffix ORDER BY score DESC, report) = 1
),
drops AS (
    SELECT *, lag(table_suffix) OVER history AS previous_suffix,
           lag(score) OVER history AS previous_score, lag(doc) OVER history AS previous_doc
    FROM kept WINDOW history AS (PARTITION BY url, substr(table_suffix, 12) ORDER BY table_suffix)
    QUALIFY previous_score - score >= 0.15
),
lost AS (
    SELECT url, table_suffix, string_agg(key, ',' ORDER BY key) AS audits
    FROM (SELECT *, unnest(json_keys(doc, '$.audits')) AS key FROM drops)
    WHERE try_cast((previous_doc -> ('/audits/' || key || '/score'))::VARCHAR AS DOUBLE) > 0
      AND try_cast((doc -> ('/audits/' || key || '/score'))::VARCHAR AS DOUBLE) = 0
    GROUP BY ALL
)
SELECT url, table_suffix, previous_suffix, previous_score::DECIMAL(38, 9) AS previous_score,
       score::DECIMAL(38, 9) AS score, coalesce(audits, '') AS lost_audits
FROM drops LEFT JOIN lost USING (url, table_suffix)
