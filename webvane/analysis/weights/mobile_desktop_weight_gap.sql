WITH kept AS (
    SELECT url, left(table_suffix, 10) AS crawl_date, substr(table_suffix, 12) AS device,
           arg_max(bytes_total, page_id) AS size
    FROM summary_pages WHERE bytes_total > 0 GROUP BY ALL
)
SELECT crawl_date, count(*) AS pairs, avg(m.size / 1024) AS mobile_kb,
       avg(d.size / 1024) AS desktop_kb, count(*) FILTER (m.size > d.size) AS heavier_on_mobile,
       list_sort(list(m.size / d.size))[(count(*) + 1) // 2] AS median_ratio
FROM kept m JOIN kept d USING (url, crawl_date)
WHERE m.device = 'mobile' AND d.device = 'desktop'
GROUP BY crawl_date
