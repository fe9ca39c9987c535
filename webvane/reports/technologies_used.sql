SELECT app, count(*) AS websites
FROM page_technologies JOIN home_origins ON origin = rtrim(url, '/')
WHERE table_suffix = (SELECT crawl || '_mobile' FROM newest_crawl)
GROUP BY app
