SELECT country, month AS field_month, (SELECT crawl FROM newest_crawl) AS crawl_date
FROM newest_months
