SELECT DISTINCT origin
FROM (SELECT country, yyyymm AS month, origin FROM country_histograms WHERE country = 'xa')
JOIN newest_months USING (country, month)
JOIN listing_counts USING (month, origin)
WHERE appearances > 1
