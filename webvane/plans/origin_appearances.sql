SELECT origin, appearances
FROM listing_counts JOIN newest_months USING (month)
WHERE country = 'xa'
