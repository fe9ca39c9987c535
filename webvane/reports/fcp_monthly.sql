SELECT month, fcp, sum(share) / count(DISTINCT origin) AS pct
FROM paint_shares JOIN home_origins USING (origin)
GROUP BY ALL
