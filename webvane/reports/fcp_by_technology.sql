SELECT technology, month, fcp, sum(share) / count(DISTINCT origin) AS pct
FROM paint_shares JOIN technology_sets USING (origin)
GROUP BY ALL
