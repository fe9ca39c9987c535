WITH owners AS (
    SELECT '_' || table_id AS ending, arg_max(technology, list_no) AS technology
    FROM technology_ids GROUP BY ALL
),
endings AS (SELECT '' AS ending UNION ALL SELECT ending FROM owners),
origin_sets AS (
    SELECT '' AS ending, origin FROM home_origins
    UNION ALL
    SELECT ending, origin FROM technology_sets JOIN owners USING (technology)
),
passes AS (
    SELECT ending, key FROM report_audits JOIN origin_sets ON origin = rtrim(url, '/')
    WHERE score > 0 AND table_suffix = (
        SELECT max(table_suffix) FROM audit_reports WHERE ends_with(table_suffix, '_mobile')
    )
)
SELECT 'lighthouse_monthly' || ending AS file, left(table_suffix, 10) AS month, label,
       round(100 * list_sort(list(score))[ceil(0.49::DOUBLE * count(score))::BIGINT], 9) AS value
FROM report_categories JOIN origin_sets ON url = origin || '/'
WHERE ends_with(table_suffix, '01_mobile') AND all_rated
GROUP BY ALL
UNION ALL
SELECT 'efconn_monthly' || ending, yyyymm, effective_connection_type.name,
       count(effective_connection_type.name)
FROM country_histograms JOIN origin_sets USING (origin)
WHERE country = 'xa'
GROUP BY ALL
UNION ALL
SELECT 'fcp_monthly' || ending, month, fcp, sum(share) / count(DISTINCT origin)
FROM paint_shares JOIN home_origins USING (origin), endings
GROUP BY ALL
UNION ALL
SELECT 'page_weight_monthly' || ending, substr(table_suffix, 6), percentile,
       list_sort(list(bytes_total))[ceil(q * count(bytes_total))::BIGINT] / 1024
FROM summary_pages JOIN origin_sets ON url = origin || '/', weight_levels
WHERE starts_with(table_suffix, '2019_') AND ends_with(table_suffix, '01_mobile')
GROUP BY ending, table_suffix, percentile, q
UNION ALL
SELECT 'page_weight_med_monthly' || ending, table_suffix, resources,
       list_sort(list(kb))[ceil(0.49::DOUBLE * count(kb))::BIGINT]
FROM resource_sizes JOIN origin_sets ON url = origin || '/'
WHERE ends_with(table_suffix, '01_mobile')
GROUP BY ALL
UNION ALL
SELECT 'lighthouse_audits' || a.ending, NULL, label, count(p.key)
FROM (SELECT * FROM endings, standard_audits) a
LEFT JOIN passes p ON p.key = a.key AND p.ending = a.ending
GROUP BY a.ending, label
