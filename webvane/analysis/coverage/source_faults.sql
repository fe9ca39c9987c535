WITH checked AS (
    SELECT 'country_summary' AS source, yyyymm AS snapshot,
           MAP {'no_country': country IS NULL} AS faults
    FROM country_summary
    UNION ALL
    SELECT 'country_histograms', yyyymm,
           MAP {'no_connection_type': effective_connection_type.name IS NULL}
    FROM country_histograms
    UNION ALL
    SELECT 'metrics_summary', yyyymm, MAP {
        'missing_share': fast_fcp IS NULL OR avg_fcp IS NULL OR slow_fcp IS NULL,
        'shares_off_total': abs(fast_fcp + avg_fcp + slow_fcp - 1) > 0.05
    }
    FROM metrics_summary
    UNION ALL
    SELECT 'audit_reports', table_suffix, MAP {
        'no_url': url IS NULL,
        'unreadable_report': doc IS NULL,
        'no_performance_score':
            try_cast((doc -> '/categories/performance/score')::VARCHAR AS DOUBLE) IS NULL
    }
    FROM parsed_reports
    UNION ALL
    SELECT 'summary_pages', table_suffix, MAP {
        'no_url': url IS NULL,
        'failed_test': coalesce(bytes_total, 0) = 0,
        'negative_size': list_min(sizes) < 0,
        'part_above_total': list_max(sizes) > bytes_total
    }
    FROM (SELECT *, [*COLUMNS('^bytes_')] AS sizes FROM summary_pages)
    UNION ALL
    SELECT 'page_technologies', table_suffix, MAP {
        'no_url': url IS NULL, 'no_app': app IS NULL, 'padded_app': app LIKE ' %' OR app LIKE '% '
    }
    FROM page_technologies
    UNION ALL
    SELECT 'response_bodies', table_suffix, MAP {'no_page': page IS NULL, 'cut_off': truncated}
    FROM response_bodies
)
SELECT source, snapshot, count(*) AS row_count, key AS fault, count(*) FILTER (value) AS faulty,
       faulty / row_count AS share
FROM (SELECT source, snapshot, unnest(map_entries(faults), recursive := true) FROM checked)
GROUP BY source, snapshot, key
