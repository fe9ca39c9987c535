-- Terms that the jobs' statements share, for the default country and the tracked technologies.
WITH newest_months AS (
    SELECT country, max(yyyymm) AS month FROM country_histograms GROUP BY country
),
newest_crawl AS (
    SELECT max(left(table_suffix, 10)) AS crawl FROM audit_reports
),
listing_counts AS (
    SELECT yyyymm AS month, origin, count(country) AS appearances FROM country_summary GROUP BY ALL
),
local_history AS (
    SELECT DISTINCT h.country, l.month, h.origin
    FROM country_histograms h
    JOIN listing_counts l ON l.origin = h.origin AND l.month = h.yyyymm AND l.appearances = 1
),
country_origins AS (
    SELECT country, origin FROM local_history JOIN newest_months USING (country, month)
),
home_origins AS (
    SELECT origin FROM country_origins WHERE country = 'xa'
),
technology_ids AS (
    SELECT list_no, technology, translate(lower(technology), '. ', '__') AS table_id
    FROM tracked_technologies
),
technology_sets AS (
    SELECT DISTINCT app AS technology, origin
    FROM page_technologies JOIN home_origins ON origin = rtrim(url, '/')
    WHERE left(table_suffix, 10) = (SELECT crawl FROM newest_crawl)
      AND app IN (SELECT technology FROM tracked_technologies)
),
-- `doc` is null unless the report is one well-formed JSON object.
parsed_reports AS (
    SELECT *, CASE WHEN json_valid(report) AND regexp_matches(report, '^\s*\{')
                   THEN report::JSON END AS doc
    FROM audit_reports
),
-- The text of a quoted number or of a boolean does not cast to a number.
report_categories AS (
    SELECT url, table_suffix, key, label,
           try_cast((doc -> ('/categories/' || key || '/score'))::VARCHAR AS DOUBLE) AS score,
           list_bool_and([coalesce(one::VARCHAR, 'null') <> 'null' FOR one IN json_extract(doc, [
               '/categories/performance/score', '/categories/accessibility/score',
               '/categories/best-practices/score', '/categories/seo/score', '/categories/pwa/score'
           ])]) AS all_rated
    FROM parsed_reports, (VALUES
        ('performance', 'Performance'), ('accessibility', 'Accessibility'),
        ('best-practices', 'BestPractices'), ('seo', 'SEO'), ('pwa', 'PWA')
    ) AS categories(key, label)
),
performance_scores AS (
    SELECT url, table_suffix, score AS performance
    FROM report_categories WHERE key = 'performance' AND score IS NOT NULL
),
report_audits AS (
    SELECT url, table_suffix, key, try_cast((member -> 'score')::VARCHAR AS DOUBLE) AS score
    FROM (
        SELECT url, table_suffix,
               unnest(json_keys(doc, '$.audits')) AS key, unnest(doc -> '$.audits.*') AS member
        FROM parsed_reports
    )
    WHERE score IS NOT NULL
),
-- The keys of the audits that the published reports cover, with their labels.
standard_audits AS (
    SELECT key, CASE key WHEN 'works-offline' THEN 'work_offline'
                         WHEN 'redirects-http' THEN 'redirect_http'
                         WHEN 'uses-webp-images' THEN 'uses_webp'
                         ELSE replace(key, '-', '_') END AS label
    FROM unnest([
        'first-contentful-paint', 'first-meaningful-paint', 'first-cpu-idle', 'interactive',
        'speed-index', 'estimated-input-latency', 'service-worker', 'works-offline',
        'without-javascript', 'is-on-https', 'redirects-http', 'load-fast-enough-for-pwa',
        'webapp-install-banner', 'splash-screen', 'themed-omnibox', 'viewport',
        'appcache-manifest', 'no-websql', 'uses-http2', 'uses-passive-event-listeners',
        'no-mutation-events', 'no-document-write', 'geolocation-on-start',
        'no-vulnerable-libraries', 'notification-on-start', 'deprecations',
        'manifest-short-name-length', 'password-inputs-can-be-pasted-into', 'errors-in-console',
        'uses-responsive-images', 'uses-webp-images', 'offscreen-images', 'image-aspect-ratio'
    ]) AS audits(key)
),
-- The features of the adoption report, by label.
api_patterns(apis, pattern) AS (VALUES
    ('script_async', '^<script.*async'),
    ('script_defer', '^<script.*defer'),
    ('asset_preload', '^<link.*preload'),
    ('asset_prefetch', '^<link.*prefetch'),
    ('preconnect', '^<link.*preconnect'),
    ('dns_preconnect', '^<link.*dns-prefetch'),
    ('intersection_observer', '^IntersectionObserver'),
    ('network_information', '^NetworkInformation.effectiveType'),
    ('service_worker', '^navigator.serviceWorker.register'),
    ('image_picture', '<picture>'),
    ('image_srcset', 'srcset=')
),
-- The published page weight percentiles, with the quantile that each stands for.
weight_levels(percentile, q) AS (VALUES
    ('Pct25th', 0.24::DOUBLE), ('Median', 0.49), ('Pct75th', 0.74), ('Pct85th', 0.84),
    ('Pct95th', 0.94)
),
paint_shares AS (
    SELECT origin, yyyymm AS month,
           unnest(['fast', 'avg', 'slow']) AS fcp, unnest([fast_fcp, avg_fcp, slow_fcp]) AS share
    FROM metrics_summary
),
resource_sizes AS (
    SELECT url, table_suffix,
           unnest(['HTML', 'CSS', 'JavaScript', 'Images', 'Fonts', 'Others']) AS resources,
           unnest([bytes_html, bytes_css, bytes_js, bytes_img, bytes_font,
                   bytes_html_doc + bytes_flash + bytes_json + bytes_other]) / 1024 AS kb
    FROM summary_pages
),
local_tests AS (
    SELECT * FROM summary_pages JOIN country_origins ON url = origin || '/'
),
country_connections AS (
    SELECT country, yyyymm AS month, effective_connection_type.name AS name,
           count(effective_connection_type.name) AS counts
    FROM country_histograms JOIN country_origins USING (country, origin)
    GROUP BY ALL
),
site_apps AS (
    SELECT DISTINCT table_suffix, rtrim(url, '/') AS site, app
    FROM page_technologies WHERE url IS NOT NULL AND app IS NOT NULL
)
