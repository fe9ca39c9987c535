"""Registry of jobs by name. Each takes a SparkSession and a directory and returns a DataFrame."""

from webvane.analysis.audits import fixes, passes, regressions, scores, shifts
from webvane.analysis.coverage import crawls, distinct_origins, quality
from webvane.analysis.field import listings, paint
from webvane.analysis.graphs import sites
from webvane.analysis.responses import usage
from webvane.analysis.technologies import adoption, combinations, moves, significance
from webvane.analysis.weights import distribution, trends
from webvane.models import profiles, speed
from webvane.plans import (
    country_reports,
    extracts,
    history,
    layout,
    loads,
    monthly,
    origin_sets,
    scorecard,
    weight_report,
)
from webvane.reports import by_technology, country, stored_set
from webvane.streaming import page_tests, reports

JOBS_BY_AREA = {
    "Origin sets": (
        origin_sets.build_origin_sets,
        origin_sets.build_listed_origin_sets,
        origin_sets.latest_snapshots,
        origin_sets.origin_appearances,
        origin_sets.local_origins,
        origin_sets.shared_origins,
        origin_sets.technology_origins,
        history.merge_local_origins,
        history.backfill_local_spans,
    ),
    "Publishing and loading": (
        monthly.refresh_and_publish,
        monthly.publish_monthly_reports,
        monthly.reports_as_of_month,
        monthly.publish_listed_countries,
        country_reports.publish_country_reports,
        weight_report.upsert_weight_report,
        scorecard.origin_scorecard,
        loads.load_audit_reports,
        loads.load_page_summaries,
        layout.partition_sources,
        extracts.extract_country_datasets,
    ),
    "Standard reports": (
        country.category_scores_monthly,
        country.audit_pass_counts,
        country.fcp_monthly,
        country.connection_types_monthly,
        country.page_weight_monthly,
        country.resource_weight_monthly,
        country.technologies_used,
        country.api_adoption,
        by_technology.category_scores_by_technology,
        by_technology.audit_passes_by_technology,
        by_technology.fcp_by_technology,
        by_technology.connection_types_by_technology,
        by_technology.page_weight_by_technology,
        by_technology.resource_weight_by_technology,
        stored_set.report_on_stored_set,
    ),
    "Coverage": (
        crawls.snapshot_inventory,
        crawls.url_key_matches,
        crawls.crawl_coverage,
        quality.source_faults,
        quality.origin_locality_reasons,
        distinct_origins.approx_distinct_origins,
    ),
    "Field data": (
        paint.country_fcp_ranking,
        paint.local_vs_shared_fcp,
        paint.fcp_survivor_bias,
        paint.origin_fcp_p75,
        paint.fcp_by_connection_type,
        listings.country_origin_overlap,
        listings.origin_retention_cohorts,
        listings.https_upgrades,
    ),
    "Audits": (
        scores.country_category_scores,
        scores.sampled_category_scores,
        passes.audit_pass_trends,
        passes.audit_score_impact,
        passes.pwa_readiness_funnel,
        fixes.audit_fix_times,
        regressions.score_regressions,
        shifts.explain_score_shifts,
    ),
    "Page weight": (
        distribution.page_weight_quantile_curve,
        distribution.mobile_desktop_weight_gap,
        distribution.heaviest_local_pages,
        distribution.page_weight_rollup,
        distribution.mergeable_weight_percentiles,
        trends.weight_vs_fcp,
        trends.country_weight_forecast,
    ),
    "Technologies": (
        adoption.technology_adoption_trend,
        adoption.technology_version_lag,
        combinations.technology_pairs,
        combinations.technology_stacks,
        moves.technology_switches,
        moves.technology_adoption_effect,
        significance.technology_score_significance,
    ),
    "Responses and links": (
        usage.api_adoption_by_site,
        usage.third_party_hosts,
        usage.frequent_response_urls,
        sites.resolve_site_moves,
        sites.site_owner_groups,
        sites.origin_link_rank,
    ),
    "Models": (
        speed.performance_score_model,
        speed.slow_origin_classifier,
        profiles.page_weight_profiles,
    ),
    "Streams": (
        reports.stream_origin_appearances,
        reports.stream_connection_counts,
        reports.stream_audit_pass_counts,
        page_tests.stream_latest_page_weight,
        page_tests.stream_crawl_progress,
        page_tests.stream_score_weight_join,
    ),
}

JOBS = {job.__name__: job for area_jobs in JOBS_BY_AREA.values() for job in area_jobs}
