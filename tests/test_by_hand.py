"""Hand-computed results for ties, nulls and duplicates, which a job and its SQL could both get wrong."""

import math
from decimal import Decimal

import pytest

from tests.compare import assert_same_rows
from tests.tables import (
    MONTH,
    SNAPSHOT,
    make_local_origin_tables,
    make_page_test,
    make_audit_report,
    make_visit,
    write_tables,
)
from webvane.jobs import JOBS


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, **tables: JOBS[job](spark, write_tables(tmp_path, **tables))


def make_table_suffix(month: int, device: str = "mobile") -> str:
    return f"2019_{month:02d}_01_{device}"


def test_origin_fcp_p75(run):
    def make_histogram(origin: str, *bins) -> dict:
        return make_visit(origin, "xa") | {"fcp_bins": list(bins)}

    duplicate_row = make_histogram("pooled", (1000, 2000, 0.2), (0, 1000, 0.1))
    rows = [
        duplicate_row,
        duplicate_row,
        make_histogram(
            "pooled", (1000, 3000, 0.4), (1000, None, None), None, (None, 5, 0.9)
        ),
        make_histogram("on the edge", (0, 100, 0.75), (500, 600, 0.25)),
        make_histogram("open", (0, 100, 0.5), (100, None, 0.5)),
        make_histogram("rounded up", (0, 100, 0.00005), (100, 200, 0.00004)),
        make_histogram("no mass", (0, 100, 0.0)),
        make_histogram("no bins"),
    ]
    assert_same_rows(
        run("origin_fcp_p75", country_histograms=rows).drop("country", "month"),
        [
            ("pooled", 10_000, 2375.0),
            ("on the edge", 10_000, 100.0),
            ("open", 10_000, 100.0),
            ("rounded up", 1, 75.0),
        ],
    )


def test_score_regressions(run):
    rows = [
        (
            "exact",
            make_table_suffix(1),
            make_audit_report(0.95, {"b": 1, "a": 0.1, "c": 1, "d": 0, "e": 1}),
        ),
        ("exact", make_table_suffix(2), make_audit_report("0.1")),
        ("exact", make_table_suffix(3, "desktop"), make_audit_report(0.1)),
        *[
            (
                "exact",
                make_table_suffix(4),
                make_audit_report(0.8, {"b": 0, "a": 0, "c": None, "d": 0, "e": False}),
            )
        ]
        * 2,
        ("slight", make_table_suffix(1), make_audit_report(0.95)),
        ("slight", make_table_suffix(2), make_audit_report(0.81)),
        ("slight", make_table_suffix(2), make_audit_report(0.2)),
        ("tied", make_table_suffix(1), make_audit_report(1, {"a": 1, "b": 1})),
        ("tied", make_table_suffix(2), make_audit_report(0.5, {"a": 1, "b": 0})),
        ("tied", make_table_suffix(2), make_audit_report(0.5, {"a": 0, "b": 1})),
        ("tied", make_table_suffix(3), make_audit_report(0)),
        (None, make_table_suffix(1), make_audit_report(1)),
        (None, make_table_suffix(2), make_audit_report(0)),
    ]
    assert sorted(run("score_regressions", audit_reports=rows).collect()) == [
        (
            "exact",
            make_table_suffix(4),
            make_table_suffix(1),
            Decimal("0.95"),
            Decimal("0.8"),
            "a,b",
        ),
        ("tied", make_table_suffix(2), make_table_suffix(1), 1, Decimal("0.5"), "a"),
        ("tied", make_table_suffix(3), make_table_suffix(2), Decimal("0.5"), 0, ""),
    ]


def test_technology_version_lag(run):
    versions = [
        ("a/", "2.10"),
        ("a//", "1.0"),
        ("b", "02.10.0"),
        ("b", "02.10.0"),
        ("c", "2.9"),
    ]
    versions += [
        ("d", "1.99.9"),
        ("e", "3.0b"),
        ("f", "3.0.0.0"),
        ("g", None),
        (None, "9"),
    ]
    rows = [(url, SNAPSHOT, None, "App", version) for url, version in versions]
    rows += [("a", SNAPSHOT, None, "app", "7"), ("a", SNAPSHOT, None, None, "8")]
    assert_same_rows(
        run("technology_version_lag", page_technologies=rows),
        [(SNAPSHOT, "App", 4, "2.10.0", 2, 1), (SNAPSHOT, "app", 1, "7.0.0", 1, 0)],
    )


def test_https_upgrades(run):
    origins_by_month = {
        "201901": ["http://up", "https://down", "http://both", "ftp://other"],
        "201902": ["http://down", "http://down", "http://both", "https://both"],
        "201905": ["https://up", "https://up:8443"],
    }
    rows = [
        (origin, month, "xa")
        for month, origins in origins_by_month.items()
        for origin in origins
    ]
    rows += [("https://up", "201902", None), ("https://up", "201902", "xb")]
    assert_same_rows(
        run("https_upgrades", country_summary=rows),
        [
            ("xa", "201901", 3, 1, 0, 0),
            ("xa", "201902", 2, 1, 1, 1),
            ("xa", "201905", 2, 2, 1, 0),
            ("xb", "201902", 1, 1, 0, 0),
        ],
    )


def test_country_fcp_ranking(run):
    metric_rows = [("a", "201812", 0.1), ("b", "201812", 0.2), ("c", "201812", 0.3)]
    metric_rows += [("a", "201901", 0.1), ("a", "201901", 0.1), ("a", "201901", 0.7)]
    metric_rows += [
        ("a2", "201901", 0.7),
        ("b", "201901", 0.5 + 1e-12),
        ("c", "201901", 0.4),
    ]
    metric_rows += [("a", "201903", None), ("c", "201903", 0.9)]
    field_tables = make_local_origin_tables(
        {"xa": ["a", "a2"], "xb": ["b"], "xc": ["c"]}
    )
    assert_same_rows(
        run("country_fcp_ranking", metrics_summary=metric_rows, **field_tables),
        [
            ("xa", "201812", 1, 0.1, 3, None),
            ("xb", "201812", 1, 0.2, 2, None),
            ("xc", "201812", 1, 0.3, 1, None),
            ("xa", "201901", 2, 0.5, 1, 2),
            ("xb", "201901", 1, 0.5, 1, 1),
            ("xc", "201901", 1, 0.4, 3, -2),
            ("xc", "201903", 1, 0.9, 1, None),
        ],
    )


def test_fcp_monthly(run):
    field_tables = make_local_origin_tables(
        {"xa": ["a", "b", "listed twice", "listed twice"]}
    )
    metric_rows = [("a", MONTH, 0.6, 0.25, None)] * 2 + [("b", MONTH, None, 0.5, None)]
    metric_rows += [
        ("listed twice", MONTH, 1.0, 1.0, 1.0),
        ("A", "201911", 1.0, 1.0, 1.0),
    ]
    assert_same_rows(
        run("fcp_monthly", metrics_summary=metric_rows, **field_tables),
        [(MONTH, "fast", 0.6), (MONTH, "avg", 0.5), (MONTH, "slow", None)],
    )


def test_audit_fix_times(run):
    scores = {
        "fixed twice": [(1, 0), (2, None), (3, 1), (3, 0), (4, 0), (5, 0.5)],
        "open": [(1, 1), (2, 0), (2, 0), (4, 0), (6, "1")],
        "seen once": [(7, 0)],
        "never failed": [(1, 1)],
    }
    rows = [
        (f"{origin}/", make_table_suffix(month), make_audit_report(audits={"k": score}))
        for origin, history in scores.items()
        for month, score in history
    ]
    assert_same_rows(
        run(
            "audit_fix_times",
            audit_reports=rows,
            **make_local_origin_tables({"xa": list(scores)}),
        ),
        [
            ("xa", "k", 0, 4, 0, 1, 1.0),
            ("xa", "k", 1, 3, 1, 0, 2 / 3),
            ("xa", "k", 2, 2, 1, 1, 1 / 3),
        ],
    )


def test_technology_score_significance(run):
    scores = [
        ("a", 0.9),
        ("a/", 0.1),
        ("b", 0.5),
        ("c", 0.5),
        ("d", 0.2),
        ("undetected", 1.0),
    ]
    reports = [
        (url, make_table_suffix(1), make_audit_report(score)) for url, score in scores
    ]
    reports += [(url, make_table_suffix(2), make_audit_report(0.5)) for url in "ac"]
    apps = [
        ("a", "Some"),
        ("a//", "Some"),
        ("b", "Some"),
        ("unscored", "Some"),
        ("d", None),
    ]
    apps += [(url, "Everywhere") for url in "abcd"]
    detections = [
        (url, make_table_suffix(month), None, app)
        for url, app in apps
        for month in (1, 2)
    ]
    significance_df = run(
        "technology_score_significance",
        audit_reports=reports,
        page_technologies=detections,
    )
    assert_same_rows(
        significance_df.filter("category = 'best-practices'").drop("category"),
        [
            (make_table_suffix(1), "Some", 2, 2, 0.875, math.sqrt(1.5)),
            (make_table_suffix(2), "Some", 1, 1, 0.5, None),
        ],
    )


def test_origin_retention_cohorts(run):
    rows = [("a", "201811", "xa"), ("a", "201811", "xa"), ("a", "201902", "xa")]
    rows += [("b", "201811", "xa"), ("c", "201811", None), ("c", "201812", "xa")]
    assert_same_rows(
        run("origin_retention_cohorts", country_summary=rows),
        [
            ("xa", "201811", 0, 2, 1.0),
            ("xa", "201811", 3, 1, 0.5),
            ("xa", "201812", 0, 1, 1.0),
        ],
    )


def test_country_origin_overlap(run):
    countries_by_origin = {
        "two": ["xb", "xa", "xa", None],
        "three": ["xa", "xb", "XC"],
        "one": ["xa"],
    }
    rows = [
        (origin, MONTH, code)
        for origin, codes in countries_by_origin.items()
        for code in codes
    ]
    assert_same_rows(
        run("country_origin_overlap", country_summary=rows).drop("month"),
        [("XC", "xa", 1, 0, 1 / 3), ("XC", "xb", 1, 0, 0.5), ("xa", "xb", 2, 1, 2 / 3)],
    )


def test_local_vs_shared_fcp(run):
    countries_by_origin = {
        "a": ["xa", None],
        "b": ["xa"],
        "unmeasured": ["xa"],
        "repeated": ["xa", "xa"],
    }
    rows = [
        (origin, MONTH, code)
        for origin, codes in countries_by_origin.items()
        for code in codes
    ]
    slow_shares = [("a", 0.1), ("a", 0.1), ("a", 0.4), ("b", 0.6), ("unmeasured", None)]
    metric_rows = [(origin, MONTH, None, None, share) for origin, share in slow_shares]
    assert_same_rows(
        run("local_vs_shared_fcp", country_summary=rows, metrics_summary=metric_rows),
        [
            ("xa", MONTH, "local", 3, 0.75, 2, 0.4),
            ("xa", MONTH, "shared", 1, 0.25, 0, None),
        ],
    )


def test_pwa_readiness_funnel(run):
    rows = [
        ("split//", SNAPSHOT, make_audit_report(audits={"is-on-https": 1})),
        (
            "split",
            SNAPSHOT,
            make_audit_report(audits={"is-on-https": True, "viewport": 1}),
        ),
        *[
            (
                "far/",
                SNAPSHOT,
                make_audit_report(audits={"is-on-https": 0.1, "viewport": 1}),
            )
        ]
        * 2,
        ("unreadable/", SNAPSHOT, None),
    ]
    field_tables = make_local_origin_tables(
        {"xa": ["split", "far", "unreadable", "unaudited"]}
    )
    funnel_df = run("pwa_readiness_funnel", audit_reports=rows, **field_tables)
    assert_same_rows(funnel_df.select("step", "origins"), enumerate([3, 2, 1, 0, 0, 0]))


def test_audit_pass_trends(run):
    scores = [
        (make_table_suffix(1), 1),
        (make_table_suffix(1), 1),
        (make_table_suffix(1), 0),
        (make_table_suffix(1), None),
        (make_table_suffix(2), "1"),
    ]
    scores += [(make_table_suffix(2, "desktop"), 1), (make_table_suffix(3), 0)]
    rows = [
        (None, snapshot, make_audit_report(audits={"k": score}))
        for snapshot, score in scores
    ]
    assert_same_rows(
        run("audit_pass_trends", audit_reports=rows).drop("audit"),
        [
            (make_table_suffix(1), 3, 2, 2 / 3, None),
            (make_table_suffix(2, "desktop"), 1, 1, 1.0, None),
            (make_table_suffix(3), 1, 0, 0.0, 2 / 3),
        ],
    )


def test_audit_score_impact(run):
    reports = [make_audit_report(0.5, {"a": 1, "b": 0})] * 2 + [
        make_audit_report(0.8, {"a": 0.1, "b": "0"})
    ]
    reports += [
        make_audit_report(0.2, {"a": 0}),
        make_audit_report(None, {"a": 1, "c": 1}),
    ]
    impact_df = run(
        "audit_score_impact",
        audit_reports=[(None, SNAPSHOT, report) for report in reports],
    )
    assert_same_rows(
        impact_df.filter("category = 'seo'").drop("table_suffix", "category"),
        [("a", 3, 1, 60.0, 20.0), ("b", 0, 2, None, 50.0)],
    )


def test_technology_adoption_trend(run):
    detections = [
        (1, "a", "X"),
        (1, "a/", "X"),
        (1, "b", "X"),
        (1, "a", "Y"),
        (1, "b", "x"),
    ]
    detections += [(1, "c", None), (1, None, "Y"), (2, "a", "X"), (3, "a", "Y")]
    rows = [
        (url, make_table_suffix(month), None, app) for month, url, app in detections
    ]
    assert_same_rows(
        run("technology_adoption_trend", page_technologies=rows),
        [
            (make_table_suffix(1), "X", 2, 1.0, 1, None),
            (make_table_suffix(1), "Y", 1, 0.5, 2, None),
            (make_table_suffix(1), "x", 1, 0.5, 2, None),
            (make_table_suffix(2), "X", 1, 1.0, 1, 1.0),
            (make_table_suffix(3), "Y", 1, 1.0, 1, 0.0),
        ],
    )


def test_technology_switches(run):
    detections = [
        (1, "a", "cms", "Old"),
        (1, "a", "cms", "Older"),
        (1, "a", "cms", "Kept"),
    ]
    detections += [
        (2, "a", None, "New"),
        (4, "a/", "cms", "New"),
        (4, "a", "cms", "New"),
    ]
    detections += [(4, "a", "cms", "Kept"), (4, "a", "ads", "Added")]
    detections += [(3, "b", "cms", "Old"), (4, "b", "cms", "New")]
    detections += [
        (1, "gap", "cms", "Old"),
        (2, "gap", "ads", "Added"),
        (4, "gap", "cms", "New"),
    ]
    rows = [
        (url, make_table_suffix(month), category, app)
        for month, url, category, app in detections
    ]
    assert_same_rows(
        run("technology_switches", page_technologies=rows),
        [
            (make_table_suffix(4), "cms", "Old", "New", 2),
            (make_table_suffix(4), "cms", "Older", "New", 1),
        ],
    )


def test_mobile_desktop_weight_gap(run):
    sizes = [
        ("a", "mobile", 9),
        ("a", "mobile", 1),
        ("a", "mobile", 0),
        ("a", "desktop", 1),
    ]
    sizes += [("b", "mobile", 6), ("b", "desktop", 2), ("unpaired", "mobile", 5)]
    sizes += [(None, "mobile", 1), (None, "desktop", 1)]
    page_tests = [
        make_page_test(
            page_id, url, 1024 * kb, table_suffix=make_table_suffix(1, device)
        )
        for page_id, (url, device, kb) in enumerate(sizes)
    ]
    assert_same_rows(
        run("mobile_desktop_weight_gap", summary_pages=page_tests * 2),
        [("2019_01_01", 2, 3.5, 1.5, 1, 1.0)],
    )


def test_heaviest_local_pages(run):
    origins = list("lkjihgfedcba")
    page_tests = [
        make_page_test(page_id, f"{origin}/", 100)
        for page_id, origin in enumerate(origins)
    ]
    page_tests += [
        make_page_test(20, "l/", 500),
        make_page_test(20, "l/", 500),
        make_page_test(21, "k", 900),
    ]
    heaviest_df = run(
        "heaviest_local_pages",
        summary_pages=page_tests,
        **make_local_origin_tables({"xa": origins}),
    )
    assert_same_rows(
        heaviest_df.drop("country", "table_suffix"),
        [
            (1, "l", 500),
            *((rank, origin, 100) for rank, origin in enumerate("abcdefghi", 2)),
        ],
    )


def test_page_weight_rollup(run):
    page_tests = [
        make_page_test(1, "a/", 1024),
        make_page_test(1, "a/", 1024),
        make_page_test(2, "b/", None),
    ]
    page_tests.append(
        make_page_test(3, "a/", 3072, table_suffix=make_table_suffix(12, "desktop"))
    )
    rollup_df = run(
        "page_weight_rollup",
        summary_pages=page_tests,
        **make_local_origin_tables({"xa": ["a", "b"]}),
    )
    metrics_by_device = [
        ("mobile", 1, 1, 1.0, 1.0),
        ("desktop", 1, 1, 3.0, 3.0),
        ("all", 2, 1, 2.0, 3.0),
    ]
    groups = [(code, date) for code in ("xa", "all") for date in ("2019_12_01", "all")]
    assert_same_rows(
        rollup_df,
        [group + metrics for group in groups for metrics in metrics_by_device],
    )


def test_third_party_hosts(run):
    responses = [("https://www.a.example/", "https://CDN.example:8443/x", "é")] * 2
    responses += [("http://a.example", "https://cdn.example?y", None)]
    responses += [
        ("https://www.a.example/", url, "x")
        for url in ("https://img.a.example/", "data:,")
    ]
    responses += [
        ("https://a.example/", "https://nota.example/", ""),
        (None, "http://b.example", "x"),
    ]
    rows = [(page, SNAPSHOT, url, body) for page, url, body in responses]
    assert_same_rows(
        run("third_party_hosts", response_bodies=rows).drop("table_suffix"),
        [("cdn.example", 3, 1, 4), ("nota.example", 1, 1, 0)],
    )
