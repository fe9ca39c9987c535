"""Tests for loaded audits, stored origin sets, as-of reports and country extracts."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_matches_sql, assert_same_rows
from tests.odd_rows import generate_edge_case_tables
from tests.tables import (
    MONTH,
    SNAPSHOT,
    make_df,
    make_local_origin_tables,
    make_page_test,
    write_tables,
)
from webvane.analysis.audits.shifts import explain_score_shifts
from webvane.errors import MissingTableError, NoSnapshotError, WebvaneError
from webvane.functions import audit_json
from webvane.functions.snapshots import snapshot_month
from webvane.jobs import JOBS
from webvane.plain_sql import build_job_sql
from webvane.plans.extracts import extract_country_datasets, read_extract
from webvane.plans.loads import load_audit_reports
from webvane.plans.monthly import refresh_and_publish, reports_as_of_month
from webvane.plans.origin_sets import build_origin_sets
from webvane.reports import by_technology, country
from webvane.reports.stored_set import report_on_stored_set
from webvane.sources.schemas import SCHEMAS, SNAPSHOT_COLUMNS

COUNTRY_REPORTS = [
    name for name, job in JOBS.items() if job.__module__ == country.__name__
]
TECHNOLOGY_REPORTS = [
    name for name, job in JOBS.items() if job.__module__ == by_technology.__name__
]


@pytest.fixture(scope="module")
def audits_dir(spark, odd_dir, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("audits"))
    load_audit_reports(spark, odd_dir, output_dir=path)
    return path


@pytest.fixture(scope="module")
def warehouse_dir(spark, odd_dir, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("tables"))
    build_origin_sets(spark, odd_dir, warehouse_dir=path)
    return path


@pytest.fixture(scope="module")
def october_dir(spark, tmp_path_factory) -> str:
    """Write the edge-case tables, excluding snapshots after October 2019."""

    def filter_through_october(name: str, rows: list) -> list:
        df = make_df(spark, rows, SCHEMAS[name])
        if name in SNAPSHOT_COLUMNS:
            df = df.filter(snapshot_month(SNAPSHOT_COLUMNS[name]) <= "201910")
        return df.toArrow().to_pylist()

    tables = {
        name: filter_through_october(name, rows)
        for name, rows in generate_edge_case_tables().items()
    }
    return write_tables(tmp_path_factory.mktemp("october"), **tables)


def test_score_shifts_match_for_loaded_and_raw_audits(
    spark, odd_dir, audits_dir, monkeypatch
):
    expected = explain_score_shifts(spark, odd_dir).collect()
    assert expected
    monkeypatch.delattr(audit_json, "with_sections")
    assert_same_rows(
        explain_score_shifts(spark, odd_dir, audits_dir=audits_dir), expected
    )


def test_report_raises_on_missing_stored_set(spark, odd_dir, warehouse_dir):
    with pytest.raises(MissingTableError, match="xa.absent"):
        by_technology.fcp_by_technology(
            spark, odd_dir, technologies=["Absent"], warehouse_dir=warehouse_dir
        )


def test_report_on_technology_set_matches_published_file(spark, odd_dir, tmp_path):
    options = {"as_of": "201911", "warehouse_dir": str(tmp_path / "tables")}
    refresh_and_publish(
        spark, odd_dir, technologies=["Beta"], output_dir=str(tmp_path), **options
    )
    report_df = report_on_stored_set(
        spark, odd_dir, report="page_weight_monthly", table="beta", **options
    )
    published_df = spark.read.json(
        str(tmp_path / "page_weight_monthly_beta.json"), report_df.schema
    )
    assert report_df.collect() == published_df.collect() != []


def test_report_on_user_defined_origin_table(spark, tmp_path):
    data_dir = write_tables(tmp_path, **make_local_origin_tables({"xa": ["a", "b"]}))
    sites_df = make_df(
        spark, [("a", 1), ("a", 2), (None, 3)], "origin string, rank int"
    )
    sites_df.write.saveAsTable("default.chosen_sites", mode="overwrite")

    def run_report(report: str, table: str = "default.chosen_sites") -> list:
        return report_on_stored_set(
            spark, data_dir, report=report, table=table
        ).collect()

    assert run_report("connection_types_monthly") == [(MONTH, "4G", 1)]
    assert [count for _, count in run_report("audit_pass_counts")] == [0] * 33
    with pytest.raises(MissingTableError, match="xa.absent"):
        run_report("fcp_monthly", "absent")
    with pytest.raises(WebvaneError, match="Choose from"):
        run_report("no_such_report")


def test_as_of_reports_match_monthly_run_on_sources_up_to_that_month(
    spark, odd_dir, october_dir
):
    result_df = reports_as_of_month(spark, odd_dir)
    is_row_count = F.col("label").eqNullSafe("rows")
    assert_matches_sql(
        result_df.filter(~is_row_count), october_dir, build_job_sql(refresh_and_publish)
    )
    row_counts = {
        row.file: row.value for row in result_df.filter(is_row_count).collect()
    }
    nonzero_counts = dict(
        build_origin_sets(spark, october_dir).groupBy("table_name").count().collect()
    )
    assert (
        row_counts == dict.fromkeys(row_counts, 0) | nonzero_counts
        and 0 in row_counts.values()
    )
    with pytest.raises(NoSnapshotError):
        reports_as_of_month(spark, odd_dir, as_of="200001")


def test_country_extract_is_fully_overwritten_without_affecting_others(spark, tmp_path):
    output_dir = str(tmp_path / "extracts")
    field_tables = make_local_origin_tables({"xa": ["a"], "xb": ["b"]})
    field_tables["country_list"] = [("xa",), ("xb",), ("zz",)]
    page_tests = [
        make_page_test(1, "a//"),
        make_page_test(1, "a//"),
        make_page_test(2, "b"),
        make_page_test(3, "c/"),
    ]
    first_dir = write_tables(
        tmp_path / "first", summary_pages=page_tests, **field_tables
    )
    extract_country_datasets(spark, first_dir, output_dir=output_dir)
    stored_rows = read_extract(spark, output_dir, "xa", "summary_pages").collect()
    assert [row.asDict() for row in stored_rows] == page_tests[:2]

    other_country_paths = set(Path(output_dir).glob("*/extract=xb/*"))
    second_dir = write_tables(
        tmp_path / "second", audit_reports=[("a", SNAPSHOT)], **field_tables
    )
    assert_same_rows(
        extract_country_datasets(spark, second_dir, only="xa", output_dir=output_dir),
        [
            ("xa", "country_histograms", MONTH, 1, 1),
            ("xa", "audit_reports", SNAPSHOT, 1, 1),
        ],
    )
    assert read_extract(spark, output_dir, "xa", "summary_pages").isEmpty()
    assert read_extract(spark, output_dir, "xb", "audit_reports").isEmpty()
    assert set(Path(output_dir).glob("*/extract=xb/*")) == other_country_paths
