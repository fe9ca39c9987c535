"""Tests for published report files, read the way a dashboard would read them."""

import csv
import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, query_sql_rows
from webvane.analysis.weights.distribution import page_weight_rollup
from webvane.errors import MissingTableError
from webvane.plans import monthly
from webvane.plans.country_reports import publish_country_reports
from webvane.reports.by_technology import fcp_by_technology

REPORT_COLUMNS = {
    "lighthouse_monthly": ["month", "category", "score"],
    "efconn_monthly": ["month", "name", "counts"],
    "fcp_monthly": ["month", "fcp", "pct"],
    "page_weight_monthly": ["month", "percentile", "weight"],
    "page_weight_med_monthly": ["month", "resources", "weight"],
    "lighthouse_audits": ["audit", "count"],
}
REPORT_SUFFIXES = ["", "_alpha_js", "_beta", "_un_used"]


def read_csv_and_json(output_dir: Path, name: str) -> tuple[list[str], list[dict]]:
    """Return a report's header and records, asserting that its CSV and JSON files match."""
    with open(output_dir / f"{name}.csv", newline="", encoding="utf-8") as file:
        header, *csv_rows = csv.reader(file)
    with open(output_dir / f"{name}.json", encoding="utf-8") as file:
        records = [json.loads(line) for line in file]
    for csv_row, record in zip(csv_rows, records, strict=True):
        assert list(record) == header
        for text, value in zip(csv_row, record.values(), strict=True):
            assert text == "" if value is None else type(value)(text) == value
    return header, records


def list_visible_files(directory: Path) -> set[str]:
    return {path.name for path in directory.iterdir() if path.name[0] not in "._"}


@pytest.fixture(scope="module")
def folders(spark, odd_dir, tmp_path_factory) -> dict[str, str]:
    """Run the monthly pipeline and return its warehouse and output directories."""
    root = tmp_path_factory.mktemp("cycle")
    dirs = {
        "warehouse_dir": str(root / "tables"),
        "output_dir": str(root / "new" / "public"),
    }
    monthly.refresh_and_publish(spark, odd_dir, **dirs)
    return dirs


def test_every_report_has_csv_and_json_with_series_sorted_by_month(folders):
    output_dir = Path(folders["output_dir"])
    reports_by_file = {
        report + suffix: report
        for report in REPORT_COLUMNS
        for suffix in REPORT_SUFFIXES
    }
    assert list_visible_files(output_dir) == {
        f"{name}.{ext}" for name in reports_by_file for ext in ("csv", "json")
    }
    for name, report in reports_by_file.items():
        header, records = read_csv_and_json(output_dir, name)
        assert header == REPORT_COLUMNS[report]
        for label in {record[header[-2]] for record in records}:
            months = [
                record.get("month") for record in records if record[header[-2]] == label
            ]
            assert months == sorted(set(months))


def test_unused_technology_reports_only_zero_audit_counts_and_overall_fcp(folders):
    output_dir = Path(folders["output_dir"])
    records = {
        report: read_csv_and_json(output_dir, f"{report}_un_used")[1]
        for report in REPORT_COLUMNS
    }
    assert [record["count"] for record in records.pop("lighthouse_audits")] == [0] * 33
    assert (
        records.pop("fcp_monthly")
        == read_csv_and_json(output_dir, "fcp_monthly")[1]
        != []
    )
    assert not any(records.values())


def test_rerun_overwrites_output_of_interrupted_run(spark, odd_dir, folders, tmp_path):
    (tmp_path / "lighthouse_audits.csv").write_text("audit,count\nstale,1\n" * 500)
    (tmp_path / "efconn_monthly_un_used.json").write_text('{"month":"2019')
    monthly.publish_monthly_reports(
        spark, odd_dir, **folders | {"output_dir": str(tmp_path)}
    )
    expected_dir = Path(folders["output_dir"])
    assert list_visible_files(tmp_path) == list_visible_files(expected_dir)
    for name in ("lighthouse_audits", "efconn_monthly_un_used"):
        assert read_csv_and_json(tmp_path, name) == read_csv_and_json(
            expected_dir, name
        )


def test_nothing_is_published_if_an_origin_table_is_missing(
    spark, odd_dir, folders, tmp_path
):
    options = folders | {"output_dir": str(tmp_path), "technologies": ["Beta", "Gamma"]}
    with pytest.raises(MissingTableError, match="xa.gamma"):
        monthly.publish_monthly_reports(spark, odd_dir, **options)
    assert not list_visible_files(tmp_path)


def test_publishes_fcp_by_technology_as_of_past_month(spark, odd_dir, folders):
    published_df = monthly.publish_monthly_reports(
        spark,
        odd_dir,
        technologies=["Beta"],
        as_of="201901",
        paint_by_technology=True,
        warehouse_dir=folders["warehouse_dir"],
    )
    expected_df = fcp_by_technology(spark, odd_dir, technologies=["Beta"]).filter(
        "month <= '201901'"
    )
    assert not expected_df.isEmpty()
    fcp_df = published_df.filter("file = 'fcp_monthly_beta'")
    assert_same_rows(fcp_df.drop("file"), expected_df.drop("technology"))
    assert published_df.filter(F.col("month").startswith("2019_02")).isEmpty()


def test_technology_names_cannot_escape_output_dir(spark, odd_dir, tmp_path):
    published_df = monthly.refresh_and_publish(
        spark,
        odd_dir,
        technologies=["Sea-Side C++", "../TCP/IP [*]"],
        output_dir=str(tmp_path),
    )
    files = {
        row.file for row in published_df.filter(F.col("label") == "fast").collect()
    }
    assert files == {
        "fcp_monthly",
        "fcp_monthly_sea-side_c++",
        "fcp_monthly___/tcp/ip_[*]",
    }
    assert len(list_visible_files(tmp_path)) == 3 * len(REPORT_COLUMNS) * 2
    assert (tmp_path / "fcp_monthly_sea-side_c++.csv").is_file()


def test_multi_country_run_matches_single_country_runs(spark, odd_dir, tmp_path):
    all_rows = monthly.publish_listed_countries(
        spark, odd_dir, output_dir=str(tmp_path)
    ).collect()
    assert len(list_visible_files(tmp_path)) == 4 * len(REPORT_COLUMNS) * 2
    for country in ("xa", "xb"):
        country_df = monthly.refresh_and_publish(
            spark, odd_dir, country=country, technologies=[]
        )
        assert_same_rows(
            [row for row in all_rows if row.file.endswith(f"_{country}")],
            country_df.withColumn("file", F.concat("file", F.lit(f"_{country}"))),
        )


def test_result_is_empty_when_no_listed_country_has_data(spark, empty_dir):
    assert monthly.publish_listed_countries(spark, empty_dir).isEmpty()


def test_resumed_run_skips_completed_countries(spark, odd_dir, tmp_path):
    paths = []

    def interrupt_during_second_country(path: str) -> None:
        paths.append(path)
        if len(paths) == 3:
            raise InterruptedError

    options = {
        "output_dir": str(tmp_path),
        "on_published": interrupt_during_second_country,
    }
    with pytest.raises(InterruptedError):
        publish_country_reports(spark, odd_dir, **options)
    Path(paths[2]).write_text("month,na")
    resumed_rows = publish_country_reports(spark, odd_dir, **options).collect()

    assert (
        len(paths) == 3 + 6
        and paths[3] == paths[2]
        and not set(paths[:2]) & set(paths[3:])
    )
    assert (
        read_csv_and_json(tmp_path, Path(paths[2]).stem)[0]
        == REPORT_COLUMNS["efconn_monthly"]
    )
    expected_sql = """
        SELECT *, if(country = 'XA', 1, 2) FROM country_connections
        WHERE country IN (SELECT code FROM country_list)
    """
    assert_same_rows(resumed_rows, query_sql_rows(odd_dir, expected_sql))
    assert_same_rows(publish_country_reports(spark, odd_dir, **options), resumed_rows)
    assert len(paths) == 9


def test_rollup_overwrites_previous_output(spark, odd_dir, empty_dir, tmp_path):
    row_count = page_weight_rollup(spark, odd_dir, output_dir=str(tmp_path)).count()
    assert len(read_csv_and_json(tmp_path, "page_weight_rollup")[1]) == row_count > 0
    page_weight_rollup(spark, empty_dir, output_dir=str(tmp_path))
    assert read_csv_and_json(tmp_path, "page_weight_rollup")[1] == []
