"""Test batch ingestion. The malformed reports and CSV lines are synthetic test data."""

from datetime import datetime
from pathlib import Path

import pytest

from tests.compare import assert_same_rows
from tests.tables import add_file, make_audit_report, write_tables
from webvane.errors import WebvaneError
from webvane.plans.layout import partition_sources
from webvane.plans.loads import load_audit_reports, load_page_summaries
from webvane.sources.schemas import SCHEMAS, SIZE_COLUMNS
from webvane.sources.tables import read_table

OLD = "2019_11_01_mobile"
NEW = "2019_12_01_mobile"
HEADER = ",".join(
    ["page_id", "url", "started_at", "loaded_at", "req_total", *SIZE_COLUMNS]
)


def make_csv_line(page_id, url: str, total=2048, other=1) -> str:
    return (
        f"{page_id},{url},,2019-12-02 12:00:00.000001,5,{total}"
        + ",1" * 8
        + f",{other}"
    )


def write_csv_snapshot(
    folder: Path, snapshot: str, *lines: str, header: str = HEADER
) -> str:
    partition_dir = folder / f"table_suffix={snapshot}"
    partition_dir.mkdir(parents=True)
    (partition_dir / "pages.csv").write_text("\n".join([header, *lines]) + "\n")
    return str(folder)


def read_stored_table(spark, folder: Path, table: str, *columns: str):
    return spark.read.parquet(str(folder / table)).select(*columns)


def test_load_reconciles_row_counts_and_preserves_values(spark, tmp_path):
    urls = {1: " padded ", 2: '"a, ""b""\r\nc"', 3: '""', 4: "NULL", 5: "back\\slash"}
    valid = [make_csv_line(page_id, url) for page_id, url in urls.items()]
    invalid = [
        make_csv_line(6, ""),
        make_csv_line(7, "u", total=""),
        make_csv_line(8, "u", other=-1),
        make_csv_line("", "u"),
        "9,cut",
    ]
    input_dir = write_csv_snapshot(
        tmp_path / "in", NEW, *valid, *invalid, valid[0], valid[0], invalid[0]
    )
    summary_df = load_page_summaries(spark, input_dir, output_dir=str(tmp_path))

    assert_same_rows(summary_df, [(NEW, 13, 3, 5, 5, 5, 5 * 2048)])
    assert_same_rows(
        read_stored_table(spark, tmp_path, "loaded", "page_id", "url"),
        [(1, " padded "), (2, 'a, "b"\r\nc'), (3, ""), (4, "NULL"), (5, "back\\slash")],
    )
    timestamps_df = read_stored_table(
        spark, tmp_path, "loaded", "started_at", "loaded_at"
    ).distinct()
    assert_same_rows(timestamps_df, [(None, datetime(2019, 12, 2, 12, microsecond=1))])
    assert_same_rows(
        read_stored_table(spark, tmp_path, "quarantine", "reason"),
        [
            ("no_url",),
            ("no_total",),
            ("negative_size",),
            ("no_page_id",),
            ("unreadable",),
        ],
    )


def test_corrected_batch_overwrites_only_its_snapshot(spark, tmp_path):
    write_csv_snapshot(
        tmp_path / "first", OLD, make_csv_line(1, "old"), make_csv_line(2, "")
    )
    initial_dir = write_csv_snapshot(
        tmp_path / "first", NEW, make_csv_line(3, "withdrawn"), make_csv_line(4, "")
    )
    corrected_dir = write_csv_snapshot(
        tmp_path / "corrected", NEW, make_csv_line(4, "mended")
    )
    for input_dir in (initial_dir, corrected_dir, corrected_dir):
        load_page_summaries(spark, input_dir, output_dir=str(tmp_path))
    columns = ["page_id", "table_suffix"]
    assert_same_rows(
        read_stored_table(spark, tmp_path, "loaded", *columns), [(1, OLD), (4, NEW)]
    )
    assert_same_rows(
        read_stored_table(spark, tmp_path, "quarantine", *columns), [(2, OLD)]
    )


def test_load_fails_on_reordered_columns(spark, tmp_path):
    swapped_header = HEADER.replace("bytes_css,bytes_js", "bytes_js,bytes_css")
    input_dir = write_csv_snapshot(
        tmp_path / "in", NEW, make_csv_line(1, "u"), header=swapped_header
    )
    with pytest.raises(Exception, match="header"):
        load_page_summaries(spark, input_dir, output_dir=str(tmp_path))
    assert not (tmp_path / "loaded").exists()


def test_invalid_reports_are_quarantined_until_snapshot_is_reloaded(spark, tmp_path):
    reports = [
        ("a", OLD, make_audit_report()),
        (None, OLD, "{}"),
        ("b", NEW, "{cut"),
        ("c", NEW, ""),
    ]
    reports += [("d", NEW, make_audit_report("0.5"))] * 2
    initial_dir = write_tables(tmp_path / "first", audit_reports=reports)
    assert load_audit_reports(
        spark, initial_dir, output_dir=str(tmp_path)
    ).count() == len(reports)
    assert_same_rows(
        read_stored_table(spark, tmp_path, "quarantine", "reason", "report"),
        [("no_url", "{}"), ("malformed", "{cut"), ("no_report", "")],
    )

    corrected_reports = [
        ("unasked", OLD, make_audit_report()),
        ("b", NEW, make_audit_report(1)),
    ]
    corrected_dir = write_tables(tmp_path / "second", audit_reports=corrected_reports)
    load_audit_reports(spark, corrected_dir, snapshots=[NEW], output_dir=str(tmp_path))
    assert_same_rows(
        read_stored_table(
            spark, tmp_path, "loaded", "url", "table_suffix", "status", "seo"
        ),
        [("a", OLD, "ok", 0.5), ("b", NEW, "ok", 1.0)],
    )
    assert_same_rows(
        read_stored_table(spark, tmp_path, "quarantine", "reason"), [("no_url",)]
    )


def test_partition_sources_preserves_rows(spark, odd_dir, tmp_path):
    partition_sources(spark, odd_dir, output_dir=str(tmp_path))
    assert (tmp_path / "audit_reports.parquet" / f"table_suffix={NEW}").is_dir()
    for name in SCHEMAS:
        source_df = read_table(spark, odd_dir, name)
        assert_same_rows(
            read_table(spark, str(tmp_path), name).select(*source_df.columns), source_df
        )
    with pytest.raises(WebvaneError, match="another folder"):
        partition_sources(spark, str(tmp_path), output_dir=f"{tmp_path}/")


def test_late_arriving_row_rewrites_only_its_partition(spark, tmp_path):
    source_dir = write_tables(tmp_path / "source")
    target_dir = tmp_path / "target"
    for _ in range(8):
        add_file(source_dir, "audit_reports", [("first", OLD), ("first", NEW)])

    def run_and_list_files() -> list:
        partition_sources(
            spark, source_dir, incremental=True, output_dir=str(target_dir)
        )
        return sorted(target_dir.glob("audit_reports.parquet/*/*.parquet"))

    old_snapshot_file, new_snapshot_file = run_and_list_files()
    assert run_and_list_files() == [old_snapshot_file, new_snapshot_file]
    add_file(source_dir, "audit_reports", [("late", OLD)])
    assert run_and_list_files()[1:] == [new_snapshot_file]
    reports_df = read_table(spark, str(target_dir), "audit_reports").select(
        "url", "table_suffix"
    )
    assert_same_rows(reports_df, [("first", OLD), ("first", NEW)] * 8 + [("late", OLD)])
