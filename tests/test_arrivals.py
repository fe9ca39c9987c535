"""Tests for detecting which snapshots an incremental run must reprocess."""

from pathlib import Path

import pytest

from tests.tables import add_file
from webvane.sources.arrivals import changed_snapshots

OLD = "2019_11_01_mobile"
NEW = "2019_12_01_mobile"


def add_snapshot_file(data_dir: Path, snapshot: str, partitioned: bool) -> Path:
    existing_files = set(data_dir.glob("audit_reports.parquet/**/*.parquet"))
    add_file(data_dir, "audit_reports", [("u", snapshot)], partitioned)
    (new_file,) = (
        set(data_dir.glob("audit_reports.parquet/**/*.parquet")) - existing_files
    )
    return new_file


def get_changed_snapshots(spark, data_dir: Path) -> list[str] | None:
    with changed_snapshots(
        spark, str(data_dir), "audit_reports", f"{data_dir}/record", True
    ) as snapshots:
        return snapshots


@pytest.mark.parametrize("partitioned, expected", [(True, [OLD]), (False, None)])
def test_deleted_file_is_detected_once(spark, tmp_path, partitioned, expected):
    file_to_delete, *_ = (
        add_snapshot_file(tmp_path, snapshot, partitioned)
        for snapshot in (OLD, OLD, NEW)
    )
    assert get_changed_snapshots(spark, tmp_path) is None
    file_to_delete.unlink()
    assert get_changed_snapshots(spark, tmp_path) == expected
    assert get_changed_snapshots(spark, tmp_path) == []


def test_moving_rows_between_snapshots_marks_both_as_changed(spark, tmp_path):
    misplaced_file = add_snapshot_file(tmp_path, OLD, partitioned=True)
    get_changed_snapshots(spark, tmp_path)
    misplaced_file.unlink()
    add_snapshot_file(tmp_path, NEW, partitioned=True)
    assert get_changed_snapshots(spark, tmp_path) == [OLD, NEW]
