"""Test incremental merges into stored tables."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_matches_sql, assert_same_rows
from tests.tables import (
    add_file,
    make_df,
    make_local_origin_tables,
    make_page_test,
    write_tables,
)
from webvane.files import Files
from webvane.plain_sql import build_job_sql
from webvane.plans.history import merge_local_origins
from webvane.plans.weight_report import upsert_weight_report
from webvane.sinks.merge import MergeTable, ReportTable, make_aggregate_rule

SCHEMA = "part string, n bigint"
SUM_MERGE = make_aggregate_rule(["part"], n=F.sum)
TABLE_FACTORIES = {
    "plain": lambda spark, folder: MergeTable(spark, folder, SCHEMA),
    "one file": lambda spark, folder: ReportTable(spark, folder, SCHEMA),
}


@pytest.mark.parametrize(
    "stop_before", ["finished/first", "_staged_for_second", "finished/second"]
)
@pytest.mark.parametrize("kind", TABLE_FACTORIES)
def test_interrupted_merge_is_applied_exactly_once(
    spark, tmp_path, monkeypatch, kind, stop_before
):
    runs = {"first": [("01", 1), ("02", 2)], "second": [("02", 10), ("03", 20)]}
    original_write = Files.write

    def write_or_interrupt(files: Files, path: str) -> None:
        if path.endswith(stop_before):
            raise InterruptedError
        original_write(files, path)

    def merge_all() -> MergeTable:
        table = TABLE_FACTORIES[kind](spark, str(tmp_path))
        for run_id, changes in runs.items():
            table.merge(run_id, make_df(spark, changes, SCHEMA), SUM_MERGE)
        return table

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Files, "write", write_or_interrupt)
        merge_all()
    merge_all()
    replayed_table = merge_all()
    assert_same_rows(replayed_table.read(), [("01", 1), ("02", 12), ("03", 20)])
    assert replayed_table.finished_runs() == ["first", "second"]


def test_weight_report_upsert_is_idempotent_and_matches_full_rebuild(
    spark, odd_dir, tmp_path
):
    partial_df = upsert_weight_report(
        spark, odd_dir, through="201901", output_dir=str(tmp_path)
    )
    assert partial_df.agg(F.max("last_run")).first()[0] == "201901"
    for _ in range(2):
        report_df = upsert_weight_report(spark, odd_dir, output_dir=str(tmp_path))
        assert_matches_sql(report_df, odd_dir, build_job_sql(upsert_weight_report))


def test_upsert_includes_late_arriving_rows_for_merged_month(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", **make_local_origin_tables({"xa": ["a"]})
    )

    def append_and_upsert(page_id: int, size: int, loaded_at: datetime) -> tuple:
        add_file(
            data_dir,
            "summary_pages",
            [make_page_test(page_id, "a/", size, loaded_at=loaded_at)],
        )
        return upsert_weight_report(spark, data_dir, output_dir=str(tmp_path)).first()[
            2:
        ]

    assert append_and_upsert(1, 1024, datetime(2019, 12, 2)) == (
        1,
        1.0,
        "201912",
        "201912",
        1,
    )
    assert append_and_upsert(2, 3072, datetime(2019, 12, 20)) == (
        2,
        2.0,
        "201912",
        "201912",
        1,
    )
    assert append_and_upsert(2, 3072, datetime(2019, 12, 20)) == (
        2,
        2.0,
        "201912",
        "201912",
        1,
    )
    assert append_and_upsert(3, 5120, datetime(2020, 1, 3)) == (
        3,
        3.0,
        "201912",
        "202001",
        2,
    )


def test_merge_local_origins_applies_monthly_changes(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        **make_local_origin_tables({"xa": ["left", "kept"]}, "201910")
    )

    def append_and_merge(month: str, origins_by_country: dict) -> list:
        for name, rows in make_local_origin_tables(origins_by_country, month).items():
            add_file(data_dir, name, rows)
        return merge_local_origins(spark, data_dir, output_dir=str(tmp_path)).drop(
            "country"
        )

    expected_changes = [
        ("left", "delete", None),
        ("kept", "keep", "201910"),
        ("new", "insert", "201911"),
        ("first", "insert", "201911"),
    ]
    assert_same_rows(
        append_and_merge("201911", {"xa": ["kept", "new"], "xb": ["first"]}),
        expected_changes,
    )
    expected_rows = [
        ("xa", "kept", "201910"),
        ("xa", "new", "201911"),
        ("xb", "first", "201911"),
    ]
    assert_same_rows(spark.read.parquet(str(tmp_path / "table")), expected_rows)
    files_before = set((tmp_path / "table").iterdir())
    assert_same_rows(append_and_merge("201911", {}), expected_changes)
    assert set((tmp_path / "table").iterdir()) == files_before
    append_and_merge("201912", {"xa": ["kept"]})
    assert_same_rows(spark.read.parquet(str(tmp_path / "table")), expected_rows[::2])
