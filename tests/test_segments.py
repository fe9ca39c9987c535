"""Tests for the segmented tables that streaming jobs append micro-batches to."""

from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.compare import assert_same_rows
from tests.tables import (
    MONTH,
    SNAPSHOT,
    add_file,
    make_df,
    make_page_test,
    make_audit_report,
    write_tables,
)
from webvane.files import Files
from webvane.jobs import JOBS
from webvane.sinks.ledger import Ledger
from webvane.sinks.segments import SegmentedTable

SCHEMA = "table_suffix string, n bigint"


def summed(rows: DataFrame) -> DataFrame:
    return rows.groupBy("table_suffix").agg(F.sum("n").alias("n"))


def list_segment_files(directory: Path) -> set[Path]:
    return set(directory.glob("**/segment-*/**/*.parquet"))


@pytest.mark.parametrize(
    "stop_before", ["_holds-0-0", "_holds-1-1", "_holds-0-1", "_holds-2-2"]
)
def test_retry_after_interruption_does_not_lose_or_duplicate_rows(
    spark, tmp_path, monkeypatch, stop_before
):
    table = SegmentedTable(spark, str(tmp_path), StructType.fromDDL(SCHEMA), summed)
    original_write = Files.write

    def write_or_interrupt(files: Files, path: str) -> None:
        if stop_before in Path(path).name:
            raise InterruptedError
        original_write(files, path)

    def append_all() -> None:
        for batch_id in range(3):
            table.append(
                batch_id,
                make_df(spark, [("a", 10**batch_id), (str(batch_id), 1)], SCHEMA),
            )

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Files, "write", write_or_interrupt)
        append_all()
    append_all()
    assert_same_rows(table.read(), [("a", 111), ("0", 1), ("1", 1), ("2", 1)])


def test_ledger_compacts_files_over_many_batches(spark, tmp_path):
    ledger = Ledger(spark, str(tmp_path), StructType.fromDDL(SCHEMA), ["n"])
    for batch_id in range(20):
        batch_df = make_df(spark, [("a", batch_id), ("a", batch_id // 2)], SCHEMA)
        unseen_df, _ = ledger.append_unseen(batch_id, batch_df)
        assert_same_rows(unseen_df, [("a", batch_id)])
    assert len(list_segment_files(tmp_path)) <= 6


@pytest.mark.parametrize(
    "name",
    [
        "stream_latest_page_weight",
        "stream_origin_appearances",
        "stream_crawl_progress",
        "stream_score_weight_join",
    ],
)
def test_small_batch_does_not_rewrite_existing_files(spark, tmp_path, name):
    data_dir = write_tables(tmp_path / "data")
    output_dir = tmp_path / "output"

    def ingest_batch(page_ids: range) -> set[Path]:
        add_file(
            data_dir, "summary_pages", [make_page_test(n, f"u{n}") for n in page_ids]
        )
        add_file(
            data_dir,
            "audit_reports",
            [(f"u{n}", SNAPSHOT, make_audit_report()) for n in page_ids],
        )
        add_file(
            data_dir, "country_summary", [(f"u{n}", MONTH, "xa") for n in page_ids]
        )
        JOBS[name](spark, data_dir, output_dir=str(output_dir))
        return list_segment_files(output_dir)

    files_before = ingest_batch(range(500))
    files_after = ingest_batch(range(499, 501))
    assert files_before < files_after
    assert spark.read.parquet(*map(str, files_after - files_before)).count() <= 3
