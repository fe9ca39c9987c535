"""Streams come to the batch result however their files arrive and wherever they are stopped."""

import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from tests.compare import assert_matches_sql, assert_same_rows
from tests.odd_rows import generate_edge_case_tables
from tests.tables import (
    MONTH,
    SNAPSHOT,
    add_file,
    make_local_origin_tables,
    make_page_test,
    make_audit_report,
    make_visit,
    write_tables,
)
from webvane.jobs import JOBS_BY_AREA
from webvane.plain_sql import build_job_sql
from webvane.streaming.page_tests import stream_score_weight_join
from webvane.streaming.reports import (
    stream_connection_counts,
    stream_origin_appearances,
)


@pytest.fixture(scope="module")
def deliveries(tmp_path_factory) -> str:
    """The odd rows in three files per table, with copies of a row often in different files."""
    folder = tmp_path_factory.mktemp("deliveries")
    for name, rows in generate_edge_case_tables(seed=2).items():
        for start in range(3):
            add_file(folder, name, rows[start::3])
    return str(folder)


@pytest.mark.parametrize("job", JOBS_BY_AREA["Streams"], ids=lambda job: job.__name__)
def test_a_batch_that_was_stored_but_not_recorded_counts_once(
    spark, deliveries, tmp_path, monkeypatch, job
):
    for_each_batch = DataStreamWriter.foreachBatch
    batches = []

    def stopping_once(writer: DataStreamWriter, sink) -> DataStreamWriter:
        def store_then_stop(batch, number: int) -> None:
            sink(batch, number)
            batches.append(number)
            if batches == [0, 1]:
                raise InterruptedError

        return for_each_batch(writer, store_then_stop)

    monkeypatch.setattr(DataStreamWriter, "foreachBatch", stopping_once)
    options = {"files_per_batch": 1, "output_dir": str(tmp_path)}
    with pytest.raises(StreamingQueryException, match="InterruptedError"):
        job(spark, deliveries, **options)
    for _ in range(2):
        assert_matches_sql(
            job(spark, deliveries, **options), deliveries, build_job_sql(job)
        )
    assert batches == [0, 1, 1, 2]


def test_a_second_listing_withdraws_local_status(spark, tmp_path):
    listings = [("a", MONTH, "xa"), ("a", "201911", "xa")]
    data_dir = write_tables(
        tmp_path / "data", partitioned=True, country_summary=listings
    )
    counts = stream_origin_appearances(spark, data_dir, output_dir=str(tmp_path))
    assert_same_rows(counts, [(MONTH, "a", 1, "xa"), ("201911", "a", 1, "xa")])

    late = [("a", MONTH, "xb"), ("b", MONTH, None)]
    add_file(data_dir, "country_summary", late, partitioned=True)
    counts = stream_origin_appearances(spark, data_dir, output_dir=str(tmp_path))
    revised = [(MONTH, "a", 2, None), (MONTH, "b", 0, None)]
    assert_same_rows(counts, [*revised, ("201911", "a", 1, "xa")])


def test_a_file_that_was_written_long_before_it_arrived_still_counts(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", country_summary=[("a", MONTH, "xa")])
    stream_origin_appearances(spark, data_dir, output_dir=str(tmp_path))
    table = tmp_path / "data" / "country_summary.parquet"
    earlier = set(table.iterdir())
    add_file(data_dir, "country_summary", [("a", MONTH, "xb")])
    (late,) = set(table.iterdir()) - earlier
    a_year_ago = late.stat().st_mtime - 365 * 24 * 3600
    os.utime(late, (a_year_ago, a_year_ago))
    counts = stream_origin_appearances(spark, data_dir, output_dir=str(tmp_path))
    assert_same_rows(counts, [(MONTH, "a", 2, None)])


def test_origin_sets_stay_as_they_were_on_the_first_call(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", **make_local_origin_tables({"xa": ["a"]})
    )
    stream_connection_counts(spark, data_dir, output_dir=str(tmp_path))
    add_file(data_dir, "country_summary", [("b", "202001", "xa")])
    add_file(
        data_dir,
        "country_histograms",
        [make_visit("b", "xa", "202001"), make_visit("a", "xa")],
    )
    counts = stream_connection_counts(spark, data_dir, output_dir=str(tmp_path))
    assert_same_rows(counts, [("xa", MONTH, "4G", 2)])


def test_either_half_of_a_pair_may_come_first(spark, tmp_path, without_broadcasts):
    data_dir = write_tables(tmp_path / "data")

    def pairs_after(tests: dict[int, str], scores: dict[float, str]):
        add_file(
            data_dir, "summary_pages", [make_page_test(*test) for test in tests.items()]
        )
        reports = [
            (url, SNAPSHOT, make_audit_report(score)) for score, url in scores.items()
        ]
        add_file(data_dir, "audit_reports", reports)
        pairs = stream_score_weight_join(spark, data_dir, output_dir=str(tmp_path))
        return pairs.select("page_id", "performance")

    assert pairs_after({1: "a"}, {0.2: "b"}).isEmpty()
    assert_same_rows(pairs_after({2: "b"}, {0.1: "a"}), [(1, 0.1), (2, 0.2)])
    assert_same_rows(
        pairs_after({1: "a", 3: "a"}, {0.1: "a", 0.3: "a"}),
        [(1, 0.1), (1, 0.3), (2, 0.2), (3, 0.1), (3, 0.3)],
    )
