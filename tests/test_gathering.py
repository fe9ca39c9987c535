"""Test aggregations that repartition by key before reducing, and the jobs that use them."""

import math

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.tables import (
    MONTH,
    SNAPSHOT,
    make_local_origin_tables,
    make_audit_report,
    make_visit,
    write_tables,
)
from webvane.jobs import JOBS
from webvane.operators import gathering
from webvane.operators.gathering import repartition_and_reduce


def rows_by_task(rows: DataFrame) -> DataFrame:
    return rows.groupBy("key", F.spark_partition_id().alias("task")).count()


@pytest.fixture(params=[0, 1, 100], ids=["no key hot", "one key hot", "all keys hot"])
def run(request, spark, tmp_path, monkeypatch):
    monkeypatch.setattr(gathering, "PROBE_SHARE", 1.0)
    monkeypatch.setattr(gathering, "HOT_SHARE_OF_TASK", 0)
    monkeypatch.setattr(gathering, "MAX_HOT_KEYS", request.param)
    return lambda job, **tables: JOBS[job](spark, write_tables(tmp_path, **tables))


@pytest.mark.parametrize(
    ("count", "weight"), [(100_000, 1), (400_000, 1), (100_000, 4)]
)
def test_partition_size_stays_bounded_as_input_grows(spark, count, weight):
    df = spark.range(count).toDF("key")
    result_df = repartition_and_reduce(
        df, ["key"], rows_by_task, 5000, weight=F.lit(weight)
    )
    partition_sizes = [
        size for _, size in result_df.groupBy("task").sum("count").collect()
    ]
    assert sum(partition_sizes) == count
    assert max(partition_sizes) * weight == pytest.approx(5000, rel=0.25)


@pytest.mark.parametrize("hot_key", [-1, None])
def test_hot_key_is_reduced_within_input_partitions(spark, hot_key):
    key = F.when(F.col("id") % 5 == 0, hot_key).otherwise(F.col("id"))
    df = spark.range(100_000, numPartitions=10).select(key.alias("key"))
    actual = repartition_and_reduce(df, ["key"], rows_by_task, 5000).collect()
    assert [size for key, _, size in actual if key == hot_key] == [2000] * 10
    assert [size for key, _, size in actual if key != hot_key] == [1] * 80_000


def test_fcp_p75_handles_null_keys_duplicates_and_irregular_bins(run):
    def make_histogram(
        origin: str | None, country: str | None, bins: list | None
    ) -> dict:
        return make_visit(origin, country) | {"fcp_bins": bins}

    rows = [
        *[make_histogram("pooled", "xa", [(1000, 2000, 0.2), (0, 1000, 0.1)])] * 2,
        make_histogram(
            "pooled", "xa", [(1000, 3000, 0.3), None, (1000, None, 0.1), (None, 5, 0.9)]
        ),
        *[make_histogram(None, None, [(0, 100, 0.5)]) | {"yyyymm": None}] * 2,
        make_histogram(
            "", "xa", [(0, 200, 1.0), (0, 900, -0.5), (200, 300, float("nan"))]
        ),
        make_histogram("empty list", "xa", []),
        make_histogram("no list", "xa", None),
    ]
    assert_same_rows(
        run("origin_fcp_p75", country_histograms=rows),
        [
            ("pooled", "xa", MONTH, 10_000, 2375.0),
            (None, None, None, 10_000, 75.0),
            ("", "xa", MONTH, 10_000, 150.0),
        ],
    )


def test_significance_handles_null_keys_duplicates_and_malformed_reports(run):
    scores = [
        ("a", 0.9),
        ("a/", 0.1),
        ("b", 0.5),
        ("c", 0.5),
        ("/", 0.2),
        ("undetected", 1.0),
    ]
    scores += [(None, 1.0), ("quoted", "1")]
    apps = [("a", "Some"), ("a//", "Some"), ("b", "Some"), ("c", None)]
    apps += [(url, "Some") for url in ("unscored", "quoted", "broken", None)]
    apps += [(url, "Everywhere") for url in ("a", "b", "c", "")]
    reports = [
        (url, snapshot, make_audit_report(score))
        for url, score in scores
        for snapshot in (SNAPSHOT, None)
    ]
    # The truncated report is synthetic test data.
    reports += [("broken", SNAPSHOT, make_audit_report()[:-1]), ("a", SNAPSHOT, None)]
    snapshots = (SNAPSHOT, "2019_12_01_desktop", None)
    detections = [
        (url, snapshot, None, app) for url, app in apps for snapshot in snapshots
    ]
    result_df = run(
        "technology_score_significance",
        audit_reports=reports * 2,
        page_technologies=detections * 2,
    )
    assert_same_rows(
        result_df.drop("category"),
        [(SNAPSHOT, "Some", 2, 2, 0.875, math.sqrt(1.5))] * 5,
    )


def test_fix_times_handle_null_keys_duplicates_and_malformed_reports(run):
    scores_by_url = {
        "fixed twice/": [(1, 0), (2, None), (3, 1), (3, 0), (4, -1), (5, 0.5)],
        "open/": [(1, 1), (2, 0), (4, 0), (6, "1"), (7, True)],
        "/": [(7, 0)],
        "open": [(5, 1)],
        "elsewhere/": [(1, 0)],
        None: [(1, 0)],
    }
    rows = [
        (url, f"2019_{month:02d}_01_mobile", make_audit_report(audits={"k": score}))
        for url, history in scores_by_url.items()
        for month, score in history
    ]
    # These empty, truncated and wrongly structured reports are synthetic test data.
    bad_reports = [
        None,
        "",
        make_audit_report(),
        make_audit_report(audits={"k": 1})[:-1],
        '{"audits":{"k":1}}',
        '{"audits":[]}',
    ]
    rows += [("open/", SNAPSHOT, text) for text in bad_reports] + [
        ("open/", None, make_audit_report(audits={"k": 1}))
    ]
    origin_tables = make_local_origin_tables({"xa": ["fixed twice", "open", ""]})
    assert_same_rows(
        run("audit_fix_times", audit_reports=rows * 2, **origin_tables),
        [
            ("xa", "k", 0, 4, 0, 1, 1.0),
            ("xa", "k", 1, 3, 1, 0, 2 / 3),
            ("xa", "k", 2, 2, 1, 1, 1 / 3),
        ],
    )
