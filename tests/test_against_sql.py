"""Check that every job with a plain SQL equivalent returns the same columns and rows as its query."""

import pytest

from tests.compare import assert_matches_sql
from webvane.errors import NoSnapshotError
from webvane.jobs import JOBS
from webvane.operators import salting
from webvane.plain_sql import has_sql, build_job_sql

JOBS_WITH_SQL = [name for name, job in JOBS.items() if has_sql(job)]
LOW_SKEW_THRESHOLDS = {
    "PROBE_SHARE": 1.0,
    "HOT_KEY_ROWS": 2,
    "MAX_HOT_KEYS": 3,
    "MAX_LANES": 4,
}
JOBS_REQUIRING_SNAPSHOT = [
    "build_origin_sets",
    "latest_snapshots",
    "origin_appearances",
    "local_origins",
    "shared_origins",
    "technology_origins",
    "refresh_and_publish",
]


def assert_job_matches_sql(spark, job_name: str, data_dir: str) -> None:
    assert_matches_sql(
        JOBS[job_name](spark, data_dir), data_dir, build_job_sql(JOBS[job_name])
    )


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_sample_tables(spark, sample_dir, name):
    assert_job_matches_sql(spark, name, sample_dir)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_edge_cases_with_salted_joins(
    spark, odd_dir, without_broadcasts, monkeypatch, name
):
    for setting, value in LOW_SKEW_THRESHOLDS.items():
        monkeypatch.setattr(salting, setting, value)
    assert_job_matches_sql(spark, name, odd_dir)


@pytest.mark.parametrize(
    "name", [name for name in JOBS_WITH_SQL if name not in JOBS_REQUIRING_SNAPSHOT]
)
def test_matches_sql_on_empty_tables(spark, empty_dir, name):
    assert_job_matches_sql(spark, name, empty_dir)


@pytest.mark.parametrize("name", JOBS_REQUIRING_SNAPSHOT)
def test_jobs_requiring_snapshot_raise_on_empty_tables(spark, empty_dir, name):
    with pytest.raises(NoSnapshotError, match="country_histograms"):
        JOBS[name](spark, empty_dir)
