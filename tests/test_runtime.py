"""Tests for the shared directory and the limits on collecting data to the driver."""

import re
from pathlib import Path
from unittest.mock import Mock

import pytest

from tests.compare import get_query_plan
from webvane import runtime
from webvane.errors import WebvaneError
from webvane.files import Files


def mock_session_without_dir(master: str) -> Mock:
    session = Mock()
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = (
        session.conf.get.return_value
    ) = None
    return session


def test_scratch_dir_is_under_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in runtime.new_scratch_dir(
        spark, "anything"
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    with pytest.raises(WebvaneError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(mock_session_without_dir(master))


def test_local_mode_defaults_to_temporary_checkpoint_dir():
    session = mock_session_without_dir("local[4]")
    runtime.get_shared_dir(session)
    assert Path(session.sparkContext.setCheckpointDir.call_args.args[0]).is_dir()


def test_staging_keeps_size_estimates_from_compounding(spark):
    df = spark.range(1000)
    for _ in range(3):
        df = runtime.stage(df.join(df.toDF("id"), "id"))
    assert re.search(r"sizeInBytes=[\d.]+ (B|KiB)", get_query_plan(df, "cost"))


def test_alternating_stage_retains_only_last_two_results(spark):
    stage, df, staging_dirs = runtime.alternating_stage(spark), spark.range(3), set()
    for _ in range(5):
        df = stage(df.selectExpr("id + 1 AS id"))
        staging_dirs |= {Path(file).parent for file in df.inputFiles()}
    assert sorted(df.collect()) == [(5,), (6,), (7,)]
    assert len(staging_dirs) == 2


def test_replacing_file_does_not_affect_open_reader(spark, tmp_path):
    target = tmp_path / "report.csv"
    source = tmp_path / "fresh.csv"
    target.write_text("old figures")
    source.write_text("new")
    with target.open() as reader:
        Files(spark).copy(str(source), str(target))
        assert reader.read() == "old figures"
    assert target.read_text() == "new"


def test_collect_over_row_limit_raises_instead_of_truncating(spark, monkeypatch):
    monkeypatch.setattr(runtime, "MAX_COLLECTED_ROWS", 5)
    assert runtime.collect_distinct_values(spark.range(5), "id") == [0, 1, 2, 3, 4]
    with pytest.raises(WebvaneError, match="at most 5"):
        runtime.collect_distinct_values(spark.range(6), "id")


def test_run_in_parallel_preserves_order_and_propagates_exceptions(spark):
    assert runtime.run_in_parallel(
        lambda size: spark.range(size).count(), [3, 1, 2]
    ) == [3, 1, 2]
    with pytest.raises(ZeroDivisionError):
        runtime.run_in_parallel(lambda x: 1 / x, [1, 0])
