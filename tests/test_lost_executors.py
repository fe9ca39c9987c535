"""Test that jobs recover from executor loss, which drops all shuffle output and cached blocks."""

import pytest

from tests.compare import assert_matches_sql
from tests.losses import simulate_executor_loss, repeated_losses
from webvane.jobs import JOBS
from webvane.plain_sql import build_job_sql


@pytest.mark.parametrize(
    "name",
    [
        "origin_link_rank",
        "site_owner_groups",
        "resolve_site_moves",
        "country_category_scores",
        "technology_stacks",
        "stream_score_weight_join",
    ],
)
def test_results_are_correct_after_executor_loss(
    spark, odd_dir, without_broadcasts, name
):
    with repeated_losses(spark):
        result_df = JOBS[name](spark, odd_dir)
        simulate_executor_loss(spark)
        assert_matches_sql(result_df, odd_dir, build_job_sql(JOBS[name]))
