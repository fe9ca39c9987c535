"""Query plan tests for scans and shuffles, which determine job cost on large tables."""

import re
from pathlib import Path

import pytest

from tests.compare import get_query_plan
from tests.tables import MONTH, SNAPSHOT, make_local_origin_tables, write_tables
from webvane.jobs import JOBS, JOBS_BY_AREA
from webvane.origins import get_local_origin_history
from webvane.sources.latest import get_latest_crawl_date

# Job name -> (large table, expected partition filter text, column that must be pruned).
EXPECTED_SCANS = {
    "category_scores_monthly": ("audit_reports", "01_mobile", None),
    "audit_pass_counts": ("audit_reports", "= 2019_12_01_mobile", None),
    "page_weight_monthly": ("summary_pages", "2019_", "bytes_js"),
    "resource_weight_by_technology": ("summary_pages", "01_mobile", "loaded_at"),
    "connection_types_monthly": ("country_histograms", "= xa", "fcp_bins"),
    "technologies_used": ("page_technologies", "= 2019_12_01_mobile", "info"),
    "api_adoption": ("response_bodies", "= 2019_12_01_mobile", "url"),
    "crawl_coverage": ("response_bodies", "= 2019_12_01_mobile", "body"),
    "snapshot_inventory": ("audit_reports", "", "report"),
    "frequent_response_urls": ("response_bodies", "", "body"),
}


@pytest.mark.parametrize("name", EXPECTED_SCANS)
def test_table_is_scanned_once_with_partition_and_column_pruning(spark, odd_dir, name):
    table, partition_filter, pruned_column = EXPECTED_SCANS[name]
    nodes = get_query_plan(JOBS[name](spark, odd_dir), "formatted").split("\n\n")
    (scan,) = (node for node in nodes if f"/{table}.parquet" in node)
    details = dict(re.findall(r"^(\w+): (.*)$", scan, re.MULTILINE))
    assert partition_filter in details.get("PartitionFilters", "")
    assert f"{pruned_column}:" not in details["ReadSchema"]


@pytest.mark.parametrize(
    "job", JOBS_BY_AREA["Standard reports"], ids=lambda job: job.__name__
)
def test_reports_on_a_small_origin_set_shuffle_only_aggregates(spark, odd_dir, job):
    if job is JOBS["report_on_stored_set"]:
        JOBS["local_origins"](spark, odd_dir)
    plan = get_query_plan(result_df := job(spark, odd_dir))
    assert set(re.findall(r"\w+Join|CartesianProduct|\w*Python\w*", plan)) == {
        "BroadcastHashJoin"
    }
    shuffle_inputs = re.findall(r" Exchange .*\n\W*(\w+)", plan)
    if "month" in result_df.columns:
        # A trend report's final shuffle moves the result to a single partition for sorting.
        assert re.search(r" Exchange (\w+)", plan)[1] == "SinglePartition"
        del shuffle_inputs[0]
    assert shuffle_inputs and all(node.endswith("Aggregate") for node in shuffle_inputs)


@pytest.mark.parametrize(
    "name",
    [
        "category_scores_by_technology",
        "audit_pass_counts",
        "audit_pass_trends",
        "audit_score_impact",
        "pwa_readiness_funnel",
        "sampled_category_scores",
        "source_faults",
    ],
)
def test_report_json_is_parsed_once(spark, odd_dir, name):
    assert get_query_plan(JOBS[name](spark, odd_dir)).count("from_json(") == 1


@pytest.mark.parametrize(
    "name", ["category_scores_by_technology", "audit_passes_by_technology"]
)
def test_reports_are_parsed_after_semi_join_and_before_segment_join(
    spark, odd_dir, name
):
    operators = re.findall(
        r"Inner|LeftSemi|from_json", get_query_plan(JOBS[name](spark, odd_dir))
    )
    assert operators == ["Inner", "from_json", "LeftSemi"]


def test_visits_are_aggregated_by_origin_before_join(spark, odd_dir):
    plan = get_query_plan(get_local_origin_history(spark, odd_dir))
    assert plan.index("Join") < plan.index("Aggregate")


def test_histograms_are_shuffled_once_before_bins_are_exploded(spark, odd_dir):
    plan = get_query_plan(JOBS["origin_fcp_p75"](spark, odd_dir))
    assert re.findall(r"Window|Generate|Exchange", plan) == [
        "Window",
        "Generate",
        "Exchange",
    ]


def test_ranking_technologies_shuffles_sites_once_and_reads_audited_snapshots_only(
    spark, odd_dir, without_broadcasts, monkeypatch
):
    df_class = type(spark.range(0))
    checkpoint_plans = []
    original_checkpoint = df_class.checkpoint

    def checkpoint_spy(df):
        checkpoint_plans.append(get_query_plan(df))
        return original_checkpoint(df)

    monkeypatch.setattr(df_class, "checkpoint", checkpoint_spy)
    result_df = JOBS["technology_score_significance"](spark, odd_dir)
    plans = "".join([*checkpoint_plans, get_query_plan(result_df)])
    assert len(re.findall(r"Exchange .*site#", plans)) == 1
    assert re.search(r"PartitionFilters: \[[^]]*table_suffix#\d+ IN.*app:string", plans)


def test_fix_times_shuffle_parsed_reports_before_aggregating_histories(spark, odd_dir):
    result_df = JOBS["audit_fix_times"](spark, odd_dir)
    operators = re.findall(
        r"ObjectHashAggregate|explode|Exchange|from_json", get_query_plan(result_df)
    )
    history_operators = operators[
        operators.index("ObjectHashAggregate") : operators.index("from_json")
    ]
    assert history_operators == [
        "ObjectHashAggregate",
        "ObjectHashAggregate",
        "explode",
        "Exchange",
    ]
    nodes = get_query_plan(result_df, "formatted").split("\n\n")
    assert not any(
        re.search(r"\b(report|audits)#", node) for node in nodes if ") Exchange" in node
    )


def test_heaviest_pages_use_partial_window_group_limit(spark, odd_dir):
    plan = get_query_plan(JOBS["heaviest_local_pages"](spark, odd_dir))
    assert re.search("WindowGroupLimit.*Partial", plan)


def test_latest_crawl_date_does_not_read_older_partitions(spark, tmp_path):
    data_dir = write_tables(tmp_path, partitioned=True, audit_reports=[("u", SNAPSHOT)])
    table_dir = Path(data_dir, "audit_reports.parquet")
    (table_dir / "table_suffix=2020_01_01_mobile").mkdir()
    (table_dir / "table_suffix=2019_01_01_mobile").mkdir()
    (table_dir / "table_suffix=2019_01_01_mobile" / "old.parquet").write_text(
        "made up, not Parquet"
    )
    assert get_latest_crawl_date(spark, data_dir) == "2019_12_01"


def test_latest_month_per_country_is_derived_from_partition_dirs(spark, tmp_path):
    tables = {
        "audit_reports": [("u", SNAPSHOT)],
        **make_local_origin_tables({"xa": ["a"]}),
    }
    data_dir = write_tables(tmp_path, partitioned=True, **tables)
    table_dir = Path(data_dir, "country_histograms.parquet")
    (table_dir / "yyyymm=202001" / "country=xa").mkdir(parents=True)
    (table_dir / "yyyymm=201901" / "country=xb").mkdir(parents=True)
    (table_dir / "yyyymm=201901" / "country=xb" / "old.parquet").write_text(
        "made up, not Parquet"
    )
    actual = JOBS["latest_snapshots"](spark, data_dir).collect()
    assert actual == [("xa", MONTH, "2019_12_01"), ("xb", "201901", "2019_12_01")]
