"""Compare sketches and samples with exact results on groups large enough to be approximated."""

import math
import os
import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import product
from pathlib import Path
from statistics import mean

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, query_sql_rows
from tests.tables import (
    SNAPSHOT,
    add_file,
    make_local_origin_tables,
    make_page_test,
    make_audit_report,
    make_visit,
    write_tables,
)
from webvane.analysis.audits.scores import sampled_category_scores
from webvane.analysis.coverage.distinct_origins import (
    approx_distinct_origins,
    estimate_distinct_origins,
)
from webvane.analysis.responses.usage import frequent_response_urls
from webvane.analysis.weights import distribution
from webvane.reports.country import page_weight_monthly
from webvane.reports.measures import WEIGHT_LEVELS
from webvane.runtime import session_settings

HOME = "https://a.example"


def write_multi_file_table(folder, name: str, rows: list, **other_tables) -> str:
    """Split a table across files so that sketches from different tasks must be merged."""
    data_dir = write_tables(folder, **other_tables)
    rows_per_file = math.ceil(len(rows) / 5)
    for start in range(0, len(rows), rows_per_file):
        add_file(data_dir, name, rows[start : start + rows_per_file])
    return data_dir


def rank_error(sorted_values: list, value: float, rank: float) -> float:
    """Return the distance from `rank` to the nearest rank of `value` in `sorted_values`."""
    min_rank = bisect_left(sorted_values, value) + 1
    max_rank = bisect_right(sorted_values, value)
    assert min_rank <= max_rank, f"{value} is none of the values"
    return max(min_rank - rank, rank - max_rank, 0)


@pytest.fixture(scope="module")
def sizes() -> dict[str, list[int]]:
    rng = random.Random(5)
    return {
        SNAPSHOT: sorted(
            [-1, 0, 2**33, *(int(rng.lognormvariate(13, 1)) for _ in range(30_000))]
        ),
        "2019_11_01_mobile": sorted(
            rng.choice([1024, 1024, 10**6]) for _ in range(9000)
        ),
        "2019_07_01_mobile": [5, 700],
        "2019_01_01_mobile": [3],
    }


@pytest.fixture(scope="module")
def weights_dir(tmp_path_factory, sizes) -> str:
    page_tests = [
        (snapshot, size)
        for snapshot, values in sizes.items()
        for size in [*values, None]
    ]
    rows = [
        make_page_test(page_id, f"{HOME}/", size, table_suffix=snapshot)
        for page_id, (snapshot, size) in enumerate(
            [*page_tests, ("2019_12_01_desktop", None)]
        )
    ]
    folder = tmp_path_factory.mktemp("weights")
    return write_multi_file_table(
        folder, "summary_pages", rows, **make_local_origin_tables({"xa": [HOME]})
    )


def test_quantile_curves(spark, weights_dir, sizes):
    rows = sorted(distribution.page_weight_quantile_curve(spark, weights_dir).collect())
    assert [row[:2] for row in rows] == list(product(sorted(sizes), range(1, 102)))
    for snapshot, values in sizes.items():
        curve = [row.weight * 1024 for row in rows if row.table_suffix == snapshot]
        assert curve == sorted(curve) and (curve[0], curve[-1]) == (
            values[0],
            values[-1],
        )
        for percentile, size in enumerate(curve):
            assert (
                rank_error(values, size, len(values) * percentile / 100)
                <= 1 + len(values) / 500
            )
    assert all(row.pages == len(sizes[row.table_suffix]) for row in rows)


def test_published_percentiles(spark, weights_dir, sizes):
    rows = page_weight_monthly(spark, weights_dir).collect()
    assert len(rows) == len(sizes) * len(WEIGHT_LEVELS)
    for month, percentile, weight in rows:
        values = sizes[f"2019_{month}"]
        rank = WEIGHT_LEVELS[percentile] * len(values)
        assert rank_error(values, weight * 1024, rank) <= 1 + len(values) / 500


def test_quarterly_percentiles_from_stored_sketches(spark, weights_dir, sizes):
    quarter_sizes = defaultdict(list)
    for snapshot, values in sizes.items():
        quarter_sizes[f"2019Q{(int(snapshot[5:7]) + 2) // 3}"] += [
            size for size in values if size > 0
        ]
    rows = distribution.mergeable_weight_percentiles(spark, weights_dir).collect()
    assert {row[:3] for row in rows} == {
        ("xa", quarter, len(values)) for quarter, values in quarter_sizes.items()
    }
    for row, (column, quantile) in product(
        rows, distribution.QUARTERLY_QUANTILES.items()
    ):
        values = sorted(quarter_sizes[row.quarter])
        assert rank_error(
            values, row[column] * 1024, math.ceil(quantile * len(values))
        ) <= 0.02 * len(values)
    assert (
        spark.table("general.weight_sketches").agg(F.max(F.length("sketch"))).first()[0]
        < 30_000
    )


def test_distinct_origins_from_stored_sketches(spark, tmp_path):
    id_ranges = {("xa", "201911"): (0, 20_000), ("xa", "201912"): (5000, 30_000)}
    id_ranges |= {("xb", "201912"): (29_998, 30_003), ("xc", "201910"): (7, 8)}
    visits = [
        make_visit(f"o{i}", *key)
        for key, bounds in id_ranges.items()
        for i in range(*bounds)
    ]
    visits += [make_visit("o1", "xa", "201911")] * 3000 + [
        make_visit("", "xc", "201910")
    ]
    origins_by_group = defaultdict(list)
    for row in visits:
        for key in product([row["country"], "all"], [row["yyyymm"], "all"]):
            origins_by_group[key].append(row["origin"])

    data_dir = write_multi_file_table(tmp_path, "country_histograms", visits)
    rows = approx_distinct_origins(spark, data_dir).collect()
    assert_same_rows(
        [row[:3] for row in rows],
        [(*key, len(origins)) for key, origins in origins_by_group.items()],
    )
    for country, month, _, estimate in rows:
        assert estimate == pytest.approx(
            len(set(origins_by_group[country, month])), rel=0.05, abs=2
        )
    assert estimate_distinct_origins(
        spark.table("general.origin_sketches")
    ).count() == len(rows)


@pytest.mark.parametrize(
    "job, summarised, total",
    [
        (
            approx_distinct_origins,
            "country_histograms.parquet/yyyymm=201911",
            ("all", "all", 4, 2),
        ),
        (
            distribution.mergeable_weight_percentiles,
            "summary_pages.parquet/table_suffix=2019_11_01_mobile",
            ("xa", "2019Q4", 4, 1.0, 4.0, 4.0),
        ),
    ],
)
def test_incremental_refresh_skips_unchanged_snapshots(
    spark, tmp_path, job, summarised, total
):
    data_dir = str(tmp_path / "data")
    warehouse_dir = str(tmp_path / "tables")

    def append_batch(month: str, snapshot: str, size: int, origins: list[str]) -> None:
        page_tests = [make_page_test(size, f"{HOME}/", size, table_suffix=snapshot)]
        for name, rows in {
            "summary_pages": page_tests,
            **make_local_origin_tables({"xa": origins}, month),
        }.items():
            add_file(data_dir, name, rows, partitioned=True)

    append_batch("201910", "2019_10_01_mobile", 1024, [HOME])
    append_batch("201911", "2019_11_01_mobile", 1024, [HOME])
    append_batch("201912", SNAPSHOT, 4096, [HOME])
    job(spark, data_dir, warehouse_dir=warehouse_dir).collect()
    # Corrupt the file but keep its size and mtime: it looks unchanged, and any read would fail.
    (processed_file,) = Path(data_dir, summarised).rglob("*.parquet")
    original_stat = processed_file.stat()
    processed_file.write_bytes(b"x" * original_stat.st_size)
    os.utime(processed_file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    append_batch("201910", "2019_10_01_mobile", 4096, ["https://late.example"])
    for _ in range(2):
        assert (
            total
            in job(
                spark, data_dir, incremental=True, warehouse_dir=warehouse_dir
            ).collect()
        )


def test_finds_frequent_resources_in_long_tailed_data(spark, tmp_path):
    rng = random.Random(6)
    resources = [f"https://cdn.example/{i}.js" for i in range(40_000)]
    for count in range(20, 200, 9):
        resources += [f"https://cdn.example/S{count}"] * count
    resources += ["https://poll.example/"] * 20_000 + [""] * 300
    rng.shuffle(resources)
    rows = [
        ("p", SNAPSHOT, url + rng.choice(["", "?a#b", "#a?b"])) for url in resources
    ]
    rows += [
        ("p", SNAPSHOT, None),
        (None, "2019_11_01_mobile", "lone"),
        ("p", "2019_10_01_mobile"),
    ]

    result_df = frequent_response_urls(
        spark, write_multi_file_table(tmp_path, "response_bodies", rows)
    )
    singleton_row, *frequent_rows = sorted(result_df.collect())
    assert singleton_row == ("2019_11_01_mobile", "lone", 1, 1)
    counts, total = Counter(resources), len(resources)
    estimates = {row.resource: row.responses for row in frequent_rows}
    assert len(estimates) == len(frequent_rows) and {
        row.total for row in frequent_rows
    } == {total}
    assert {url for url, count in counts.items() if count >= total / 500} <= set(
        estimates
    )
    for resource, estimate in estimates.items():
        assert counts[resource] >= total / 1000 >= abs(estimate - counts[resource])


def test_sampling_is_uniform_and_deterministic_with_duplicates(spark, tmp_path):
    scores = [0.1] * 3000 + [i / 5000 for i in range(5000)]
    rows = [("same", SNAPSHOT, make_audit_report(score)) for score in scores] + [
        (None, SNAPSHOT, None)
    ] * 1000
    data_dir = write_multi_file_table(tmp_path, "audit_reports", rows)
    sample = sampled_category_scores(spark, data_dir).collect()
    assert [(row.reports, row.sampled) for row in sample] == [(9000, 1000)] * 5
    assert sample[0].mean_score == pytest.approx(100 * mean(scores), abs=3)

    with session_settings(spark, {"spark.sql.files.minPartitionNum": "1"}):
        assert_same_rows(sampled_category_scores(spark, data_dir), sample)
    reseeded_df = sampled_category_scores(spark, data_dir, seed=1)
    assert reseeded_df.first().mean_score != sample[0].mean_score


def test_sampling_all_rows_is_exact(spark, odd_dir):
    expected_sql = """
        SELECT table_suffix, key, count(*), count(*), 100 * avg(score)
        FROM report_categories GROUP BY ALL
    """
    assert_same_rows(
        sampled_category_scores(spark, odd_dir), query_sql_rows(odd_dir, expected_sql)
    )


@pytest.mark.parametrize(
    "job",
    [
        approx_distinct_origins,
        frequent_response_urls,
        sampled_category_scores,
        distribution.page_weight_quantile_curve,
        distribution.mergeable_weight_percentiles,
    ],
)
def test_empty_tables_return_no_estimates(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []
