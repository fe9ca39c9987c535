"""Tests for the median, rank, pair and change operators against brute-force results."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise, product
from statistics import median_low

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.tables import make_df
from webvane.operators import pairs
from webvane.operators.changes import detect_presence_changes
from webvane.operators.quantiles import exact_medians, with_count_below, with_rank
from webvane.runtime import session_settings


def test_exact_medians_for_groups_spanning_multiple_partitions(spark):
    rng = random.Random(1)
    rows = [("wide", rng.random(), rng.randint(1, 3)) for _ in range(3000)]
    rows += [("tied", rng.choice([0.5, 0.5, -1.0, 2.0]), 1) for _ in range(1000)]
    rows += [
        ("one", 7.0, 1),
        ("two", 2.0, 1),
        ("two", 1.0, 1),
        (None, 3.0, 2),
        ("none", None, 1),
    ]
    values_by_group = defaultdict(list)
    for group, value, weight in rows:
        if value is not None:
            values_by_group[group] += [value] * weight

    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        actual = exact_medians(
            make_df(spark, rows, "name string, value double, weight int"),
            ["name"],
            "value",
            weight=F.col("weight"),
            sums={"total": F.col("value") * F.col("weight")},
        ).collect()
    assert_same_rows(
        actual,
        [
            (group, median_low(values), len(values), sum(values))
            for group, values in values_by_group.items()
        ],
    )


def test_with_rank_assigns_same_rank_to_ties(spark):
    rows = [("a", 9), ("a", 9), ("a", 4), ("a", 1), ("a", 1), ("b", 2)]
    ranked_df = with_rank(make_df(spark, rows, "name string, n int"), "name", "n")
    assert_same_rows(
        ranked_df, [(*row, rank) for row, rank in zip(rows, [1, 1, 3, 4, 4, 1])]
    )


def test_with_count_below_accumulates_across_partitions(spark):
    rows = [(group, value, value % 3 + 1) for group in "ab" for value in range(200)]
    counts_df = make_df(spark, rows, "group string, value int, n bigint")
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        actual = with_count_below(counts_df, ["group"], "value", "n").collect()
    assert_same_rows(
        actual, [(*row, sum(n for *_, n in rows[: row[1]])) for row in rows]
    )


@pytest.mark.parametrize("block_size", [4, pairs.BLOCK_SIZE])
def test_frequent_pairs_are_independent_of_block_size(spark, monkeypatch, block_size):
    monkeypatch.setattr(pairs, "BLOCK_SIZE", block_size)
    rng = random.Random(2)
    baskets = {
        (scope, f"b{i}"): [
            f"i{rng.randrange(40)}" for _ in range(rng.choice([1, 2, 3, 30]))
        ]
        for scope in "st"
        for i in range(30)
    }
    baskets["s", "b0"] += [f"rare{i}" for i in range(25)]
    item_counts = Counter(
        (scope, item) for (scope, _), items in baskets.items() for item in set(items)
    )
    pair_counts = Counter(
        (scope, *pair)
        for (scope, _), items in baskets.items()
        for pair in combinations(sorted(set(items)), 2)
    )
    expected = [
        (
            scope,
            first,
            second,
            count,
            count * 30 / item_counts[scope, first] / item_counts[scope, second],
        )
        for (scope, first, second), count in pair_counts.items()
        if count >= 2
    ]
    rows = [(*basket, item) for basket, items in baskets.items() for item in items]
    basket_items_df = make_df(spark, rows, "scope string, basket string, item string")
    assert_same_rows(pairs.find_frequent_pairs(basket_items_df, ["scope"], 2), expected)


@pytest.mark.parametrize("block_size", [3, pairs.BLOCK_SIZE])
def test_cross_pair_counts_are_independent_of_block_size(
    spark, monkeypatch, block_size
):
    monkeypatch.setattr(pairs, "BLOCK_SIZE", block_size)
    rng = random.Random(3)
    sizes = [0, 1, 2, 20]
    baskets = [
        [rng.sample(range(25), rng.choice(sizes)) for _ in "ab"] for _ in range(30)
    ]
    rows = [
        ("s", basket_id, item, bool(side))
        for basket_id, sides in enumerate(baskets * 2)
        for side, items in enumerate(sides)
        for item in items
    ]
    pair_counts = Counter(pair for sides in baskets * 2 for pair in product(*sides))
    basket_items_df = make_df(
        spark, rows, "scope string, basket int, item int, is_second boolean"
    )
    expected = [("s", *pair, count) for pair, count in pair_counts.items()]
    assert_same_rows(pairs.count_cross_pairs(basket_items_df, ["scope"]), expected)


def test_presence_changes_skip_snapshots_where_page_was_not_observed(spark):
    rng = random.Random(3)
    snapshots_by_page = {
        page: sorted(rng.sample("12345678", rng.randint(0, 6))) for page in "pqrstuv"
    }
    detections = [
        tuple(map(rng.choice, ("pqrstuv", "12345678", "xyz"))) for _ in range(120)
    ]
    expected = [
        (page, item, (page, after, item) in detections, before, after)
        for page, snapshots in snapshots_by_page.items()
        for before, after in pairwise(snapshots)
        for item in "xyz"
        if ((page, before, item) in detections) != ((page, after, item) in detections)
    ]
    observations = [
        (page, snapshot)
        for page in snapshots_by_page
        for snapshot in snapshots_by_page[page]
    ]
    changes_df = detect_presence_changes(
        make_df(spark, detections, "page string, table_suffix string, item string"),
        make_df(spark, observations, "page string, table_suffix string"),
        "page",
        ["item"],
    )
    columns = ["page", "item", "added", "before.table_suffix", "after.table_suffix"]
    assert_same_rows(changes_df.select(*columns), expected)
