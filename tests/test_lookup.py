"""Test lookup joins, which choose between broadcasting and salting based on measured size."""

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, get_query_plan
from tests.tables import make_df
from webvane.operators.lookup import BROADCAST_BYTES_SETTING, Lookup
from webvane.runtime import session_settings

LOOKUP_ROWS = [("hot", "a"), ("hot", "b"), ("4", "c"), ("absent", "d"), (None, "e")]


@pytest.fixture
def facts(spark):
    """Return one partition: a third of the rows are `hot` duplicates and some have null keys."""
    is_hot = F.col("id") % 3 == 0
    key = F.when(is_hot, "hot").when(F.col("id") % 10 != 1, F.col("id").cast("string"))
    return spark.range(6000, numPartitions=1).select(
        key.alias("key"), F.lit("bulk").alias("text")
    )


@pytest.fixture
def partners(spark):
    return Lookup.of(make_df(spark, LOOKUP_ROWS, "key string, tag string"))


@pytest.mark.parametrize("limit", ["-1", "1000000"])
@pytest.mark.parametrize("how", ["inner", "left"])
def test_broadcast_and_salted_joins_match_plain_join(
    spark, facts, partners, how, limit
):
    with session_settings(spark, {BROADCAST_BYTES_SETTING: limit}):
        assert_same_rows(
            partners.join(facts, "key", how), facts.join(partners.rows, "key", how)
        )


def test_lookup_is_broadcast_only_within_threshold(spark, facts, partners):
    assert partners.row_count == len(LOOKUP_ROWS)
    for threshold, is_salted in (partners.size_bytes, False), (
        partners.size_bytes - 1,
        True,
    ):
        with session_settings(spark, {BROADCAST_BYTES_SETTING: str(threshold)}):
            assert ("_lane" in get_query_plan(partners.join(facts, "key"))) == is_salted


def test_size_estimate_accounts_for_long_values(spark):
    df = make_df(spark, [("k", ["x" * 50_000] * 2)], "key string, texts array<string>")
    assert Lookup.of(df).size_bytes == Lookup.of_stored(df).size_bytes > 100_000


@pytest.mark.parametrize("hot_side", ["facts", "lookup"])
def test_hot_key_is_spread_across_partitions(
    spark, facts, partners, without_broadcasts, hot_side
):
    if hot_side == "lookup":
        facts, partners = partners.rows, Lookup.of(facts)
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = partners.join(facts, "key").select(
            "tag", F.spark_partition_id().alias("task")
        )
        partition_sizes = [
            size
            for _, size in joined_df.filter("tag = 'a'")
            .groupBy("task")
            .count()
            .collect()
        ]
    assert sum(partition_sizes) == 2000
    assert max(partition_sizes) < 2000 / 3


def test_skew_on_both_sides_returns_each_pair_once(spark, without_broadcasts):
    lookup_df, facts_df = (
        spark.range(2000).toDF(name).withColumn("key", F.lit(1)) for name in "ab"
    )
    pairs_df = Lookup.of(lookup_df).join(facts_df, "key")
    assert (
        tuple(pairs_df.agg(F.count("*"), F.count_distinct("a", "b")).first())
        == (2000**2,) * 2
    )


def test_large_text_column_is_pruned_before_shuffle(
    facts, partners, without_broadcasts
):
    large_text_df = facts.withColumn("text", F.repeat("key", 100)).checkpoint()
    joined_df = partners.join(
        large_text_df, "key", narrow=lambda df: df.withColumn("n", F.length("text"))
    )
    plan_nodes = get_query_plan(joined_df.select("tag", "n"), "formatted").split("\n\n")
    shuffles = [node for node in plan_nodes if ") Exchange" in node]
    assert shuffles and not any("text#" in node for node in shuffles)


def test_join_handles_empty_inputs(facts, partners, without_broadcasts):
    empty_lookup = Lookup.of(partners.rows.limit(0))
    assert (empty_lookup.row_count, empty_lookup.size_bytes) == (0, 0)
    assert empty_lookup.join(facts, "key", "left").count() == 6000
    assert partners.join(facts.limit(0), "key").isEmpty()
