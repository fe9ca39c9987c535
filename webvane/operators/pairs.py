"""Co-occurrence counts for items in baskets, such as technologies on sites."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webvane.operators.grouping import aggregate_by, union_by_name
from webvane.operators.lookup import Lookup
from webvane.runtime import checkpoint

BLOCK_SIZE = 128


def with_pairs(itemsets: DataFrame, items: str) -> DataFrame:
    """Explode a sorted array column into `first` < `second` pairs. The arrays must be short."""
    remaining_items = F.slice(items, F.col("_place") + 2, F.size(items))
    exploded = itemsets.select("*", F.posexplode(items).alias("_place", "first"))
    return exploded.withColumn("second", F.explode(remaining_items)).drop("_place")


def find_frequent_pairs(
    basket_items: DataFrame, scope: Sequence[str], min_baskets: int
) -> DataFrame:
    """Return (scope, first, second, baskets, lift) for pairs in at least `min_baskets` baskets.

    The input has (scope, basket, item) rows and may contain duplicates. No self-join is needed:
    identical baskets are counted first and exploded once, and pairs are partially aggregated in the
    task that generates them.

    Baskets with more than BLOCK_SIZE items are split into blocks of about that size, so no task
    collects a whole large basket or pairs more than two blocks. Their infrequent items are pruned.
    """
    basket_keys = [*scope, "basket"]
    large_baskets = Lookup.of(
        basket_items.groupBy(*basket_keys)
        .agg(
            F.ceil(F.approx_count_distinct("item", rsd=0.2) / BLOCK_SIZE).alias(
                "blocks"
            )
        )
        .filter(F.col("blocks") > 1)
    )
    blocks = checkpoint(
        _distinct_blocks(large_baskets.join(basket_items, basket_keys, "left"), scope)
    )
    items = blocks.withColumn("item", F.explode("items")).drop("items")
    frequent_items = _find_frequent_items(blocks, items, scope, min_baskets)

    pair_dfs = [with_pairs(blocks.filter(F.col("basket").isNull()), "items")]
    if large_baskets.row_count:
        pruned = aggregate_by(
            frequent_items.join(items.dropna(subset="basket"), [*scope, "item"]),
            [*basket_keys, "blocks", "block", "baskets"],
            items=F.sort_array(F.collect_list("item")),
        )
        pruned = checkpoint(pruned)
        pair_dfs += [
            with_pairs(pruned, "items"),
            _cross_block_pairs(pruned, basket_keys),
        ]
    pairs = (
        union_by_name(pair_dfs)
        .groupBy(*scope, "first", "second")
        .agg(F.sum("baskets").alias("baskets"))
        .filter(F.col("baskets") >= min_baskets)
    )
    for side in ("first", "second"):
        item_support = frequent_items.named(
            *scope, side, f"{side}_baskets", f"{side}_share"
        )
        pairs = item_support.join(
            pairs, [*scope, side], keys_from=items.withColumnRenamed("item", side)
        )
    lift = F.col("baskets") / (F.col("first_share") * F.col("second_baskets"))
    return pairs.select(*scope, "first", "second", "baskets", lift.alias("lift"))


def count_cross_pairs(basket_items: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Return (scope, first, second, baskets), pairing each basket's first and second items.

    The input must be distinct, materialised (scope, basket, item, is_second) rows. Both sides of a
    basket are split into blocks of about BLOCK_SIZE, and each pair of blocks forms one tile of
    their Cartesian product. Identical tiles are counted first and exploded once.
    """
    basket_keys = [*scope, "basket"]
    is_second = F.col("is_second")
    sides = {"first": ~is_second, "second": is_second}
    block_counts = {
        f"{side}_blocks": F.ceil(F.count_if(on_side) / BLOCK_SIZE)
        for side, on_side in sides.items()
    }
    two_sided_baskets = Lookup.of(
        aggregate_by(basket_items, basket_keys, **block_counts).filter(
            F.least(*block_counts) > 0
        )
    )
    tiled_items = two_sided_baskets.join(basket_items, basket_keys)
    for (side, on_side), num_blocks in zip(sides.items(), map(F.col, block_counts)):
        item_block = F.array(F.pmod(F.xxhash64("item"), num_blocks))
        block_ids = F.when(on_side, item_block).otherwise(
            F.sequence(F.lit(0), num_blocks - 1)
        )
        tiled_items = tiled_items.withColumn(f"{side}_block", F.explode(block_ids))
    item_lists = {
        side: F.sort_array(F.collect_list(F.when(on_side, F.col("item"))))
        for side, on_side in sides.items()
    }
    tiles = aggregate_by(
        tiled_items, [*basket_keys, "first_block", "second_block"], **item_lists
    )
    num_partitions = basket_items.sparkSession.sparkContext.defaultParallelism
    return (
        tiles.groupBy(*scope, *sides)
        .count()
        .repartition(num_partitions, F.xxhash64(*sides))
        .withColumn("first", F.explode("first"))
        .withColumn("second", F.explode("second"))
        .groupBy(*scope, *sides)
        .agg(F.sum("count").alias("baskets"))
    )


def _distinct_blocks(basket_items: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Return each sorted `items` array and the number of `baskets` with exactly those items.

    `basket`, `blocks` and `block` are null unless the basket was split into blocks.
    """
    with_block = basket_items.withColumn("block", F.pmod(F.xxhash64("item"), "blocks"))
    keys = [*scope, "basket", "blocks", "block"]
    return (
        aggregate_by(with_block, keys, items=F.sort_array(F.collect_set("item")))
        .withColumn("basket", F.when(F.col("blocks").isNotNull(), F.col("basket")))
        .groupBy(*keys, "items")
        .agg(F.count("*").alias("baskets"))
    )


def _find_frequent_items(
    blocks: DataFrame, items: DataFrame, scope: Sequence[str], min_baskets: int
) -> Lookup:
    """Return (scope, item, holders, share) for items in at least `min_baskets` baskets."""
    unsplit_count = F.sum(
        F.when(F.col("basket").isNull(), F.col("baskets")).otherwise(0)
    )
    totals = blocks.groupBy(*scope).agg(
        (unsplit_count + F.count_distinct("basket")).alias("total")
    )
    counts = items.groupBy(*scope, "item").agg(F.sum("baskets").alias("holders"))
    return Lookup.of(
        Lookup.of(totals)
        .join(counts.filter(F.col("holders") >= min_baskets), scope, keys_from=blocks)
        .select(
            *scope,
            "item",
            "holders",
            (F.col("holders") / F.col("total")).alias("share"),
        )
    )


def _cross_block_pairs(blocks: DataFrame, basket_keys: Sequence[str]) -> DataFrame:
    """Generate pairs of items from different blocks, with a separate join key per block pair."""
    block = F.col("block")
    low_blocks = blocks.filter(block + 1 < F.col("blocks")).select(
        *basket_keys,
        block.alias("low"),
        F.explode(F.sequence(block + 1, F.col("blocks") - 1)).alias("high"),
        F.col("items").alias("low_items"),
    )
    high_blocks = blocks.filter(block > 0).select(
        *basket_keys,
        F.explode(F.sequence(F.lit(0), block - 1)).alias("low"),
        block.alias("high"),
        F.col("items").alias("high_items"),
    )
    join_keys = [*basket_keys, "low", "high"]
    # The input is tiny relative to the exploded pairs, so Spark must not size this stage by it.
    num_partitions = blocks.sparkSession.sparkContext.defaultParallelism
    return (
        low_blocks.join(high_blocks, join_keys)
        .repartition(num_partitions, F.xxhash64(*join_keys))
        .withColumn("one", F.explode("low_items"))
        .withColumn("other", F.explode("high_items"))
        .withColumn("first", F.least("one", "other"))
        .withColumn("second", F.greatest("one", "other"))
        .withColumn("baskets", F.lit(1))
    )
