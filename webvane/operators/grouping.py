"""Helpers for grouping by URL keys in sort-based operations.

Spark sorts the input to windows, sort-merge joins, and aggregates that hold a set, struct or string.
The sort compares an eight-byte prefix of the first key and only compares full rows on a tie.
URLs share a common prefix, so every comparison would tie; prepending a hash to the keys avoids that.
"""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

KEY_HASH = "_key_hash"


def with_key_hash(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add KEY_HASH for use as the leading key in steps that share a partitioning."""
    return rows.withColumn(KEY_HASH, F.hash(*keys))


def aggregate_by(
    rows: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Group by `keys` and compute `aggregates`, with partial aggregation before the shuffle."""
    agg_exprs = (aggregate.alias(name) for name, aggregate in aggregates.items())
    return (
        with_key_hash(rows, keys)
        .groupBy(KEY_HASH, *keys)
        .agg(*agg_exprs)
        .drop(KEY_HASH)
    )


def window_by(*keys: Column | str) -> WindowSpec:
    """Return a window partitioned by `keys`. The number of rows per key should already be bounded."""
    return Window.partitionBy(F.hash(*keys), *keys)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union `dfs` by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
