"""Aggregation over high-cardinality keys, a few of which may be hot.

Spark partially aggregates each input split before the shuffle. When groups are small, this holds
most of the split in memory and barely reduces the data. It is cheaper to repartition first and
reuse that partitioning for all steps that share the key.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webvane.defaults import SEED
from webvane.operators.salting import MAX_HOT_KEYS, PROBE_SHARE

HOT_SHARE_OF_TASK = 0.25


def repartition_and_reduce(
    rows: DataFrame,
    keys: Sequence[str],
    reduce_fn: Callable[[DataFrame], DataFrame],
    rows_per_task: int,
    weight: Column | None = None,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Repartition by `keys` and apply `reduce_fn`, whose grouping and window keys must include them.

    Rows are shuffled once into at least `spark.sql.shuffle.partitions` partitions, targeting
    `rows_per_task` rows each. Each row counts `weight` times. Rows with hot keys are read separately
    and skip the repartition, so they are partially aggregated within each split before any shuffle.

    Sizes are estimated in a pass over the key columns. The estimates affect only how rows are
    routed, never the result. If `rows` is expensive to compute, pass its source scan as `keys_from`.
    """
    key_source = rows if keys_from is None else keys_from
    total_size, hot_key_hashes = _estimate_size_and_hot_keys(
        key_source, keys, weight, rows_per_task * HOT_SHARE_OF_TASK
    )
    min_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = max(min_partitions, math.ceil(total_size / rows_per_task))
    if not hot_key_hashes:
        return reduce_fn(rows.repartition(num_partitions, *keys))
    is_hot = F.hash(*keys).isin(hot_key_hashes)
    repartitioned = rows.filter(~is_hot).repartition(num_partitions, *keys)
    return reduce_fn(repartitioned).unionByName(reduce_fn(rows.filter(is_hot)))


def _estimate_size_and_hot_keys(
    rows: DataFrame, keys: Sequence[str], weight: Column | None, hot_threshold: float
) -> tuple[float, list[int]]:
    """Return the estimated weighted row count (0 if below `hot_threshold`) and hot key hashes."""
    weight = F.lit(1) if weight is None else weight
    sizes = (
        rows.select(*keys, weight.alias("_weight"))
        .sample(PROBE_SHARE, SEED)
        .rollup(F.hash(*keys))
        .agg((F.sum("_weight") / PROBE_SHARE).alias("size"))
        .filter(F.col("size") >= hot_threshold)
    )
    size_by_hash = dict(sizes.orderBy(F.desc("size")).take(MAX_HOT_KEYS + 1))
    # Null keys hash to a non-null value, so None identifies the rollup's grand total.
    total_size = size_by_hash.pop(None, 0)
    return total_size, list(size_by_hash)
