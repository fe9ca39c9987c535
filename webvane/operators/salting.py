"""Salted shuffle joins that distribute the rows of a hot key across many tasks."""

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webvane.defaults import SEED

HOT_KEY_ROWS = 1024
MAX_LANES = 1024
MAX_HOT_KEYS = 500
PROBE_SHARE = 0.02


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    left_keys: DataFrame,
) -> DataFrame:
    """Run an inner or left join, salting hot keys to mitigate skew.

    `left_keys` is a cheap-to-scan DataFrame with approximately the same join keys as `left`.

    Rows of a hot key are salted on the skewed side and replicated for every salt value on the
    other. A left join only salts the left side, since a replicated left row could be emitted as
    unmatched even though it has a match under another salt value.
    """
    hash_col, left_salt_col, right_salt_col = (
        f"_{name}_{uuid.uuid4().hex}" for name in ("hash", "lane", "right_lane")
    )
    left, right = (side.withColumn(hash_col, F.hash(*keys)) for side in (left, right))
    right_salt_counts = _estimate_salt_counts(right, keys) if how == "inner" else {}
    salt_cols = []
    if left_salt_counts := _estimate_salt_counts(left_keys, keys):
        left, right = _salt_and_replicate(
            left, right, left_salt_col, _salt_count(hash_col, left_salt_counts)
        )
        salt_cols.append(left_salt_col)
    if right_salt_counts:
        right, left = _salt_and_replicate(
            right, left, right_salt_col, _salt_count(hash_col, right_salt_counts)
        )
        salt_cols.append(right_salt_col)
    return left.join(right, [hash_col, *keys, *salt_cols], how).drop(
        hash_col, *salt_cols
    )


def _estimate_salt_counts(rows: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Map each hot key's hash to a salt count, estimated by sampling only the key columns.

    The estimate affects row distribution, never the join result. A key that misses the cutoff has
    at most about 1 / MAX_HOT_KEYS of the rows, and is left to Spark's own skew handling.
    """
    key_counts = (
        rows.select(*keys).sample(PROBE_SHARE, SEED).groupBy(F.hash(*keys)).count()
    )
    hot_keys = key_counts.filter(F.col("count") >= HOT_KEY_ROWS * PROBE_SHARE).orderBy(
        F.desc("count")
    )
    return {
        key_hash: min(count, MAX_LANES)
        for key_hash, count in hot_keys.take(MAX_HOT_KEYS)
    }


def _salt_count(hash_col: str, salt_counts: dict[int, int]) -> Column:
    counts_by_hash = F.from_json(F.lit(json.dumps(salt_counts)), "map<string, int>")
    key_hash = F.col(hash_col)
    return F.when(
        key_hash.isin(list(salt_counts)), counts_by_hash[key_hash.cast("string")]
    ).otherwise(1)


def _salt_and_replicate(
    skewed: DataFrame, repeated: DataFrame, salt_col: str, count: Column
) -> tuple[DataFrame, DataFrame]:
    """Assign each `skewed` row one of `count` salt values, and replicate `repeated` for each value.

    The salt is derived from the row's position after sorting its partition by content. Unlike a row
    hash, this spreads out exact duplicates. Unlike a random number or arrival order, it is
    deterministic across task retries.
    """
    row_hash = F.when(count > 1, F.xxhash64(F.to_json(F.struct("*"))))
    sorted_df = skewed.withColumn(salt_col, row_hash).sortWithinPartitions(salt_col)
    return (
        sorted_df.withColumn(
            salt_col, F.pmod(F.hash(F.monotonically_increasing_id()), count)
        ),
        repeated.withColumn(salt_col, F.explode(F.sequence(F.lit(0), count - 1))),
    )
