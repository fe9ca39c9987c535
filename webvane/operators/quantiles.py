"""Quantiles and ranks of groups that are too large to sort in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from webvane.functions.columns import as_column
from webvane.runtime import checkpoint

# The rank error is at most n / ACCURACY. Spark's default of 10,000 makes the quantile sketches
# five times larger, and a group's final task has to merge one sketch per input split.
ACCURACY = 2000


def approximate_quantile(
    value: Column | str, probabilities: float | Sequence[float]
) -> Column:
    """Return approximate quantiles, using sketches that are merged before the shuffle.

    Each quantile is one of the group's non-null values.
    """
    return F.percentile_approx(value, probabilities, ACCURACY)


def exact_medians(
    rows: DataFrame,
    group_cols: Sequence[str],
    value: Column | str,
    weight: Column | None = None,
    sums: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return each group's non-null count `n`, `median` at rank ceil(n / 2), and any extra `sums`.

    Rows are counted per distinct value, and the counts are range-partitioned. Partition totals
    identify the range containing the median, and only that range is searched, so no task processes
    more than one partition of a group. Each row counts `weight` times.
    """
    sums = {"n": F.lit(1) if weight is None else weight, **(sums or {})}
    value_counts = (
        rows.withColumns({"_group": F.struct(*group_cols), "median": as_column(value)})
        .filter(F.col("median").isNotNull())
        .groupBy("_group", "median")
        .agg(*(F.sum(expr).alias(name) for name, expr in sums.items()))
    )
    ranges = checkpoint(
        value_counts.repartitionByRange("_group", "median").withColumn(
            "_range", F.spark_partition_id()
        )
    )

    group_window = Window.partitionBy("_group")
    range_offset = F.sum("n").over(group_window.orderBy("_range")) - F.col("n")
    median_rank = F.shiftright(F.sum("n").over(group_window) + 1, 1)
    median_ranges = (
        ranges.groupBy("_group", "_range")
        .agg(*(F.sum(name).alias(name) for name in sums))
        .withColumn("_rank", median_rank - range_offset)
        .withColumn(
            "_totals",
            F.struct(*(F.sum(name).over(group_window).alias(name) for name in sums)),
        )
        .filter(F.col("_rank").between(1, F.col("n")))
        .drop(*sums)
    )

    cumulative_count = F.sum("n").over(
        Window.partitionBy("_group", "_range").orderBy("median")
    )
    return (
        ranges.join(median_ranges, ["_group", "_range"])
        .withColumn("_beyond", cumulative_count - F.col("_rank"))
        .filter(F.col("_beyond").between(0, F.col("n") - 1))
        .select("_group.*", "median", "_totals.*")
    )


def with_count_below(
    value_counts: DataFrame, group_cols: Sequence[str], value_col: str, count_col: str
) -> DataFrame:
    """Add `below`, the sum of `count_col` over all smaller values in the group.

    The input must have one row per group and value, with no nulls. Values are range-partitioned,
    and each partition computes its own running sum, offset by the total of the preceding ones.
    """
    range_keys = [*group_cols, "_range"]
    ranges = checkpoint(
        value_counts.repartitionByRange(*group_cols, value_col).withColumn(
            "_range", F.spark_partition_id()
        )
    )

    def sum_preceding(partition_cols: Sequence[str], order_col: str) -> Column:
        return F.sum(count_col).over(
            Window.partitionBy(*partition_cols).orderBy(order_col)
        ) - F.col(count_col)

    totals = ranges.groupBy(*range_keys).agg(F.sum(count_col).alias(count_col))
    offsets = totals.select(
        *range_keys, sum_preceding(group_cols, "_range").alias("_start")
    )
    count_below = F.col("_start") + sum_preceding(range_keys, value_col)
    return ranges.join(offsets, range_keys).select(
        *value_counts.columns, count_below.alias("below")
    )


def with_rank(rows: DataFrame, group_col: str, count_col: str) -> DataFrame:
    """Add the rank as `position`: 1 plus the number of rows in the group with a greater count.

    Only the distinct counts are sorted. Counts that sum to N have at most sqrt(2N) distinct
    values, however long-tailed the distribution is.
    """
    rank_window = Window.partitionBy(group_col).orderBy(F.desc(count_col))
    rank = F.sum("_tied").over(rank_window) - F.col("_tied") + 1
    ranks = (
        rows.groupBy(group_col, count_col)
        .agg(F.count("*").alias("_tied"))
        .select(group_col, count_col, rank.cast("int").alias("position"))
    )
    return rows.join(ranks, [group_col, count_col])
