"""Approximate distinct origin counts from stored HyperLogLog sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webvane.defaults import COMMON_NAMESPACE
from webvane.functions.columns import subtotal_label
from webvane.sinks.warehouse import Warehouse

SKETCHES_TABLE = "origin_sketches"

# 2^14 registers take at most 16 kB and give a standard error of 0.8%.
HLL_LG_CONFIG_K = 14


def approx_distinct_origins(
    spark: SparkSession,
    data_dir: str,
    *,
    incremental: bool = False,
    common_namespace: str = COMMON_NAMESPACE,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Estimate distinct origins in the field data by country and month, with subtotals and a total.

    Distinct counts are not additive, but HyperLogLog sketches can be merged. All estimates come
    from one stored sketch per country and month. An `incremental` run only recomputes months with
    new files.
    """

    def build_sketches(histograms: DataFrame) -> DataFrame:
        return histograms.groupBy("country", F.col("yyyymm").alias("month")).agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg("origin", HLL_LG_CONFIG_K).alias("sketch"),
        )

    stored_sketches = Warehouse(spark, warehouse_dir).refresh(
        common_namespace,
        SKETCHES_TABLE,
        build_sketches,
        snapshot_column="month",
        source=(data_dir, "country_histograms"),
        incremental=incremental,
    )
    return estimate_distinct_origins(stored_sketches)


def estimate_distinct_origins(sketches: DataFrame) -> DataFrame:
    """Estimate distinct origins from any subset of stored sketches without rereading snapshots."""
    return (
        sketches.cube("country", "month")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("origins"),
        )
        .select(
            subtotal_label("country"), subtotal_label("month"), "row_count", "origins"
        )
    )
