"""Linear regressions relating page weight to FCP and to time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webvane.functions.columns import kilobytes
from webvane.functions.snapshots import (
    crawl_month,
    is_monthly_mobile,
    index_to_month,
    month_to_index,
)
from webvane.functions.urls import home_page_origin
from webvane.operators.lookup import Lookup
from webvane.origins import get_origins_by_country
from webvane.pages import get_local_home_page_tests, read_successful_tests
from webvane.sources.tables import read_table

RESOURCES = ("total", "html", "css", "js", "img", "font")
MIN_POINTS = 3


def weight_vs_fcp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate page weight with the real-user slow FCP share, per resource type and month.

    `slope` is the increase in the slow FCP share for each doubling of the weight.
    """
    slow_fcp = (
        read_table(spark, data_dir, "metrics_summary")
        .filter(F.col("slow_fcp").isNotNull())
        .groupBy("origin", F.col("yyyymm").alias("month"))
        .agg(F.max("slow_fcp").alias("y"))
    )
    sizes = (
        read_table(spark, data_dir, "summary_pages")
        .filter(is_monthly_mobile())
        .groupBy(home_page_origin("url").alias("origin"), crawl_month().alias("month"))
        .agg(*(F.max(f"bytes_{name}").alias(name) for name in RESOURCES))
    )
    has_variance = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    covariance = F.when(has_variance, F.covar_pop("x", "y"))
    return (
        sizes.join(slow_fcp, ["origin", "month"])
        .unpivot(["month", "y"], list(RESOURCES), "resource", "size")
        .filter(F.col("size") > 0)
        .withColumn("x", F.log2("size"))
        .groupBy("month", "resource")
        .agg(
            F.count("*").alias("origins"),
            F.try_divide(covariance, F.sqrt(F.var_pop("x") * F.var_pop("y"))).alias(
                "correlation"
            ),
            F.try_divide(covariance, F.var_pop("x")).alias("slope"),
        )
        .filter(F.col("origins") >= MIN_POINTS)
    )


def country_weight_forecast(
    spark: SparkSession, data_dir: str, *, months_ahead: int = 3
) -> DataFrame:
    """Forecast each country's local page weight, assuming a constant monthly growth rate.

    The regression uses the log of each monthly crawl's geometric mean, so outlier pages or a single
    large crawl don't dominate the fit. A country needs at least three months of data.
    """
    tests = read_successful_tests(spark, data_dir).filter(is_monthly_mobile())
    slope = F.col("slope")
    forecast_index = F.col("ahead")
    return (
        get_local_home_page_tests(
            tests, Lookup.of(get_origins_by_country(spark, data_dir))
        )
        .groupBy("country", month_to_index(crawl_month()).alias("t"))
        .agg(F.avg(F.ln(kilobytes("bytes_total"))).alias("y"))
        .groupBy("country")
        .agg(
            F.regr_slope("y", "t").alias("slope"),
            F.avg("t").alias("mean_t"),
            F.avg("y").alias("mean_y"),
            F.sequence(F.max("t") + 1, F.max("t") + months_ahead).alias("ahead"),
            F.count("*").cast("int").alias("months_used"),
        )
        .filter(F.col("months_used") >= MIN_POINTS)
        .withColumn("ahead", F.explode(forecast_index))
        .select(
            "country",
            index_to_month(forecast_index).alias("month"),
            F.exp(F.col("mean_y") + slope * (forecast_index - F.col("mean_t"))).alias(
                "forecast_kb"
            ),
            F.exp(slope).alias("monthly_factor"),
            "months_used",
        )
    )
