"""Page weight distribution across pages, devices and countries."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from webvane.defaults import COMMON_NAMESPACE
from webvane.functions.columns import kilobytes, subtotal_label
from webvane.functions.snapshots import crawl_date, crawl_day, device, is_mobile
from webvane.functions.urls import home_page_origin
from webvane.operators.lookup import Lookup
from webvane.operators.quantiles import approximate_quantile, exact_medians
from webvane.origins import get_origins_by_country
from webvane.pages import get_local_home_page_tests, read_successful_tests
from webvane.sinks.publish import Publisher, Report
from webvane.sinks.warehouse import Warehouse
from webvane.sources.tables import read_table

ROLLUP_FILE = "page_weight_rollup"
SKETCHES_TABLE = "weight_sketches"
QUARTERLY_QUANTILES = {"p50_kb": 0.5, "p75_kb": 0.75, "p95_kb": 0.95}

# A KLL sketch with this k takes about 20 kB and has a rank error within 0.4%.
SKETCH_K = 800


def page_weight_quantile_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate page weight percentiles (0-100) per snapshot, with exact min and max."""
    percentiles = approximate_quantile(
        "bytes_total", [percent / 100 for percent in range(1, 100)]
    )
    curve = F.concat(
        F.array(F.min("bytes_total")), percentiles, F.array(F.max("bytes_total"))
    )
    return (
        read_table(spark, data_dir, "summary_pages")
        .filter(F.col("bytes_total").isNotNull())
        .groupBy("table_suffix")
        .agg(F.count("*").alias("pages"), curve.alias("curve"))
        .select("table_suffix", "pages", F.posexplode("curve").alias("place", "size"))
        .withColumns({"ordinal": F.col("place") + 1, "weight": kilobytes("size")})
        .select("table_suffix", "ordinal", "pages", "weight")
    )


def mobile_desktop_weight_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mobile and desktop weights of the same pages per crawl, using their latest tests."""
    mobile = F.col("mobile")
    desktop = F.col("desktop")
    latest_sizes = (
        F.max_by("bytes_total", F.when(device() == name, F.col("page_id"))).alias(name)
        for name in ("mobile", "desktop")
    )
    pairs = (
        read_successful_tests(spark, data_dir)
        .filter(F.col("url").isNotNull())
        .groupBy("url", crawl_date().alias("crawl_date"))
        .agg(*latest_sizes)
    )
    sums = {
        "mobile_kb": kilobytes(mobile),
        "desktop_kb": kilobytes(desktop),
        "heavier_on_mobile": (mobile > desktop).cast("int"),
    }
    return exact_medians(pairs, ["crawl_date"], mobile / desktop, sums=sums).select(
        "crawl_date",
        F.col("n").alias("pairs"),
        (F.col("mobile_kb") / F.col("n")).alias("mobile_kb"),
        (F.col("desktop_kb") / F.col("n")).alias("desktop_kb"),
        "heavier_on_mobile",
        F.col("median").alias("median_ratio"),
    )


def heaviest_local_pages(
    spark: SparkSession, data_dir: str, *, top: int = 10
) -> DataFrame:
    """Return the `top` local home pages per country and snapshot, by maximum weight across tests."""
    rank_window = Window.partitionBy("country", "table_suffix").orderBy(
        F.desc("bytes_total"), "origin"
    )
    tests = read_successful_tests(spark, data_dir).withColumn(
        "origin", home_page_origin("url")
    )
    local_origins = Lookup.of(get_origins_by_country(spark, data_dir))
    # Spark applies the row_number limit within each task, before the shuffle.
    return (
        local_origins.prefilter(tests, "origin")
        .groupBy("origin", "table_suffix")
        .agg(F.max("bytes_total").alias("bytes_total"))
        .join(local_origins.hinted, "origin")
        .withColumn("position", F.row_number().over(rank_window))
        .filter(F.col("position") <= top)
        .select("country", "table_suffix", "position", "origin", "bytes_total")
    )


def page_weight_rollup(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Publish local page weight by country, crawl and device, with subtotals labeled `all`."""
    keys = ["country", "crawl_date", "device"]
    size_kb = kilobytes("bytes_total")
    local_origins = Lookup.of(get_origins_by_country(spark, data_dir))
    rollup = (
        get_local_home_page_tests(read_successful_tests(spark, data_dir), local_origins)
        .withColumns({"crawl_date": crawl_date(), "device": device()})
        .groupBy(*keys, "origin")
        .agg(
            F.count("*").alias("n"),
            F.sum(size_kb).alias("total"),
            F.max(size_kb).alias("most"),
        )
        .cube(*keys)
        .agg(
            F.sum("n").alias("pages"),
            F.count_distinct("origin").alias("origins"),
            (F.sum("total") / F.sum("n")).alias("mean_kb"),
            F.max("most").alias("max_kb"),
        )
        .withColumns(
            {"file": F.lit(ROLLUP_FILE), **{key: subtotal_label(key) for key in keys}}
        )
    )
    report = Report(rollup, [ROLLUP_FILE], order=keys)
    publisher = Publisher(spark, output_dir)
    publisher.publish(report)
    return publisher.read_back(report.names, report.schema).drop("file")


def mergeable_weight_percentiles(
    spark: SparkSession,
    data_dir: str,
    *,
    incremental: bool = False,
    common_namespace: str = COMMON_NAMESPACE,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Estimate quarterly mobile page weight percentiles for each country's local home pages.

    Stores one KLL sketch per country and snapshot, then merges them by quarter. An `incremental`
    run recomputes only snapshots with new files; the rest keep their previous origin sets.
    """
    local_origins = Lookup.of(get_origins_by_country(spark, data_dir))

    def build_sketches(summaries: DataFrame) -> DataFrame:
        tests = summaries.filter(is_mobile() & (F.col("bytes_total") > 0)).select(
            home_page_origin("url").alias("origin"), "table_suffix", "bytes_total"
        )
        return (
            local_origins.join(tests, "origin")
            .groupBy("country", "table_suffix")
            .agg(F.kll_sketch_agg_bigint("bytes_total", SKETCH_K).alias("sketch"))
        )

    stored_sketches = Warehouse(spark, warehouse_dir).refresh(
        common_namespace,
        SKETCHES_TABLE,
        build_sketches,
        snapshot_column="table_suffix",
        source=(data_dir, "summary_pages"),
        incremental=incremental,
    )
    return estimate_quarterly_percentiles(stored_sketches)


def estimate_quarterly_percentiles(sketches: DataFrame) -> DataFrame:
    """Estimate quarterly percentiles from any subset of stored sketches, without rereading crawls."""
    quarter = F.format_string("%dQ%d", F.year(crawl_day()), F.quarter(crawl_day()))
    percentiles = (
        kilobytes(F.kll_sketch_get_quantile_bigint("sketch", F.lit(quantile))).alias(
            name
        )
        for name, quantile in QUARTERLY_QUANTILES.items()
    )
    return (
        sketches.groupBy("country", quarter.alias("quarter"))
        .agg(F.kll_merge_agg_bigint("sketch", SKETCH_K).alias("sketch"))
        .select("*", F.kll_sketch_get_n_bigint("sketch").alias("pages"), *percentiles)
        .drop("sketch")
    )
