"""First contentful paint (FCP) across countries, connection types and origins."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from webvane.functions.columns import lookup_value
from webvane.functions.snapshots import month_to_index
from webvane.operators.gathering import repartition_and_reduce
from webvane.operators.grouping import aggregate_by, union_by_name, window_by
from webvane.operators.lookup import Lookup
from webvane.origins import get_local_origin_history, get_origins_by_country
from webvane.sources.latest import get_latest_field_months
from webvane.sources.tables import read_table

FAST_THRESHOLD_MS = 1000
SLOW_THRESHOLD_MS = 2500
DENSITY_SCALE = 10_000
BINS_PER_TASK = 200_000

_HISTOGRAM_KEYS = ["origin", "country", "month"]


def _get_fast_fcp_per_origin(metrics: DataFrame) -> DataFrame:
    """Return one (origin, month, fast_fcp) row per origin and month, averaging any duplicates."""
    return (
        metrics.filter(F.col("fast_fcp").isNotNull())
        .groupBy("origin", F.col("yyyymm").alias("month"))
        .agg(F.avg("fast_fcp").alias("fast_fcp"))
    )


def country_fcp_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank countries each month by the mean fast FCP share of their local origins.

    Shares equal to nine decimal places tie. `moved` is the number of positions gained since the
    previous calendar month, or null if the country was not ranked in that month.
    """
    metrics = read_table(spark, data_dir, "metrics_summary")
    local_origins = Lookup.of(get_origins_by_country(spark, data_dir))
    rank_window = Window.partitionBy("month").orderBy(F.round("fast", 9).desc())
    prev_month_window = (
        Window.partitionBy("country")
        .orderBy(month_to_index("month"))
        .rangeBetween(-1, -1)
    )
    return (
        _get_fast_fcp_per_origin(local_origins.prefilter(metrics, "origin"))
        .join(local_origins.hinted, "origin")
        .groupBy("country", "month")
        .agg(F.count("*").alias("origins"), F.avg("fast_fcp").alias("fast"))
        .withColumn("position", F.rank().over(rank_window))
        .withColumn(
            "moved", F.max("position").over(prev_month_window) - F.col("position")
        )
    )


def local_vs_shared_fcp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare local and shared origins by proportion and slow FCP share, per country and month.

    An origin's `reach` is `local` in a month with exactly one listing and `shared` with more.
    `slow` is the mean slow FCP share over the `measured` origins.
    """
    listings = read_table(spark, data_dir, "country_summary").filter(
        F.col("country").isNotNull()
    )
    metrics = read_table(spark, data_dir, "metrics_summary")
    origins = aggregate_by(
        union_by_name([listings, metrics]).withColumnRenamed("yyyymm", "month"),
        ["origin", "month"],
        reach=F.when(F.count("country") == 1, "local").otherwise("shared"),
        countries=F.collect_set("country"),
        slow_fcp=F.avg("slow_fcp"),
    )
    share = F.col("origins") / F.sum("origins").over(
        Window.partitionBy("country", "month")
    )
    return (
        origins.withColumn("country", F.explode("countries"))
        .groupBy("country", "month", "reach")
        .agg(
            F.count("*").alias("origins"),
            F.count("slow_fcp").alias("measured"),
            F.avg("slow_fcp").alias("slow"),
        )
        .select(
            "country",
            "month",
            "reach",
            "origins",
            share.alias("share"),
            "measured",
            "slow",
        )
    )


def fcp_survivor_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the survivorship bias in FCP trends based on each country's current local origins.

    `fast_now` is a month's mean fast FCP share over the currently local origins, as in the trend
    reports. `fast_then` uses the origins that were local in that month. `bias` is the difference.
    """
    fcp_by_origin = _get_fast_fcp_per_origin(
        read_table(spark, data_dir, "metrics_summary")
    )
    history = get_local_origin_history(spark, data_dir)
    is_latest = F.col("month") == lookup_value(
        "country", get_latest_field_months(spark, data_dir)
    )
    local_months = aggregate_by(
        history,
        ["country", "origin"],
        months=F.collect_set("month"),
        now=F.bool_or(is_latest),
    )
    cohort_filters = {
        "now": F.col("now"),
        "then": F.array_contains("months", F.col("month")),
    }
    agg_exprs = []
    for cohort, is_local in cohort_filters.items():
        fast = F.when(is_local, F.col("fast_fcp"))
        agg_exprs += [
            F.count(fast).alias(f"origins_{cohort}"),
            F.avg(fast).alias(f"fast_{cohort}"),
        ]
    return (
        fcp_by_origin.join(local_months, "origin")
        .groupBy("country", "month")
        .agg(*agg_exprs)
        .filter(F.col("origins_now") + F.col("origins_then") > 0)
        .withColumn("bias", F.col("fast_now") - F.col("fast_then"))
    )


def origin_fcp_p75(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 75th percentile FCP per origin, country and month from the raw histograms.

    Each group's histograms are merged, and the percentile is interpolated within its bin. If it
    falls in the open-ended last bin, that bin's start is used. Densities are scaled to integers so
    that the selected bin does not depend on floating-point summation order.
    """
    visits = read_table(spark, data_dir, "country_histograms").select(
        "origin", "country", F.col("yyyymm").alias("month"), "fcp_bins"
    )
    masses = F.transform(
        "fcp_bins.density", lambda density: F.floor(density * DENSITY_SCALE + 0.5)
    )
    # Integer arrays produce much less shuffle data than one struct per bin.
    histograms = visits.select(
        *_HISTOGRAM_KEYS,
        "fcp_bins.start_ms",
        "fcp_bins.end_ms",
        masses.alias("bin_mass"),
    )
    bin_count = F.array_size("start_ms")
    return repartition_and_reduce(
        histograms,
        _HISTOGRAM_KEYS,
        _compute_pooled_p75,
        BINS_PER_TASK,
        weight=bin_count,
    )


def _compute_pooled_p75(histograms: DataFrame) -> DataFrame:
    bins = (
        histograms.select(
            *_HISTOGRAM_KEYS, F.inline(F.arrays_zip("start_ms", "end_ms", "bin_mass"))
        )
        .filter(F.col("start_ms").isNotNull() & (F.col("bin_mass") > 0))
        .groupBy(*_HISTOGRAM_KEYS, "start_ms")
        .agg(F.sum("bin_mass").alias("bin_mass"), F.max("end_ms").alias("end_ms"))
    )
    running_window = window_by(*_HISTOGRAM_KEYS).orderBy("start_ms")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    total_mass = F.sum("bin_mass").over(full_window)
    bin_mass = F.col("bin_mass")
    preceding_mass = F.sum("bin_mass").over(running_window) - bin_mass
    start = F.col("start_ms").cast("double")
    p75 = (
        start + (F.coalesce("end_ms", "start_ms") - start) * F.col("missing") / bin_mass
    )
    return (
        bins.withColumns(
            {"mass": total_mass, "missing": 0.75 * total_mass - preceding_mass}
        )
        .filter((F.col("missing") > 0) & (F.col("missing") <= bin_mass))
        .select(*_HISTOGRAM_KEYS, "mass", p75.alias("p75_ms"))
    )


def fcp_by_connection_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute traffic share and fast and slow FCP shares by connection type for local origins.

    Results are weighted by histogram density, whereas the standard connection report counts rows.
    """
    visits = read_table(spark, data_dir, "country_histograms").select(
        "country",
        "origin",
        F.col("yyyymm").alias("month"),
        "effective_connection_type.name",
        "fcp_bins",
    )

    sum_exprs = (F.sum(name).alias(name) for name in ("density", "fast", "slow"))
    density = F.col("density")
    traffic_share = density / F.sum(density).over(
        Window.partitionBy("country", "month")
    )
    return (
        Lookup.of(get_origins_by_country(spark, data_dir))
        .join(visits, ["country", "origin"], narrow=_with_densities)
        .groupBy("country", "month", "name")
        .agg(*sum_exprs)
        .filter(density > 0)
        .select(
            "country",
            "month",
            "name",
            traffic_share.alias("traffic_share"),
            (F.col("fast") / density).alias("fast_share"),
            (F.col("slow") / density).alias("slow_share"),
        )
    )


def _with_densities(visits: DataFrame) -> DataFrame:
    """Add the total `density` of each row's valid bins, plus `fast` and `slow` subtotals."""

    def sum_density(start_predicate: Callable[[Column], Column]) -> Column:
        def add_bin(acc: Column, fcp_bin: Column) -> Column:
            is_included = start_predicate(fcp_bin["start_ms"]) & (
                fcp_bin["density"] > 0
            )
            return acc + F.when(is_included, fcp_bin["density"]).otherwise(0.0)

        return F.aggregate("fcp_bins", F.lit(0.0), add_bin)

    return visits.withColumns(
        {
            "density": sum_density(F.isnotnull),
            "fast": sum_density(lambda start: start < FAST_THRESHOLD_MS),
            "slow": sum_density(lambda start: start >= SLOW_THRESHOLD_MS),
        }
    )
