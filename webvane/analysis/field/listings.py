"""Origin overlap, churn and HTTPS adoption from the monthly country listings."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from webvane.functions.snapshots import month_to_index
from webvane.operators.grouping import aggregate_by, window_by
from webvane.operators.pairs import with_pairs
from webvane.runtime import checkpoint
from webvane.sources.tables import read_table


def _read_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    listings = read_table(spark, data_dir, "country_summary").withColumnRenamed(
        "yyyymm", "month"
    )
    return listings.filter(F.col("country").isNotNull())


def country_origin_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly overlap in visited origins between pairs of countries.

    `exclusive` counts the `shared` origins that no third country visits. Origins are pre-aggregated
    by their set of countries, so pairs are generated per distinct set rather than per origin.
    """
    countries = F.sort_array(F.collect_set("country"))
    country_set_counts = checkpoint(
        aggregate_by(
            _read_listings(spark, data_dir), ["month", "origin"], countries=countries
        )
        .groupBy("month", "countries")
        .agg(F.count("*").alias("origins"))
    )
    country_totals = (
        country_set_counts.withColumn("country", F.explode("countries"))
        .groupBy("month", "country")
        .agg(F.sum("origins"))
    )
    exclusive_count = F.when(F.size("countries") == 2, F.col("origins")).otherwise(0)
    union_size = F.col("origins_a") + F.col("origins_b") - F.col("shared")
    return (
        with_pairs(country_set_counts, "countries")
        .groupBy(
            "month",
            F.col("first").alias("country_a"),
            F.col("second").alias("country_b"),
        )
        .agg(
            F.sum("origins").alias("shared"), F.sum(exclusive_count).alias("exclusive")
        )
        .join(
            country_totals.toDF("month", "country_a", "origins_a"),
            ["month", "country_a"],
        )
        .join(
            country_totals.toDF("month", "country_b", "origins_b"),
            ["month", "country_b"],
        )
        .withColumn("jaccard", F.col("shared") / union_size)
        .select("month", "country_a", "country_b", "shared", "exclusive", "jaccard")
    )


def origin_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute origin retention after `age` months, by country and cohort (first month listed).

    Origins that reappear after a gap count as retained. This shows how much of a trend may be due
    to site churn.
    """
    age = month_to_index("month") - month_to_index("cohort")
    cohort_size = F.max("origins").over(Window.partitionBy("country", "cohort"))
    listings = _read_listings(spark, data_dir)
    return (
        aggregate_by(listings, ["country", "origin"], months=F.collect_set("month"))
        .withColumn("cohort", F.array_min("months"))
        .withColumn("month", F.explode("months"))
        .groupBy("country", "cohort", age.alias("age"))
        .agg(F.count("*").alias("origins"))
        .withColumn("retention", F.col("origins") / cohort_size)
    )


def https_upgrades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track HTTPS adoption by country and month, matching HTTP and HTTPS origins by host.

    A host is secure in any month in which its HTTPS origin is listed. It has `upgraded` or
    `downgraded` if its status differs from the last month in which it was listed for that country.
    """
    origin = F.col("origin")
    is_secure = F.col("secure")
    was_secure = F.col("was_secure")
    host = F.substr(origin, F.instr(origin, "://") + 3)
    month_window = window_by("country", "host").orderBy("month")
    return (
        _read_listings(spark, data_dir)
        .filter(origin.startswith("http://") | origin.startswith("https://"))
        .groupBy("country", host.alias("host"), "month")
        .agg(F.bool_or(origin.startswith("https://")).alias("secure"))
        .withColumn("was_secure", F.lag(is_secure).over(month_window))
        .groupBy("country", "month")
        .agg(
            F.count("*").alias("hosts"),
            F.count_if(is_secure).alias("secure_hosts"),
            F.count_if(is_secure & ~was_secure).alias("upgraded"),
            F.count_if(~is_secure & was_secure).alias("downgraded"),
        )
    )
