"""Category scores by country, and low-cost score estimates from a sample."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from webvane.defaults import SEED
from webvane.functions import audit_json
from webvane.functions.columns import string_array_literal
from webvane.functions.snapshots import crawl_date, is_monthly_mobile
from webvane.functions.urls import home_page_origin
from webvane.operators.lookup import Lookup
from webvane.operators.quantiles import exact_medians
from webvane.origins import get_origins_by_country
from webvane.sources.audits import read_audits
from webvane.sources.tables import read_table, row_position

POOR_SCORE_THRESHOLD = 0.5
GOOD_SCORE_THRESHOLD = 0.9


def country_category_scores(
    spark: SparkSession, data_dir: str, *, audits_dir: str | None = None
) -> DataFrame:
    """Summarize the scores of local home pages by country, month and category.

    Returns the exact median and the number of pages with poor and good scores. Each category uses
    all reports that score it, whether or not they score the others.
    """
    pages = (
        read_audits(spark, data_dir, audits_dir)
        .filter(is_monthly_mobile())
        .withColumns({"origin": home_page_origin("url"), "month": crawl_date()})
    )
    local_origins = Lookup.of(get_origins_by_country(spark, data_dir))
    scores = local_origins.join(pages, "origin", narrow=audit_json.category_score_rows)
    group_keys = ["country", "month", "category"]
    band_flags = {
        "poor": (F.col("score") < POOR_SCORE_THRESHOLD).cast("int"),
        "good": (F.col("score") >= GOOD_SCORE_THRESHOLD).cast("int"),
    }
    return exact_medians(scores, group_keys, "score", sums=band_flags).select(
        *group_keys,
        F.col("n").alias("pages"),
        (100 * F.col("median")).alias("median"),
        *band_flags
    )


def sampled_category_scores(
    spark: SparkSession, data_dir: str, *, sample_size: int = 1000, seed: int = SEED
) -> DataFrame:
    """Estimate each snapshot's mean category scores from a uniform, deterministic sample.

    The sample consists of the reports with the lowest hashes of the seed and row position. A first
    pass counts the rows without reading report text. The counts determine a hash threshold, so only
    about twice the sample size is sorted, and only the sample is parsed.
    """
    row_hash = F.xxhash64(F.lit(seed), row_position("audit_reports"))
    reports = read_table(spark, data_dir, "audit_reports").withColumn(
        "ticket", row_hash
    )
    snapshot_counts = Lookup.of(
        reports.groupBy("table_suffix").agg(F.count("*").alias("reports"))
    )
    # Oversample so that the probability of fewer than `sample_size` candidates is below e^-50.
    expected_candidates = 2 * sample_size + 100
    normalized_hash = F.col("ticket") / 2.0**64 + 0.5
    hash_rank = F.row_number().over(
        Window.partitionBy("table_suffix").orderBy("ticket")
    )
    sample = (
        snapshot_counts.join(reports, "table_suffix")
        .filter(normalized_hash * F.col("reports") <= expected_candidates)
        .withColumn("place", hash_rank)
        .filter(F.col("place") <= sample_size)
    )
    means = (
        100 * F.avg(audit_json.score("categories", key))
        for key in audit_json.CATEGORIES
    )
    means_by_category = F.map_from_arrays(
        string_array_literal(audit_json.CATEGORIES), F.array(*means)
    )
    return (
        audit_json.with_sections(sample, "categories")
        .groupBy("table_suffix", "reports")
        .agg(F.count("*").alias("sampled"), means_by_category.alias("means"))
        .select("*", F.explode("means").alias("category", "mean_score"))
        .select("table_suffix", "category", "reports", "sampled", "mean_score")
    )
