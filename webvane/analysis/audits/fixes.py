"""Time taken by sites to fix failing audits."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from webvane.functions import audit_json
from webvane.functions.snapshots import crawl_month, is_monthly_mobile, month_to_index
from webvane.functions.urls import home_page_origin
from webvane.operators.gathering import repartition_and_reduce
from webvane.operators.grouping import aggregate_by
from webvane.operators.lookup import Lookup
from webvane.origins import get_origins_by_country
from webvane.sources.audits import read_audits

REPORTS_PER_TASK = 10_000


def audit_fix_times(
    spark: SparkSession, data_dir: str, *, audits_dir: str | None = None
) -> DataFrame:
    """Compute a survival curve of the months local sites take to fix each audit, by country.

    A site passes in a monthly crawl if any report for its home page passes. A failure streak ends
    as `fixed` at the next pass, or as `unfixed` (right-censored) when the audit was last scored.
    `still_failing` is the Kaplan-Meier estimate; unfixed streaks count as `at_risk` while observed.
    """
    local_origins = Lookup.of(get_origins_by_country(spark, data_dir))
    reports = read_audits(spark, data_dir, audits_dir).filter(is_monthly_mobile())
    pages = local_origins.prefilter(
        reports.withColumn("origin", home_page_origin("url")), "origin"
    )
    pages = pages.filter(F.col("origin").isNotNull())
    scored_pages = audit_json.with_audit_scores(
        pages.withColumn("month", month_to_index(crawl_month()))
    )
    streaks = repartition_and_reduce(
        scored_pages,
        ["origin"],
        _explode_failure_streaks,
        REPORTS_PER_TASK,
        keys_from=pages,
    )

    curve_window = Window.partitionBy("country", "audit")
    at_risk = F.sum(F.col("fixed") + F.col("unfixed")).over(
        curve_window.orderBy(F.desc("months"))
    )
    survival_rate = F.product(1 - F.col("fixed") / F.col("at_risk")).over(
        curve_window.orderBy("months")
    )
    return (
        local_origins.join(streaks, "origin", keys_from=pages)
        .groupBy("country", "audit", "months")
        .agg(
            F.count_if("is_fixed").alias("fixed"),
            F.count_if(~F.col("is_fixed")).alias("unfixed"),
        )
        .select(
            "country", "audit", "months", at_risk.alias("at_risk"), "fixed", "unfixed"
        )
        .withColumn("still_failing", survival_rate)
    )


def _explode_failure_streaks(reports: DataFrame) -> DataFrame:
    """Return one (origin, audit, months, is_fixed) row per failure streak."""
    histories = aggregate_by(
        audit_json.explode_audit_outcomes(reports),
        ["origin", "audit"],
        seen=F.sort_array(F.collect_set("month")),
        passed_in=F.collect_set(F.when(F.col("passes"), F.col("month"))),
    ).filter(F.size("passed_in") < F.size("seen"))
    return histories.select("origin", "audit", F.inline(_find_failure_streaks()))


def _find_failure_streaks() -> Column:
    """Build (months, is_fixed) per streak from the month arrays `seen` (sorted) and `passed_in`."""

    def is_streak_start(month: Column, index: Column) -> Column:
        follows_pass = F.array_contains("passed_in", F.get("seen", index - 1))
        return ~F.array_contains("passed_in", month) & ((index == 0) | follows_pass)

    def build_streak(start_month: Column) -> Column:
        fix_month = F.array_min(
            F.filter("passed_in", lambda month: month > start_month)
        )
        months = F.coalesce(fix_month, F.array_max("seen")) - start_month
        return F.struct(months.alias("months"), fix_month.isNotNull().alias("is_fixed"))

    return F.transform(F.filter("seen", is_streak_start), build_streak)
