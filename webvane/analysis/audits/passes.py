"""Audit pass rates and their relationship to category scores. Any score above 0 is a pass."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from webvane.functions import audit_json
from webvane.functions.snapshots import crawl_date, device, is_monthly_mobile
from webvane.functions.urls import site_of
from webvane.operators.lookup import Lookup
from webvane.origins import get_origins_by_country
from webvane.sources.audits import read_audits
from webvane.sources.tables import read_table

# Audits required for an installable web app, in funnel order.
PWA_STEPS = (
    "is-on-https",
    "viewport",
    "service-worker",
    "works-offline",
    "webapp-install-banner",
)


def audit_pass_trends(
    spark: SparkSession, data_dir: str, *, audits_dir: str | None = None
) -> DataFrame:
    """Compute the pass rate per audit and snapshot, including added and retired audits.

    `previous_rate` is from the last snapshot of the same device in which the audit was scored.
    """
    snapshot_window = Window.partitionBy("audit", device()).orderBy("table_suffix")
    return (
        audit_json.explode_audit_outcomes(read_audits(spark, data_dir, audits_dir))
        .groupBy("table_suffix", "audit")
        .agg(F.count("*").alias("scored"), F.count_if("passes").alias("passed"))
        .withColumn("pass_rate", F.col("passed") / F.col("scored"))
        .withColumn("previous_rate", F.lag("pass_rate").over(snapshot_window))
    )


def audit_score_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the mean category scores of pages that pass each audit with those that fail it.

    To avoid a row per report, audit and category, category scores are aggregated as a batch of
    columns and exploded into rows only after they have been summed.
    """
    batch_size = len(audit_json.CATEGORIES)
    reports = read_table(spark, data_dir, "audit_reports")
    non_null_scores = F.map_filter(
        audit_json.scores("categories"), lambda _, score: score.isNotNull()
    )
    entries = F.sort_array(F.map_entries(non_null_scores))
    batch_starts = F.when(
        F.size("entries") > 0,
        F.sequence(F.lit(1), F.size("entries"), F.lit(batch_size)),
    )
    batch = F.slice("entries", F.col("start"), batch_size)
    batches = (
        audit_json.with_sections(reports, "audits", "categories")
        .select("table_suffix", "audits", entries.alias("entries"))
        .withColumn("start", F.explode(batch_starts))
        .withColumns({"keys": batch["key"], "scores": batch["value"]})
    )
    totals = F.array(*(F.sum(F.get("scores", index)) for index in range(batch_size)))
    totals_by_outcome = (
        audit_json.explode_section(batches, "audits", "audit")
        .groupBy("table_suffix", "audit", (F.col("score") > 0).alias("passed"), "keys")
        .agg(F.count("*").alias("reports"), totals.alias("totals"))
        .select("*", F.posexplode("keys").alias("place", "category"))
        .withColumn("total", F.get("totals", F.col("place")))
    )

    counts, means = [], []
    for outcome, condition in (
        ("passing", F.col("passed")),
        ("failing", ~F.col("passed")),
    ):
        count, total = (
            F.sum(F.when(condition, F.col(name))) for name in ("reports", "total")
        )
        counts.append(F.coalesce(count, F.lit(0)).alias(outcome))
        means.append((100 * total / count).alias(f"mean_{outcome}"))
    return (
        totals_by_outcome.groupBy("table_suffix", "audit", "category")
        .agg(*counts, *means)
        .filter(F.col("passing") + F.col("failing") > 0)
    )


def pwa_readiness_funnel(
    spark: SparkSession, data_dir: str, *, audits_dir: str | None = None
) -> DataFrame:
    """Count the local sites that reach each step of the PWA funnel, by country and month.

    Step 0 includes every audited site. A site reaches a later step if one of its reports passes
    all audits up to and including that step.
    """
    reports = read_audits(spark, data_dir, audits_dir).filter(is_monthly_mobile())
    local_origins = Lookup.of(get_origins_by_country(spark, data_dir))
    pages = local_origins.prefilter(
        reports.withColumn("origin", site_of("url")), "origin"
    )
    step_reached = F.array_position(F.array_append("verdicts", False), False) - 1
    steps = range(len(PWA_STEPS) + 1)
    return (
        audit_json.with_audit_pass_flags(pages, PWA_STEPS)
        .groupBy("origin", crawl_date().alias("month"))
        .agg(F.max(step_reached).alias("reached"))
        .join(local_origins.hinted, "origin")
        .groupBy("country", "month")
        .agg(
            F.array(*(F.count_if(F.col("reached") >= step) for step in steps)).alias(
                "funnel"
            )
        )
        .select("country", "month", F.posexplode("funnel").alias("step", "origins"))
    )
