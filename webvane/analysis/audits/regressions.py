"""Detection of page-level performance score regressions."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from webvane.functions import audit_json
from webvane.functions.columns import with_columns_evaluated_once
from webvane.functions.snapshots import device
from webvane.operators.grouping import aggregate_by, window_by
from webvane.operators.lookup import Lookup
from webvane.runtime import checkpoint
from webvane.sources.tables import read_table


def score_regressions(
    spark: SparkSession, data_dir: str, *, min_drop: float = 0.15
) -> DataFrame:
    """Find pages whose score fell by at least `min_drop`, and list their newly failing audits.

    Each page is compared with its previous report on the same device, using decimal scores. Reports
    are deduplicated per page and snapshot by highest score, then by the text that sorts first.
    Report text is only shuffled for the rare regression where tied reports have different outcomes.
    """
    reports = read_table(spark, data_dir, "audit_reports").filter(
        F.col("url").isNotNull()
    )
    audit = F.struct(F.col("table_suffix").alias("audited_in"), "score", "outcome")
    snapshot_window = window_by("url", device()).orderBy("table_suffix")
    regressions = checkpoint(
        _select_best_outcomes(_extract_outcomes(reports))
        .select(
            "url",
            audit.alias("after"),
            F.lag(audit).over(snapshot_window).alias("before"),
        )
        .filter(F.col("before.score") - F.col("after.score") >= Decimal(str(min_drop)))
    )
    passed_before = _audits_with_sign("before.outcome", 1)
    failed_after = _audits_with_sign("after.outcome", 0)
    return _resolve_ties(regressions, reports).select(
        "url",
        F.col("after.audited_in").alias("table_suffix"),
        F.col("before.audited_in").alias("previous_suffix"),
        F.col("before.score").cast("decimal(38,9)").alias("previous_score"),
        F.col("after.score").cast("decimal(38,9)").alias("score"),
        F.concat_ws(
            ",", F.sort_array(F.array_intersect(passed_before, failed_after))
        ).alias("lost_audits"),
    )


def _extract_outcomes(reports: DataFrame) -> DataFrame:
    """Return reports that have a performance `score`, adding `outcome` (audit keys, score signs).

    Nearly all reports have the same list of keys, so it compresses very well in a shuffle.
    """
    parsed = with_columns_evaluated_once(
        audit_json.with_sections(reports, "categories", "audits"),
        score=audit_json.score("categories", "performance", "decimal(37,24)"),
        audit_scores=audit_json.scores("audits"),
    )
    signs = F.transform(
        F.map_values("audit_scores"), lambda score: F.signum(score).cast("tinyint")
    )
    outcome = F.struct(F.map_keys("audit_scores").alias("keys"), signs.alias("signs"))
    return parsed.filter(F.col("score").isNotNull()).withColumn("outcome", outcome)


def _audits_with_sign(outcome_column: str, sign: int) -> Column:
    return F.filter(
        f"{outcome_column}.keys",
        lambda _, index: F.get(f"{outcome_column}.signs", index) == sign,
    )


def _select_best_outcomes(outcomes: DataFrame) -> DataFrame:
    """Return the top score per URL and snapshot, with its outcome (null if tied reports differ)."""
    first = F.min(F.struct((-F.col("score")).alias("deficit"), "outcome"))
    last = F.max(F.struct("score", "outcome"))
    outcomes_match = F.col("first.outcome") == F.col("last.outcome")
    return aggregate_by(
        outcomes, ["url", "table_suffix"], first=first, last=last
    ).withColumns(
        {
            "score": F.col("last.score"),
            "outcome": F.when(outcomes_match, F.col("last.outcome")),
        }
    )


def _resolve_ties(regressions: DataFrame, reports: DataFrame) -> DataFrame:
    """Fill in null outcomes by reparsing only the affected reports and breaking ties by text."""
    join_keys = ["url", "table_suffix"]
    ties = Lookup.of(
        regressions.select("url", F.inline(F.array("before", "after")))
        .filter(F.col("outcome").isNull())
        .select("url", "audited_in", "score")
        .distinct()
    ).named(*join_keys, "best_score")
    if not ties.row_count:
        return regressions
    resolved_outcomes = checkpoint(
        _extract_outcomes(ties.join(reports, join_keys))
        .filter(F.col("score") == F.col("best_score"))
        .groupBy(*join_keys)
        .agg(F.min_by("outcome", "report").alias("settled"))
    )
    for side in ("before", "after"):
        outcome = F.coalesce(f"{side}.outcome", "settled")
        regressions = (
            regressions.withColumn("table_suffix", F.col(f"{side}.audited_in"))
            .join(resolved_outcomes, join_keys, "left")
            .withColumn(side, F.col(side).withField("outcome", outcome))
            .drop("settled")
        )
    return regressions
