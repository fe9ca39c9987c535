"""Significance tests comparing the audit scores of sites with and without each technology."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webvane.functions.audit_json import SCORE_COLUMNS, with_category_scores
from webvane.functions.columns import lookup_value
from webvane.functions.urls import site_of
from webvane.operators.gathering import repartition_and_reduce
from webvane.operators.grouping import aggregate_by, union_by_name
from webvane.operators.lookup import Lookup
from webvane.operators.quantiles import with_count_below
from webvane.pages import read_site_detections
from webvane.runtime import checkpoint, collect_distinct_values
from webvane.sources.audits import read_audits

ROWS_PER_TASK = 60_000

_SITE_KEYS = ["table_suffix", "site"]
_SAMPLE_KEYS = ["table_suffix", "category"]


def technology_score_significance(
    spark: SparkSession, data_dir: str, *, audits_dir: str | None = None
) -> DataFrame:
    """Run a Mann-Whitney U test of each technology's sites vs. the rest, by snapshot and category.

    `win_rate` is the share of (user, non-user) site pairs in which the user scores higher, with ties
    counting as half, and `z` is its z-score. Only sites with a score and at least one technology are
    included. Pairs are never materialized: sites are ranked once for all technologies, and the
    ranks are then summed per technology.
    """
    detections = read_site_detections(spark, data_dir).select(*_SITE_KEYS, "app")
    sites = checkpoint(
        _join_site_scores_and_apps(read_audits(spark, data_dir, audits_dir), detections)
    )
    # Each task emits a partial aggregate per score and per app, so fewer tasks shuffle less data.
    sites = sites.coalesce(int(spark.conf.get("spark.sql.shuffle.partitions")))
    score_cols = list(SCORE_COLUMNS.values())
    scores = sites.unpivot(["table_suffix", "apps"], score_cols, "category", "score")
    scores = scores.dropna(subset="score")
    score_counts = with_count_below(
        scores.groupBy(*_SAMPLE_KEYS, "score").count(), _SAMPLE_KEYS, "score", "count"
    )
    ranks = Lookup.of(score_counts)
    tie_count = F.col("count")
    sample_stats = Lookup.of(
        ranks.rows.groupBy(*_SAMPLE_KEYS).agg(
            F.sum(tie_count).alias("sites"),
            # (N^3 - sum(t^3)) / 3, as a sum of non-negative terms to avoid catastrophic cancellation.
            F.sum(
                tie_count.cast("double") * F.col("below") * (F.col("below") + tie_count)
            ).alias("spread"),
        )
    )

    # Doubling the average rank makes it an integer, so the rank sums are exact.
    doubled_rank = (
        (2 * F.col("below") + tie_count + 1).cast("decimal(20,0)").alias("doubled_rank")
    )
    rank_sums = (
        ranks.join(scores, [*_SAMPLE_KEYS, "score"])
        .select(*_SAMPLE_KEYS, doubled_rank, F.explode("apps").alias("app"))
        .groupBy(*_SAMPLE_KEYS, "app")
        .agg(F.count("*").alias("users"), F.sum("doubled_rank").alias("doubled_ranks"))
    )
    return _compute_test_statistics(
        sample_stats.join(rank_sums, _SAMPLE_KEYS, keys_from=scores)
    )


def _join_site_scores_and_apps(reports: DataFrame, detections: DataFrame) -> DataFrame:
    """Return the `apps` and maximum scores per snapshot and site, for sites that have both.

    The `site` column is dropped because no downstream step needs it.
    """
    score_cols = list(SCORE_COLUMNS.values())

    def aggregate_per_site(df: DataFrame) -> DataFrame:
        max_scores = {name: F.max(f"scores.{name}") for name in score_cols}
        return aggregate_by(df, _SITE_KEYS, apps=F.collect_set("app"), **max_scores)

    audited_snapshots = collect_distinct_values(
        reports.dropna(subset="table_suffix"), "table_suffix"
    )
    detections = detections.filter(F.col("table_suffix").isin(audited_snapshots))
    reports = reports.withColumn("site", site_of("url"))
    scores = with_category_scores(reports).select(
        *_SITE_KEYS, F.struct(*score_cols).alias("scores")
    )
    parsed = union_by_name([scores, detections])
    unparsed = union_by_name([reports, detections])
    return (
        repartition_and_reduce(
            parsed, _SITE_KEYS, aggregate_per_site, ROWS_PER_TASK, keys_from=unparsed
        )
        .filter(F.size("apps") > 0)
        .dropna(how="all", subset=score_cols)
        .drop("site")
    )


def _compute_test_statistics(rank_sums: DataFrame) -> DataFrame:
    n_users, n_sites = (
        F.col(name).cast("decimal(15,0)") for name in ("users", "sites")
    )
    n_pairs = (n_users * (n_sites - n_users)).cast("double")
    centered_u = (F.col("doubled_ranks") - n_users * (n_sites + 1)).cast("double") / 2
    variance = F.try_divide(
        n_pairs * F.col("spread") / 4, (n_sites * (n_sites - 1)).cast("double")
    )
    return rank_sums.filter(F.col("users") < F.col("sites")).select(
        "table_suffix",
        lookup_value(
            "category", {name: key for key, name in SCORE_COLUMNS.items()}
        ).alias("category"),
        "app",
        "users",
        (F.col("sites") - F.col("users")).alias("others"),
        ((centered_u + n_pairs / 2) / n_pairs).alias("win_rate"),
        F.try_divide(centered_u, F.sqrt(variance)).alias("z"),
    )
