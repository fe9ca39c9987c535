"""Attribution of month-over-month changes in each country's median scores."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from webvane.functions import audit_json
from webvane.functions.columns import lookup_value, string_array_literal
from webvane.functions.snapshots import crawl_date, is_monthly_mobile
from webvane.functions.urls import home_page_origin
from webvane.operators.grouping import union_by_name, window_by
from webvane.operators.lookup import Lookup
from webvane.operators.quantiles import exact_medians
from webvane.origins import get_origins_by_country
from webvane.runtime import checkpoint, collect_distinct_values
from webvane.sources.audits import read_audits
from webvane.sources.tables import read_table

# In priority order: each site is assigned to the first matching segment.
SEGMENTS = (
    "left",
    "joined",
    "technology_changed",
    "weight_changed",
    "audits_changed",
    "other",
)

_SERIES_KEYS = ["country", "month", "category"]


def explain_score_shifts(
    spark: SparkSession,
    data_dir: str,
    *,
    weight_change: float = 0.2,
    audits_dir: str | None = None,
) -> DataFrame:
    """Attribute each monthly change in a country's median scores to segments of its local sites.

    A site `left` or `joined` if it has a score in only one of two consecutive monthly crawls. Other
    sites are segmented by the first match: changed technologies, a relative page weight change of
    at least `weight_change`, a different set of passed audits, or none of these.

    Starting from the previous month's scores, each `step` switches one segment to the current
    month's. Its `contribution` is the resulting change in the median, so contributions sum to
    `median` - `previous_median`, the exact medians of `country_category_scores`. Like any bridge
    analysis, this depends on step order and shows association, not causation. The output also
    includes each segment's page counts and mean scores, which are order-independent.
    """
    local_origins = Lookup.of(get_origins_by_country(spark, data_dir))
    reports = _filter_monthly_pages(read_audits(spark, data_dir, audits_dir))
    summaries = _filter_monthly_pages(read_table(spark, data_dir, "summary_pages"))
    detections = _filter_monthly_pages(read_table(spark, data_dir, "page_technologies"))
    months = collect_distinct_values(reports, "month")
    next_month = lookup_value("month", dict(zip(months, months[1:])))

    audits = checkpoint(_summarize_audits(local_origins.prefilter(reports, "origin")))
    site_months = _build_site_months(
        audits,
        local_origins.prefilter(summaries, "origin"),
        local_origins.prefilter(detections, "origin"),
    )
    transitions = _compare_adjacent_months(site_months, next_month, weight_change).join(
        local_origins.hinted, "origin"
    )
    audits_with_transitions = Lookup.of(transitions).join(audits, ["origin", "month"])
    return _build_median_bridge(
        checkpoint(_count_pages_by_score(audits_with_transitions, next_month))
    )


def _filter_monthly_pages(crawl_table: DataFrame) -> DataFrame:
    monthly_pages = crawl_table.filter(is_monthly_mobile())
    return monthly_pages.withColumns(
        {"origin": home_page_origin("url"), "month": crawl_date()}
    )


def _summarize_audits(reports: DataFrame) -> DataFrame:
    """Return each report's origin, month, category `scores` and passed-audit hash (`passes`)."""
    scores = F.array(*audit_json.SCORE_COLUMNS.values())
    passes_hash = F.when(F.isnotnull("passed"), F.xxhash64(F.sort_array("passed")))
    parsed = audit_json.with_scores_and_passes(reports)
    return parsed.select(
        "origin", "month", scores.alias("scores"), passes_hash.alias("passes")
    )


def _build_site_months(
    audits: DataFrame, summaries: DataFrame, detections: DataFrame
) -> DataFrame:
    """Aggregate to one row per origin and month.

    Each row has a bitmask of `scored` categories, page `weight`, and hashes of passes and apps.
    """
    category_bits = (
        F.get("scores", index).isNotNull().cast("int") * 2**index
        for index in range(len(audit_json.CATEGORIES))
    )
    sources = (
        audits.select("origin", "month", "passes", sum(category_bits).alias("scored")),
        summaries.filter(F.col("bytes_total") > 0).select(
            "origin", "month", "bytes_total"
        ),
        detections.filter(F.col("app").isNotNull())
        .select("origin", "month", F.xxhash64("app").alias("app"))
        .distinct(),
    )
    passes_fingerprint = F.when(
        F.count("passes") > 0, F.array(F.min("passes"), F.max("passes"))
    )
    return (
        union_by_name(sources)
        .groupBy("origin", "month")
        .agg(
            F.bit_or("scored").alias("scored"),
            F.max("bytes_total").alias("weight"),
            passes_fingerprint.alias("passes"),
            F.bit_xor("app").alias("apps"),
        )
        .filter(F.col("scored") > 0)
    )


def _compare_adjacent_months(
    site_months: DataFrame, next_month: Column, weight_change: float
) -> DataFrame:
    """Compare each origin's monthly state with its state in the previous and next crawls.

    `backward` and `forward` hold the `change` type and the other crawl's `scored` bitmask.
    They are null where the site has no scores in that crawl.
    """
    current_state = F.col("now")
    previous_state = F.col("earlier")
    next_state = F.col("later")

    def build_transition(before: Column, after: Column, other: Column) -> Column:
        is_weight_changed = (
            F.abs(after["weight"] - before["weight"])
            >= weight_change * before["weight"]
        )
        change_type = (
            F.when(after["apps"] != before["apps"], "technology_changed")
            .when(is_weight_changed, "weight_changed")
            .when(after["passes"] != before["passes"], "audits_changed")
            .otherwise("other")
        )
        transition = F.struct(
            change_type.alias("change"), other["scored"].alias("scored")
        )
        return F.when(before["next_month"] == after["month"], transition)

    state = F.struct(
        *site_months.drop("origin").columns, next_month.alias("next_month")
    )
    month_window = window_by("origin").orderBy("month")
    return (
        site_months.withColumn("now", state)
        .withColumns(
            {
                "earlier": F.lag(current_state).over(month_window),
                "later": F.lead(current_state).over(month_window),
            }
        )
        .withColumns(
            {
                "backward": build_transition(
                    previous_state, current_state, previous_state
                ),
                "forward": build_transition(current_state, next_state, next_state),
            }
        )
        .select("origin", "month", "backward", "forward")
    )


def _count_pages_by_score(audits: DataFrame, next_month: Column) -> DataFrame:
    """Count pages by series, step and score: as new in their own month and as old in the next."""

    def assign_step(
        direction: str, unmatched_segment: str, month: Column, is_new: bool
    ) -> Column:
        is_scored_in_both = F.getbit(f"{direction}.scored", F.col("place")) == 1
        segment = F.when(is_scored_in_both, F.col(f"{direction}.change")).otherwise(
            unmatched_segment
        )
        step = F.array_position(string_array_literal(SEGMENTS), segment).cast("int")
        return F.struct(
            month.alias("month"), step.alias("step"), F.lit(is_new).alias("is_new")
        )

    assignments = F.array(
        assign_step("backward", "joined", F.col("month"), is_new=True),
        assign_step("forward", "left", next_month, is_new=False),
    )
    category = F.get(string_array_literal(audit_json.CATEGORIES), F.col("place")).alias(
        "category"
    )
    return (
        audits.select("*", F.posexplode("scores").alias("place", "score"))
        .select(
            "country",
            category,
            (100 * F.col("score")).alias("score"),
            F.inline(assignments),
        )
        .dropna(subset=["month", "score"])
        .groupBy(*_SERIES_KEYS, "step", "is_new", "score")
        .agg(F.count("*").alias("pages"))
    )


def _build_median_bridge(score_counts: DataFrame) -> DataFrame:
    """Compute each step's change in the median, with its segment's page counts and mean scores."""
    is_new, step = F.col("is_new"), F.col("step")
    new_score_steps = F.sequence(step, F.lit(len(SEGMENTS)))
    active_steps = F.when(is_new, new_score_steps).otherwise(
        F.sequence(F.lit(0), step - 1)
    )
    step_distributions = score_counts.withColumn("step", F.explode(active_steps))
    medians = exact_medians(
        step_distributions, [*_SERIES_KEYS, "step"], "score", weight=F.col("pages")
    )

    def median_at(step_number: int) -> Column:
        return F.max(F.when(step == step_number, F.col("median"))).over(
            Window.partitionBy(*_SERIES_KEYS)
        )

    median_delta = F.col("median") - F.lag("median").over(
        Window.partitionBy(*_SERIES_KEYS).orderBy("step")
    )
    bridge = (
        medians.withColumns(
            {
                "moved": median_delta,
                "previous_median": median_at(0),
                "last": median_at(len(SEGMENTS)),
            }
        )
        .dropna(subset=["previous_median", "last"])
        .groupBy(*_SERIES_KEYS, "previous_median", F.col("last").alias("median"))
        .agg(
            F.map_from_entries(F.collect_list(F.struct("step", "moved"))).alias("moves")
        )
    )

    segment_metrics = {}
    for prefix, condition in (("previous_", ~is_new), ("", is_new)):
        pages = F.when(condition, F.col("pages")).otherwise(0)
        segment_metrics[f"{prefix}pages"] = F.sum(pages)
        segment_metrics[f"{prefix}mean"] = F.try_divide(
            F.sum(pages * F.col("score")), F.sum(pages)
        )
    return (
        score_counts.groupBy(*_SERIES_KEYS, "step")
        .agg(*(metric.alias(name) for name, metric in segment_metrics.items()))
        .join(bridge, _SERIES_KEYS)
        .select(
            *_SERIES_KEYS,
            "step",
            F.element_at(string_array_literal(SEGMENTS), step).alias("segment"),
            *segment_metrics,
            # If every site left, that step has no median and `joined` accounts for the whole shift.
            F.coalesce(F.col("moves")[step], F.lit(0.0)).alias("contribution"),
            "previous_median",
            "median",
        )
    )
