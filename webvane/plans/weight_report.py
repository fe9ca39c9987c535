"""Page weight report, updated incrementally from the rows loaded each month."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from webvane.functions.columns import kilobytes
from webvane.functions.snapshots import validate_month
from webvane.operators.lookup import Lookup
from webvane.origins import get_origins_by_country
from webvane.pages import get_local_home_page_tests
from webvane.runtime import checkpoint, collect_small, get_output_dir
from webvane.sinks.merge import ReportTable
from webvane.sinks.warehouse import read_or_compute
from webvane.sources.tables import read_table

_KEYS = ["country", "table_suffix"]
_SCHEMA = (
    "country string, table_suffix string, pages bigint, mean_kb double, first_run string, "
    "last_run string, runs bigint, shares array<struct<run: string, pages: bigint, kb: double>>"
)


def upsert_weight_report(
    spark: SparkSession,
    data_dir: str,
    *,
    through: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Upsert monthly loads into a stored report of local page weight by country and crawl.

    A run is a calendar month of `loaded_at`, so late-arriving tests update old snapshots. The
    report stores each run's contribution to its metrics. The latest run may have been incomplete
    when it was merged, so every call recomputes it and replaces its contribution if it has grown.
    `through` (`YYYYMM`) defers later runs to another call. The origin sets are fixed on the first
    call to keep the report consistent across runs.
    """
    report_dir = output_dir or get_output_dir(spark, "weight-report")
    report = ReportTable(spark, report_dir, _SCHEMA)
    origins = read_or_compute(
        spark, f"{report_dir}/origins", lambda: get_origins_by_country(spark, data_dir)
    )

    summaries = (
        read_table(spark, data_dir, "summary_pages")
        .filter(F.col("bytes_total").isNotNull())
        .withColumn(
            "run", (F.year("loaded_at") * 100 + F.month("loaded_at")).cast("string")
        )
    )
    if finished_runs := report.finished_runs():
        summaries = summaries.filter(
            F.col("loaded_at") >= _month_start(finished_runs[-1].partition("-")[0])
        )
    if through is not None:
        end = _month_start(validate_month(through)) + F.make_ym_interval(
            months=F.lit(1)
        )
        summaries = summaries.filter(F.col("loaded_at") < end)
    # Aggregate all pending runs in one pass. A redelivered test keeps its `loaded_at`, and so its run.
    contributions = checkpoint(
        get_local_home_page_tests(summaries, Lookup.of_stored(origins), "run")
        .groupBy(*_KEYS, "run")
        .agg(F.count("*").alias("pages"), F.sum(kilobytes("bytes_total")).alias("kb"))
    )
    for run_month, page_count in sorted(
        collect_small(contributions.groupBy("run").sum("pages"), "runs")
    ):
        changes = _aggregate_contributions(
            contributions.filter(F.col("run") == run_month)
        )
        report.merge(
            f"{run_month}-{page_count}",
            changes,
            partial(_upsert_run_contribution, run_month),
        )
    return report.read().drop("shares")


def _upsert_run_contribution(
    run: str, stored: DataFrame, changes: DataFrame
) -> DataFrame:
    existing, incoming = (
        df.select(*_KEYS, F.inline("shares")) for df in (stored, changes)
    )
    return _aggregate_contributions(
        existing.filter(F.col("run") != run).unionByName(incoming)
    )


def _aggregate_contributions(contributions: DataFrame) -> DataFrame:
    return contributions.groupBy(*_KEYS).agg(
        F.sum("pages").alias("pages"),
        (F.sum("kb") / F.sum("pages")).alias("mean_kb"),
        F.min("run").alias("first_run"),
        F.max("run").alias("last_run"),
        F.count("*").alias("runs"),
        F.sort_array(F.collect_list(F.struct("run", "pages", "kb"))).alias("shares"),
    )


def _month_start(month: str) -> Column:
    return F.to_timestamp_ntz(F.lit(month), F.lit("yyyyMM"))
