"""Load raw crawl data into validated tables.

A load writes `<output_dir>/loaded` and `<output_dir>/quarantine`, both partitioned by snapshot. It
overwrites only the snapshots that it read, so reloading a batch is idempotent.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webvane.functions import audit_json
from webvane.operators.grouping import union_by_name
from webvane.runtime import (
    checkpoint,
    collect_distinct_values,
    run_in_parallel,
    get_output_dir,
    stage,
)
from webvane.sinks.partitions import overwrite_partitions
from webvane.sources.csv_files import read_page_summaries
from webvane.sources.schemas import SIZE_COLUMNS
from webvane.sources.tables import read_table


def load_audit_reports(
    spark: SparkSession,
    data_dir: str,
    *,
    snapshots: Sequence[str] | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Load category scores from raw audit reports into a typed table, quarantining invalid rows.

    Rows with status `ok` or `incomplete` (a score is missing) are loaded. Those with `no_url`,
    `no_report` or `malformed` are quarantined with their raw text. Returns both, one row per input
    row. Pass `snapshots` to reload only those snapshots.

    The table also lists the audits that each report `passed` and `failed`. Jobs given this
    `output_dir` as their `audits_dir` read it instead of parsing the raw reports.
    """
    reports = read_table(spark, data_dir, "audit_reports")
    if snapshots is not None:
        reports = reports.filter(F.col("table_suffix").isin(*snapshots))
    rejection_reason = (
        F.when(F.col("url").isNull(), "no_url")
        .when(F.col("report").isNull() | (F.col("report") == ""), "no_report")
        .when(~F.col("well_formed"), "malformed")
    )
    metric_exprs = audit_json.category_score_columns()
    metric_exprs |= {
        "passed": audit_json.passed_audits(),
        "failed": audit_json.failed_audits(),
    }
    validated_df = stage(
        audit_json.with_sections(reports, "categories", "audits").select(
            "url",
            "table_suffix",
            rejection_reason.alias("reason"),
            F.when(rejection_reason.isNotNull(), F.col("report")).alias("report"),
            *(expr.alias(name) for name, expr in metric_exprs.items()),
        )
    )
    score_cols = audit_json.SCORE_COLUMNS.values()
    has_missing_score = F.exists(F.array(*score_cols), F.isnull)
    status = F.when(has_missing_score, "incomplete").otherwise("ok").alias("status")
    loaded_df, quarantined_df = _write_loaded_and_quarantine(
        validated_df,
        output_dir,
        loaded_columns=["url", "table_suffix", status, *metric_exprs],
        quarantine_columns=[
            "url",
            "table_suffix",
            "reason",
            "report",
            "passed",
            "failed",
        ],
    )
    rejected_df = quarantined_df.select(
        "url", "table_suffix", F.col("reason").alias("status")
    )
    return union_by_name(
        [loaded_df.select(*rejected_df.columns, *score_cols), rejected_df]
    )


def load_page_summaries(
    spark: SparkSession,
    csv_dir: str,
    *,
    multiline: bool = True,
    output_dir: str | None = None,
) -> DataFrame:
    """Load deduplicated page tests from per-snapshot CSV files and reconcile the row counts.

    A test is rejected if its line cannot be parsed, if it lacks an ID, URL or total size, or if a
    size is negative. Returns per snapshot: rows_read = repeats + rejected + loaded, plus the
    distinct URL count and total bytes of the loaded tests.
    """
    raw_df = read_page_summaries(spark, csv_dir, multiline)
    data_cols = raw_df.drop("unreadable_line").columns
    rejection_reason = (
        F.when(F.col("unreadable_line").isNotNull(), "unreadable")
        .when(F.col("page_id").isNull(), "no_page_id")
        .when(F.col("url").isNull(), "no_url")
        .when(F.col("bytes_total").isNull(), "no_total")
        .when(F.least(*SIZE_COLUMNS) < 0, "negative_size")
    )
    # Resent tests are exact duplicates, so partial aggregation combines them before the shuffle.
    deduplicated_df = raw_df.groupBy(*raw_df.columns).agg(F.count("*").alias("copies"))
    validated_df = checkpoint(deduplicated_df.withColumn("reason", rejection_reason))
    _write_loaded_and_quarantine(
        validated_df, output_dir, data_cols, [*raw_df.columns, "reason"]
    )

    is_loaded = F.col("reason").isNull()
    return validated_df.groupBy("table_suffix").agg(
        F.sum("copies").alias("rows_read"),
        F.sum(F.col("copies") - 1).alias("repeats"),
        F.count("reason").alias("rejected"),
        F.count_if(is_loaded).alias("loaded"),
        F.count_distinct(F.when(is_loaded, F.col("url"))).alias("urls"),
        F.sum(F.when(is_loaded, F.col("bytes_total")).otherwise(0)).alias(
            "total_bytes"
        ),
    )


def _write_loaded_and_quarantine(
    validated_df: DataFrame,
    output_dir: str | None,
    loaded_columns: list,
    quarantine_columns: list,
) -> list[DataFrame]:
    """Write rows with a null `reason` to `loaded` and all other rows to `quarantine`."""
    target_dir = output_dir or get_output_dir(validated_df.sparkSession, "load")
    snapshots = collect_distinct_values(validated_df, "table_suffix")
    tables = {
        "loaded": validated_df.filter(F.col("reason").isNull()).select(*loaded_columns),
        "quarantine": validated_df.filter(F.col("reason").isNotNull()).select(
            *quarantine_columns
        ),
    }

    def write_table(name: str) -> DataFrame:
        return overwrite_partitions(
            tables[name], f"{target_dir}/{name}", "table_suffix", snapshots
        )

    return run_in_parallel(write_table, tables)
