"""Streaming jobs that track the page tests of a running crawl."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webvane.functions.audit_json import with_performance
from webvane.functions.columns import kilobytes
from webvane.functions.snapshots import device
from webvane.operators.grouping import aggregate_by, union_by_name
from webvane.operators.lookup import Lookup
from webvane.runtime import get_output_dir
from webvane.sinks.ledger import Ledger
from webvane.sinks.merge import ReportTable, make_aggregate_rule
from webvane.sinks.segments import SegmentedTable
from webvane.sources.tables import stream_table
from webvane.streaming.runner import make_append_sink, run_available_now

LATE_AFTER_HOURS = 48


def stream_latest_page_weight(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Maintain the latest successful test per page and device, regardless of arrival order.

    Tests are ordered by snapshot, then start time, then test ID.
    """
    job_dir = output_dir or get_output_dir(spark, "latest-tests")
    test_columns = ["table_suffix", "started_at", "page_id", "bytes_total"]

    def get_latest_tests(tests_df: DataFrame) -> DataFrame:
        latest_df = aggregate_by(
            tests_df, ["url", "device"], test=F.max(F.struct(*test_columns))
        )
        return latest_df.select("url", "device", "test.*")

    stream_df = (
        stream_table(spark, data_dir, "summary_pages", files_per_batch)
        .filter(F.col("url").isNotNull() & (F.col("bytes_total") > 0))
        .select("url", device().alias("device"), *test_columns)
    )
    table = SegmentedTable(
        spark,
        f"{job_dir}/table",
        stream_df.schema,
        get_latest_tests,
        partition_by="device",
    )
    run_available_now(stream_df, make_append_sink(table), job_dir)
    return table.read().select(
        "url", "device", "page_id", "table_suffix", "bytes_total"
    )


def stream_crawl_progress(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Track total, failed and late test counts and mean page weight per crawl and test day.

    Tests are deduplicated against a ledger, so each counts once however late it is redelivered.
    """
    job_dir = output_dir or get_output_dir(spark, "crawl-progress")
    schema = "table_suffix string, day date, tests bigint, failed bigint, late bigint, total_kb double"
    table = ReportTable(spark, job_dir, schema)
    deadline = F.col("started_at") + F.make_dt_interval(hours=F.lit(LATE_AFTER_HOURS))
    tests_df = stream_table(spark, data_dir, "summary_pages", files_per_batch).select(
        "page_id",
        "table_suffix",
        F.col("started_at").cast("date").alias("day"),
        (F.col("loaded_at") > deadline).alias("is_late"),
        F.when(F.col("bytes_total") > 0, kilobytes("bytes_total")).alias("weight"),
    )
    dedup_state = Ledger(spark, f"{job_dir}/counted", tests_df.schema, ["page_id"])
    merge_rule = make_aggregate_rule(
        ["table_suffix", "day"], tests=F.sum, failed=F.sum, late=F.sum, total_kb=F.sum
    )

    def count_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_df, _ = dedup_state.append_unseen(batch_id, batch_df)
        progress_df = new_df.groupBy("table_suffix", "day").agg(
            F.count("*").alias("tests"),
            F.count_if(F.col("weight").isNull()).alias("failed"),
            F.count_if("is_late").alias("late"),
            F.sum("weight").alias("total_kb"),
        )
        table.merge(f"batch-{batch_id}", progress_df, merge_rule)

    run_available_now(tests_df, count_batch, job_dir)
    mean_kb = F.try_divide("total_kb", F.col("tests") - F.col("failed"))
    return table.read().withColumn("mean_kb", mean_kb).drop("total_kb")


def stream_score_weight_join(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Join each page test to the page's performance scores, regardless of which arrives first.

    Both sides are buffered in a ledger. A match is appended by the batch containing its later side.
    """
    job_dir = output_dir or get_output_dir(spark, "scored-tests")
    join_keys = ["url", "table_suffix"]
    summaries_df, reports_df = (
        stream_table(spark, data_dir, name, files_per_batch).filter(
            F.col("url").isNotNull()
        )
        for name in ("summary_pages", "audit_reports")
    )
    stream_df = union_by_name([summaries_df, with_performance(reports_df)]).select(
        "page_id", "performance", *join_keys, "bytes_total"
    )
    join_state = Ledger(spark, f"{job_dir}/waiting", stream_df.schema, join_keys)
    table = SegmentedTable(spark, f"{job_dir}/table", stream_df.schema)

    def join_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_df, previous_df = join_state.append_unseen(batch_id, batch_df)
        combined_df = union_by_name(
            [new_df.withColumn("is_new", F.lit(True)), previous_df]
        )
        tests_df = combined_df.dropna(subset="page_id").drop("performance")
        scores_df = combined_df.dropna(subset="performance").select(
            *join_keys, "performance", F.col("is_new").alias("is_new_score")
        )
        joined_df = Lookup.of_stored(scores_df).join(tests_df, join_keys)
        table.append(
            batch_id, joined_df.filter(F.col("is_new") | F.col("is_new_score"))
        )

    run_available_now(stream_df, join_batch, job_dir)
    return table.read()
