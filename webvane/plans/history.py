"""Track changes to the local origin sets over time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webvane.defaults import COMMON_NAMESPACE
from webvane.functions.columns import lookup_value
from webvane.functions.snapshots import validate_month, index_to_month, month_to_index
from webvane.operators.grouping import window_by
from webvane.origins import get_local_origin_history, get_origins_for_months
from webvane.runtime import checkpoint_with_metrics, get_output_dir
from webvane.sinks.merge import MergeTable
from webvane.sinks.warehouse import Warehouse, read_or_compute
from webvane.sources.latest import list_field_months, get_latest_field_months

SPANS_TABLE = "local_spans"


def merge_local_origins(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Merge each country's latest local origins into the stored table and return the changes.

    `action` is `insert`, `delete` or `keep`, and `since` is the month in which a remaining origin
    was added. A new table is initialized from each country's second-latest month. The merge is
    idempotent: its run ID includes a hash of the incoming origins. If that hash matches the last
    merge, nothing is written and that merge's changes are returned again.
    """
    months_by_country = list_field_months(spark, data_dir)
    target_dir = output_dir or get_output_dir(spark, "local-origins")
    table = MergeTable(spark, target_dir, "country string, origin string, since string")

    def get_local_origins(months_back: int) -> DataFrame:
        selected_months = {
            country: months[-1 - months_back]
            for country, months in months_by_country.items()
            if len(months) > months_back
        }
        return get_origins_for_months(spark, data_dir, selected_months)

    table.start(
        f"{0:06d}-start", get_local_origins(1).withColumnRenamed("month", "since")
    )

    content_hash = F.coalesce(
        F.bit_xor(F.xxhash64("country", "month", "origin")), F.lit(0)
    )
    latest_df, digest = checkpoint_with_metrics(
        get_local_origins(0), F.hex(content_hash)
    )
    run_ids = table.finished_runs()
    run_id = (
        run_ids[-1]
        if run_ids[-1].endswith(f"-{digest}")
        else f"{len(run_ids):06d}-{digest}"
    )
    changes = read_or_compute(
        spark,
        f"{target_dir}/changes/{run_id}",
        lambda: _diff_origins(table.read(), latest_df),
    )
    table.merge(run_id, changes, lambda _, df: df.filter(F.col("action") != "delete"))
    return changes


def _diff_origins(stored_df: DataFrame, latest_df: DataFrame) -> DataFrame:
    is_stored = F.col("since").isNotNull()
    is_local = F.col("month").isNotNull()
    action = F.when(~is_local, "delete").when(is_stored, "keep").otherwise("insert")
    since = F.when(is_local, F.coalesce("since", "month"))
    return stored_df.join(latest_df, ["country", "origin"], "full").select(
        "country", "origin", action.alias("action"), since.alias("since")
    )


def backfill_local_spans(
    spark: SparkSession,
    data_dir: str,
    *,
    common_namespace: str = COMMON_NAMESPACE,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Write one row per span of consecutive months in which an origin was local to a country.

    `origins_as_of` uses this table to reconstruct the origin sets for any past month. A span
    `is_current` if it ends in its country's latest month.
    """
    latest_months = get_latest_field_months(spark, data_dir)
    history_df = get_local_origin_history(spark, data_dir).withColumn(
        "number", month_to_index("month")
    )
    # Gaps and islands: month index minus row number is constant within a span and identifies it.
    month_window = window_by("country", "origin").orderBy("number")
    spans = (
        history_df.withColumn(
            "span", F.col("number") - F.row_number().over(month_window)
        )
        .groupBy("country", "origin", "span")
        .agg(
            index_to_month(F.min("number")).alias("first_month"),
            index_to_month(F.max("number")).alias("last_month"),
            F.count("*").cast("int").alias("months"),
        )
        .drop("span")
        .withColumn(
            "is_current", F.col("last_month") == lookup_value("country", latest_months)
        )
    )
    return Warehouse(spark, warehouse_dir).replace(common_namespace, SPANS_TABLE, spans)


def origins_as_of(spans: DataFrame, month: str) -> DataFrame:
    """Return a past month's origin sets as (country, origin), using the stored spans."""
    covers_month = F.lit(validate_month(month)).between(
        F.col("first_month"), F.col("last_month")
    )
    return spans.filter(covers_month).select("country", "origin")
