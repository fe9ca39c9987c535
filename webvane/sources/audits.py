"""Read audit reports as raw text, or as typed rows from a load job's `audits_dir`.

`functions.audit_json` computes the same metrics from both, but the typed rows are much smaller and
need no parsing.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webvane.errors import MissingTableError
from webvane.files import Files
from webvane.functions.audit_json import SCORE_COLUMNS
from webvane.functions.snapshots import validate_month, crawl_month, is_mobile
from webvane.operators.grouping import union_by_name
from webvane.sources.latest import (
    read_latest_mobile_snapshot,
    find_latest_nonempty_partition,
)
from webvane.sources.tables import read_table

_LOADED_SCHEMA = (
    "url string, table_suffix string, all_rated boolean, "
    "passed array<string>, failed array<string>, "
    + ", ".join(f"{name} double" for name in SCORE_COLUMNS.values())
)
_LOAD_OUTPUTS = ("loaded", "quarantine")


def read_audits(
    spark: SparkSession, data_dir: str, audits_dir: str | None, as_of: str | None = None
) -> DataFrame:
    """Return one row per report. Quarantined rows in `audits_dir` have no category scores."""
    if audits_dir is None:
        return read_table(spark, data_dir, "audit_reports", as_of)
    paths = [f"{audits_dir}/{subdir}" for subdir in _LOAD_OUTPUTS]
    if not all(map(Files(spark).exists, paths)):
        raise MissingTableError(
            f"{audits_dir} holds no audits. Run load_audit_reports first."
        )
    df = union_by_name(map(spark.read.schema(_LOADED_SCHEMA).parquet, paths))
    return df.filter(crawl_month() <= validate_month(as_of)) if as_of else df


def read_latest_mobile_audits(
    spark: SparkSession, data_dir: str, audits_dir: str | None, as_of: str | None = None
) -> DataFrame:
    if audits_dir is None:
        return read_latest_mobile_snapshot(spark, data_dir, "audit_reports", as_of)
    mobile_df = read_audits(spark, data_dir, audits_dir, as_of).filter(is_mobile())
    partition_dirs = Files(spark).nested_names(audits_dir, "", "table_suffix=")
    snapshots = {
        dir_name.removeprefix("table_suffix=") for _, dir_name in partition_dirs
    }
    return mobile_df.filter(
        F.col("table_suffix")
        == find_latest_nonempty_partition(mobile_df, "table_suffix", snapshots)
    )
