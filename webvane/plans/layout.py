"""Partition the source tables by snapshot to enable partition pruning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webvane.errors import WebvaneError
from webvane.files import Files
from webvane.operators.grouping import union_by_name
from webvane.runtime import run_in_parallel, get_output_dir
from webvane.sources.arrivals import changed_snapshots
from webvane.sources.schemas import PARTITION_COLUMNS, SCHEMAS, SNAPSHOT_COLUMNS
from webvane.sources.tables import read_table, table_path


def partition_sources(
    spark: SparkSession,
    data_dir: str,
    *,
    incremental: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Copy the source tables, partitioned by snapshot, and return each snapshot's row count.

    `output_dir` can then be used as any job's input directory. Rows arrive months late, so in a
    table stored in arrival order nearly every file contains a few rows of the requested snapshot.
    Histograms are also partitioned by country. The file count scales with partition size. A
    partition whose rows have all been removed from the source is left unchanged.
    """
    target_dir = output_dir or get_output_dir(spark, "partitioned")
    fs = Files(spark)
    if fs.absolute(target_dir) == fs.absolute(data_dir):
        raise WebvaneError(
            "The partitioned tables need another folder than their sources."
        )

    def copy_table(name: str) -> None:
        target_path = table_path(target_dir, name)
        if name not in SNAPSHOT_COLUMNS:
            read_table(spark, data_dir, name).write.parquet(
                target_path, mode="overwrite"
            )
            return
        state_path = f"{target_dir}/arrivals/{name}"
        partition_cols = PARTITION_COLUMNS[name]
        with changed_snapshots(
            spark, data_dir, name, state_path, incremental
        ) as changed:
            source_df = read_table(spark, data_dir, name)
            if changed is not None:
                source_df = source_df.filter(
                    F.col(SNAPSHOT_COLUMNS[name]).isin(changed)
                )
            writer = source_df.hint("rebalance", *partition_cols).write.partitionBy(
                *partition_cols
            )
            writer.option("partitionOverwriteMode", "dynamic").parquet(
                target_path, mode="overwrite"
            )

    run_in_parallel(copy_table, SCHEMAS)
    written_dfs = (
        read_table(spark, target_dir, name).select(
            F.lit(name).alias("source"), F.col(column).alias("snapshot")
        )
        for name, column in SNAPSHOT_COLUMNS.items()
    )
    return (
        union_by_name(written_dfs)
        .groupBy("source", "snapshot")
        .agg(F.count("*").alias("row_count"))
    )
