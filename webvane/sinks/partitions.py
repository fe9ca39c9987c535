"""Dynamic overwrite of selected table partitions, such as crawl snapshots."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webvane.files import Files


def overwrite_partitions(
    df: DataFrame, table_dir: str, partition_col: str, partition_values: Collection[str]
) -> DataFrame:
    """Overwrite the given partitions with `df` and return their stored contents.

    `partition_values` must be valid in directory names. Other partitions are unchanged. Spark only
    overwrites partitions that have rows in `df`, so any that now have none, such as the quarantine
    partition of a corrected delivery, are emptied explicitly.
    """
    spark = df.sparkSession
    files = Files(spark)
    partition_paths = [
        f"{table_dir}/{partition_col}={value}" for value in partition_values
    ]
    files_by_partition = {path: files.names(path) for path in partition_paths}
    writer = df.hint("rebalance", partition_col).write.partitionBy(partition_col)
    writer.option("partitionOverwriteMode", "dynamic").parquet(
        table_dir, mode="overwrite"
    )
    for path, previous_files in files_by_partition.items():
        if not previous_files:
            files.make_folder(path)
        elif files.names(path) == previous_files:
            df.drop(partition_col).limit(0).write.parquet(path, mode="overwrite")
    table_df = spark.read.schema(df.schema).parquet(table_dir)
    return table_df.filter(F.col(partition_col).isin(*partition_values)).select(
        *df.columns
    )
