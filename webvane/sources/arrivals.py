"""Detect which snapshots of a source table have file changes since a job last read it."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webvane.files import Files
from webvane.runtime import checkpoint, checkpoint_with_metrics, collect_distinct_values
from webvane.sources.schemas import SNAPSHOT_COLUMNS
from webvane.sources.tables import read_table, table_path

_FILE_METADATA_COLUMNS = [
    "_metadata.file_path",
    "_metadata.file_size",
    "_metadata.file_modification_time",
]


@contextmanager
def changed_snapshots(
    spark: SparkSession, data_dir: str, table: str, record: str, incremental: bool
) -> Iterator[list[str] | None]:
    """Yield the snapshots of any age with added, modified or deleted files, or None for all.

    A file manifest is saved to the `record` directory when the block exits without an error. Files
    are listed on entry and the table must be read inside the block, so a file that arrives in the
    meantime is treated as new on the next run. Yields None if `incremental` is false, no manifest
    exists, or a file outside any snapshot partition was removed, since its snapshots are unknown.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files_df = checkpoint(
        reader.load(table_path(data_dir, table)).select(*_FILE_METADATA_COLUMNS)
    )
    if incremental and Files(spark).exists(record):
        manifest_df = spark.read.schema(files_df.schema).parquet(record)
        column = SNAPSHOT_COLUMNS[table]
        with_removals = _snapshots_from_paths(manifest_df.subtract(files_df), column)
        with_additions = _snapshots_from_rows(
            files_df.subtract(manifest_df), read_table(spark, data_dir, table), column
        )
        yield None if "" in with_removals else sorted({*with_removals, *with_additions})
    else:
        yield None
    files_df.write.parquet(record, mode="overwrite")


def _snapshots_from_paths(files_df: DataFrame, column: str) -> list[str]:
    """Extract snapshot partition values from file paths, using "" for a path without one."""
    partition_value = F.regexp_extract("file_path", f".*/{column}=([^/]+)/", 1)
    return collect_distinct_values(
        files_df.select(partition_value.alias(column)), column
    )


def _snapshots_from_rows(
    files_df: DataFrame, source_df: DataFrame, column: str
) -> list[str]:
    """Return the snapshots in the given files. Spark skips files older than the oldest of them."""
    files_df, min_mtime = checkpoint_with_metrics(
        files_df, F.min(F.unix_micros("file_modification_time"))
    )
    cutoff = F.timestamp_micros(F.lit(min_mtime).cast("long"))
    recent_df = source_df.filter(F.col("_metadata.file_modification_time") >= cutoff)
    file_snapshots_df = recent_df.select(column, "_metadata.file_path").distinct()
    return collect_distinct_values(
        file_snapshots_df.join(files_df, "file_path"), column
    )
