"""Readers for the Parquet input tables.

Table `name` is stored at `<data_dir>/<name>.parquet` as a single file, a directory of files, or a
directory partitioned by snapshot. The last layout lets snapshot filters prune partitions.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from webvane.files import Files
from webvane.functions.snapshots import validate_month, snapshot_month
from webvane.sources.schemas import SCHEMAS, SNAPSHOT_COLUMNS


def read_table(
    spark: SparkSession, data_dir: str, name: str, as_of: str | None = None
) -> DataFrame:
    """Read a table, optionally limited to snapshots through the end of month `as_of` (`YYYYMM`)."""
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
    return (
        df.filter(snapshot_month(SNAPSHOT_COLUMNS[name]) <= validate_month(as_of))
        if as_of
        else df
    )


def list_partition_values(
    spark: SparkSession, data_dir: str, name: str, column: str
) -> list[str]:
    """List the sorted top-level partition values, if the table is partitioned by `column`."""
    prefix = f"{column}="
    partition_dirs = Files(spark).names(table_path(data_dir, name), prefix)
    return [dir_name.removeprefix(prefix) for dir_name in partition_dirs]


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a file stream, in order of file arrival."""
    # By default Spark ignores files more than a week older than the newest one.
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = table_path(data_dir, name)
    if Files(spark).is_file(path):
        # The file stream source accepts a directory or a glob, but not a plain file path.
        path = table_path(data_dir, "{" + name + "}")
    return reader.parquet(path)


def row_position(name: str) -> Column:
    """Return the relative file path and row index of a row from `read_table`.

    This distinguishes duplicate rows and is independent of input splits and the table's location.
    """
    relative_path = F.substring_index("_metadata.file_path", f"/{name}.parquet", -1)
    return F.struct(relative_path.alias("file"), F.col("_metadata.row_index"))


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"
