"""Publish reports as `<name>.csv` and `<name>.json`, the stable names that dashboards link to.

CSV files have a header; JSON files use JSON Lines with explicit nulls. Each file is written by a
single task, so use this only for aggregates whose size does not grow with the number of sites.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from webvane.files import Files, safe_name
from webvane.functions.columns import lookup_value
from webvane.operators.grouping import union_by_name
from webvane.runtime import (
    run_in_parallel,
    new_scratch_dir,
    get_output_dir,
    create_string_df,
)

FORMATS = ("csv", "json")

_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Report:
    """Rows for a set of output files that share a schema.

    The `file` column gives each row's output file. `names` lists all files, including empty ones.
    Each file is sorted by the string columns in `order`.
    """

    rows: DataFrame
    names: Sequence[str]
    order: Sequence[str]

    @property
    def schema(self) -> StructType:
        return self.rows.drop("file").schema

    def lines(self) -> DataFrame:
        """Serialize the report to (file, format, place, line) rows with sanitized file names."""
        record = F.struct(*self.schema.names)
        line_by_format = F.create_map(
            F.lit("csv"),
            F.to_csv(record, _CSV_OPTIONS),
            F.lit("json"),
            F.to_json(record, {"ignoreNullFields": "false"}),
        )
        body_df = self.rows.select(
            "file",
            F.array(*self.order).alias("place"),
            F.explode(line_by_format).alias("format", "line"),
        )
        headers_df = create_string_df(
            self.rows.sparkSession, "file", self.names
        ).withColumns(
            {"format": F.lit("csv"), "line": F.lit(",".join(self.schema.names))}
        )
        sanitized_name = lookup_value(
            "file", {name: _safe_file_name(name) for name in self.names}
        )
        return union_by_name([body_df, headers_df]).withColumn("file", sanitized_name)


class Publisher:
    """Stages reports in the shared directory so a failed query leaves published files intact."""

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        self._spark = spark
        self._files = Files(spark)
        self.output_dir = output_dir or get_output_dir(spark, "published")

    def publish(self, *reports: Report) -> None:
        """Compute the reports in one Spark action, then replace all of their files."""
        staging_dir = self.render(*reports)
        outputs = [
            (name, fmt)
            for report in reports
            for name in report.names
            for fmt in FORMATS
        ]
        run_in_parallel(lambda output: self.release(staging_dir, *output), outputs)
        log.info("Published %d files in %s", len(outputs), self.output_dir)

    def render(self, *reports: Report) -> str:
        """Write the reports to a staging directory and return its path for use with `release`."""
        staging_dir = new_scratch_dir(self._spark, "rendered")
        num_files = len(FORMATS) * sum(len(report.names) for report in reports)
        num_partitions = max(
            1, min(num_files, self._spark.sparkContext.defaultParallelism)
        )
        (
            union_by_name(report.lines() for report in reports)
            .repartition(num_partitions, "file", "format")
            .sortWithinPartitions("file", "format", F.asc_nulls_first("place"))
            .drop("place")
            .write.partitionBy("file", "format")
            .options(maxRecordsPerFile=0, compression="none")
            .text(staging_dir)
        )
        return staging_dir

    def release(self, staging_dir: str, name: str, file_format: str) -> str:
        """Replace one published file with its staged copy and return the published path."""
        partition_dir = (
            f"{staging_dir}/file={_safe_file_name(name)}/format={file_format}"
        )
        target_path = f"{self.output_dir}/{_safe_file_name(name)}.{file_format}"
        part_files = self._files.names(partition_dir, prefix="part-")
        if part_files:
            (part_file,) = part_files
            self._files.copy(f"{partition_dir}/{part_file}", target_path)
        else:
            self._files.write(target_path)
        return target_path

    def read_back(self, names: Sequence[str], schema: StructType | str) -> DataFrame:
        """Read the named reports' published JSON, adding a `file` column with the report name."""
        names_by_file = {f"{_safe_file_name(name)}.json": name for name in names}
        paths = [f"{self.output_dir}/{file_name}" for file_name in names_by_file]
        df = self._spark.read.json(paths, schema, mode="FAILFAST")
        return df.select(
            lookup_value("_metadata.file_name", names_by_file).alias("file"), "*"
        )


def _safe_file_name(name: str) -> str:
    """Sanitize a name built from technologies and country codes to prevent path traversal."""
    return safe_name(name, allowed="+-")
