"""Exactly-once merges into a plain Parquet table."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from webvane.files import Files

# Takes the existing rows and the changes, and returns the new contents of the table.
MergeRule = Callable[[DataFrame, DataFrame], DataFrame]

_STAGED_MARKER_PREFIX = "_staged_for_"


def make_aggregate_rule(
    keys: Sequence[str], **aggregates: Callable[[str], Column]
) -> MergeRule:
    """Build a merge rule that groups by `keys` and applies each column's aggregate function."""

    def merge(existing: DataFrame, changes: DataFrame) -> DataFrame:
        agg_exprs = (
            aggregate(name).alias(name) for name, aggregate in aggregates.items()
        )
        return existing.unionByName(changes).groupBy(*keys).agg(*agg_exprs)

    return merge


class MergeTable:
    """A single-writer table at `<folder>/table`, updated by runs with unique IDs.

    Spark cannot overwrite a path it is reading, so a run writes its result to `<folder>/staged`,
    writes a completion marker, copies the result over the table, and is then recorded in
    `<folder>/finished`. A failure before the marker leaves the table unchanged. After the marker,
    the next merge or read retries the copy. Replaying a finished run is a no-op.

    Every run rewrites the whole table. For large tables with small incremental changes, see
    `SegmentedTable`.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: str):
        self._spark = spark
        self._files = Files(spark)
        self._schema = StructType.fromDDL(schema)
        self._table = f"{folder}/table"
        self._staged = f"{folder}/staged"
        self._finished = f"{folder}/finished"

    def read(self) -> DataFrame:
        self._finish_staged_run()
        return (
            self._read(self._table)
            if self._files.has_content(self._finished)
            else self._read()
        )

    def finished_runs(self) -> list[str]:
        self._finish_staged_run()
        return self._files.names(self._finished)

    def start(self, run_id: str, df: DataFrame) -> None:
        """Create the table from `df`, unless a run has already finished. No staging is required."""
        if not self._files.has_content(self._finished):
            self._create(df.to(self._schema))
            self._files.write(f"{self._finished}/{run_id}")

    def merge(self, run_id: str, changes: DataFrame, rule: MergeRule) -> None:
        """Apply `rule` unless the run was already merged. The first run writes `changes` as is."""
        self._finish_staged_run()
        self.start(run_id, changes)
        if not self._files.exists(f"{self._finished}/{run_id}"):
            self._stage(rule(self._read(self._table), changes).to(self._schema))
            self._files.write(f"{self._staged}/{_STAGED_MARKER_PREFIX}{run_id}")
            self._finish_staged_run()

    def _finish_staged_run(self) -> None:
        for marker in self._files.names(self._staged, prefix=_STAGED_MARKER_PREFIX):
            commit_path = (
                f"{self._finished}/{marker.removeprefix(_STAGED_MARKER_PREFIX)}"
            )
            if not self._files.exists(commit_path):
                self._copy_staged()
                self._files.write(commit_path)

    def _create(self, df: DataFrame) -> None:
        df.write.parquet(self._table, mode="overwrite")

    def _stage(self, df: DataFrame) -> None:
        df.write.parquet(self._staged, mode="overwrite")

    def _copy_staged(self) -> None:
        self._read(self._staged).write.parquet(self._table, mode="overwrite")

    def _read(self, *paths: str) -> DataFrame:
        return (
            self._spark.read.schema(self._schema)
            .parquet(*paths)
            .select(*self._schema.names)
        )


class ReportTable(MergeTable):
    """A single-file `MergeTable`, for an aggregate that does not grow with the number of sites."""

    def _create(self, df: DataFrame) -> None:
        # Force a shuffle so the upstream aggregation does not run in the single write task.
        self._stage(df.repartition(1))
        self._copy_staged()

    def _stage(self, df: DataFrame) -> None:
        df.coalesce(1).write.option("maxRecordsPerFile", 0).parquet(
            self._staged, "overwrite"
        )

    def _copy_staged(self) -> None:
        (part_file,) = self._files.names(self._staged, prefix="part-")
        self._files.copy(f"{self._staged}/{part_file}", f"{self._table}/report.parquet")
