"""A log-structured Parquet table for streaming appends whose cost scales with the batch size."""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from webvane.files import Files
from webvane.operators.grouping import union_by_name

_COMMIT_MARKER_PREFIX = "_holds-"


@dataclass(frozen=True)
class _Segment:
    """A `segment-<slot>` directory containing the rows of batches `first` through `last`."""

    slot: int
    first: int
    last: int
    rows: int


class SegmentedTable:
    """A single-writer table stored as segments, each covering a contiguous range of batches.

    Each batch writes its own segment and commits it with an empty marker file named for the batch.
    Beforehand, the newest segments are compacted until each has over twice the rows of the next,
    so both the segment count and the number of rewrites per row are logarithmic. A compacted
    segment is written to a free slot and supersedes its inputs only through its commit marker, so
    the table stays consistent if interrupted. Later segments overwrite the superseded ones.

    `combine` reduces rows with the same key to one row. It is applied on every append, compaction
    and read, so its result must not depend on which rows were already combined.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        combine: Callable[[DataFrame], DataFrame] = lambda df: df,
        partition_by: str | None = None,
        sort_by: str | None = None,
    ):
        self._spark = spark
        self._files = Files(spark)
        self._folder = folder
        self._schema = schema
        self._combine = combine
        self._partition_by = partition_by
        self._order = [name for name in (partition_by, sort_by) if name]

    def read(self, before: int | None = None) -> DataFrame:
        """Read all batches, or only those preceding `before`, the most recently appended batch."""
        segments = [
            seg for seg in self._segments() if before is None or seg.last < before
        ]
        return (
            self._combine(self._rows(segments))
            if len(segments) > 1
            else self._rows(segments)
        )

    def append(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Append a batch and return its stored rows. Idempotent if the batch is retried."""
        self.compact(batch_id)
        segments = self._segments()
        if not segments or segments[-1].last < batch_id:
            segments.append(self._write(df, batch_id, batch_id, segments))
        return self._rows(segments[-1:])

    def compact(self, next_batch_id: int) -> None:
        """Compact segments ahead of a batch. Subsequent reads stay valid while it is appended."""
        segments = self._segments()
        to_merge = segments[-1:]
        for previous in reversed(segments[:-1]):
            if previous.rows > 2 * sum(seg.rows for seg in to_merge):
                break
            to_merge.insert(0, previous)
        if len(to_merge) > 1 and to_merge[-1].last < next_batch_id:
            self._write(
                self._rows(to_merge), to_merge[0].first, to_merge[-1].last, segments
            )

    def _segments(self) -> list[_Segment]:
        """List the committed segments that have not been superseded, oldest first."""
        committed = [
            _Segment(
                int(segment_dir.removeprefix("segment-")),
                *map(int, marker.split("-")[1:]),
            )
            for segment_dir, marker in self._files.nested_names(
                self._folder, "segment-", _COMMIT_MARKER_PREFIX
            )
        ]
        active = []
        for segment in sorted(committed, key=lambda seg: (seg.first, -seg.last)):
            if not active or segment.first > active[-1].last:
                active.append(segment)
        return active

    def _write(
        self, df: DataFrame, first_batch: int, last_batch: int, active: list[_Segment]
    ) -> _Segment:
        slot = next(slot for slot in count() if all(seg.slot != slot for seg in active))
        df = (
            self._combine(df)
            .select(*self._schema.names)
            .hint("rebalance", *self._order[:1])
        )
        if self._order:
            df = df.sortWithinPartitions(*self._order)
        observation = Observation()
        writer = df.observe(observation, F.count("*").alias("rows")).write
        writer.option("partitionOverwriteMode", "static").parquet(
            self._path(slot), mode="overwrite", partitionBy=self._partition_by
        )
        segment = _Segment(slot, first_batch, last_batch, observation.get["rows"])
        self._files.write(
            f"{self._path(slot)}/{_COMMIT_MARKER_PREFIX}{first_batch}-{last_batch}-{segment.rows}"
        )
        return segment

    def _rows(self, segments: list[_Segment]) -> DataFrame:
        read_parquet = self._spark.read.schema(self._schema).parquet
        segment_dfs = [read_parquet(self._path(seg.slot)) for seg in segments] or [
            read_parquet()
        ]
        return union_by_name(segment_dfs).select(*self._schema.names)

    def _path(self, slot: int) -> str:
        return f"{self._folder}/segment-{slot}"
