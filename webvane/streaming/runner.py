"""Run a streaming query over the available files, with its checkpoint stored next to its output."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame

from webvane.sinks.merge import MergeRule, MergeTable
from webvane.sinks.segments import SegmentedTable

# A foreachBatch callback taking (batch_df, batch_id). It is called again for an interrupted batch.
BatchSink = Callable[[DataFrame, int], None]

log = logging.getLogger(__name__)


def run_available_now(stream_df: DataFrame, sink: BatchSink, job_dir: str) -> None:
    """Write all data that is new since the checkpoint in `<job_dir>/progress` to `sink`."""
    query = (
        stream_df.writeStream.foreachBatch(sink)
        .option("checkpointLocation", f"{job_dir}/progress")
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    log.info("The tables in %s are up to date", job_dir)


def make_merge_sink(
    table: MergeTable, rule: MergeRule, transform: Callable[[DataFrame], DataFrame]
) -> BatchSink:
    """Return a sink that transforms each batch and merges the result into `table` exactly once."""
    return lambda batch_df, batch_id: table.merge(
        f"batch-{batch_id}", transform(batch_df), rule
    )


def make_append_sink(table: SegmentedTable) -> BatchSink:
    return lambda batch_df, batch_id: table.append(batch_id, batch_df)
