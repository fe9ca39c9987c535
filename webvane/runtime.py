"""Session utilities for shared storage, checkpointing, bounded collects and parallel actions."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from itertools import cycle
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from webvane.errors import WebvaneError
from webvane.functions.columns import string_array_literal

Item = TypeVar("Item")
Result = TypeVar("Result")

# A function that materializes a DataFrame in the shared directory: `checkpoint` or `stage`.
Materializer = Callable[[DataFrame], DataFrame]

MAX_COLLECTED_ROWS = 100_000
MAX_PARALLEL_ACTIONS = 8
OUTPUT_DIR_SETTING = "spark.webvane.outputDir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`, which every executor can reach.

    Only a session on a single machine may leave the setting out; it gets a temporary folder.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir:
            if context.master.partition("[")[0] != "local":
                raise WebvaneError(
                    "Set spark.checkpoint.dir to a folder that all executors share."
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="webvane-")
        context.setCheckpointDir(checkpoint_dir)
    return context.getCheckpointDir()


def new_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def get_output_dir(spark: SparkSession, name: str) -> str:
    """Return the default directory for a job's persistent output.

    If `spark.webvane.outputDir` is set, the path is stable across runs, so files are overwritten
    and streams resume. Otherwise the call is treated as a trial run and gets a new scratch path.
    """
    root = spark.conf.get(OUTPUT_DIR_SETTING, None)
    return f"{root}/{name}" if root else new_scratch_dir(spark, name)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared directory so the data survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Materialize `rows` as Parquet, which resets Spark's size estimate, unlike `checkpoint`.

    A checkpoint inherits its plan's size estimate, which is the product of the joined tables'
    sizes. In an iterative self-join, the estimate's digit count multiplies until planning stalls.
    """
    spark = rows.sparkSession
    staging_dir = new_scratch_dir(spark, "staged")
    output_df = rows.hint("rebalance", partition_by) if partition_by else rows
    output_df.write.parquet(staging_dir, partitionBy=partition_by)
    return spark.read.schema(rows.schema).parquet(staging_dir)


def alternating_stage(spark: SparkSession) -> Materializer:
    """Return a variant of `stage` that alternates between two directories.

    Each call overwrites the result from two calls earlier, so it suits loops that need only their
    latest result.
    """
    staging_dirs = cycle(
        [new_scratch_dir(spark, "staged"), new_scratch_dir(spark, "staged")]
    )

    def materialize(rows: DataFrame) -> DataFrame:
        rows.write.parquet(staging_dir := next(staging_dirs), mode="overwrite")
        return spark.read.schema(rows.schema).parquet(staging_dir)

    return materialize


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Make Spark delete shuffle files after each write rather than at garbage collection."""
    return session_settings(spark, {SHUFFLE_CLEANUP_SETTING: "true"})


def checkpoint_with_metrics(
    rows: DataFrame, *aggregates: Column, keep: Materializer = checkpoint
) -> tuple:
    """Materialize `rows` with `keep` and return the result followed by the `aggregates` values.

    The metrics are observed in the same pass, in the job's final stage, where Spark counts each
    task once even if it is retried.
    """
    observation = Observation()
    metrics = (
        aggregate.alias(f"_{index}") for index, aggregate in enumerate(aggregates)
    )
    return keep(rows.observe(observation, *metrics)), *observation.get.values()


def collect_small(rows: DataFrame, description: str) -> list[Row]:
    """Collect a small result, such as countries or months; raise above `MAX_COLLECTED_ROWS`."""
    collected = rows.limit(MAX_COLLECTED_ROWS + 1).collect()
    if len(collected) > MAX_COLLECTED_ROWS:
        raise WebvaneError(
            f"Expected at most {MAX_COLLECTED_ROWS} {description}, but there are more."
        )
    return collected


def collect_distinct_values(rows: DataFrame, column: str) -> list:
    """Return the sorted distinct values of a low-cardinality column, which must have no nulls."""
    values = collect_small(rows.select(column).distinct(), f"values of {column}")
    return sorted(value for (value,) in values)


def create_string_df(
    spark: SparkSession, column: str, values: Iterable[str]
) -> DataFrame:
    """Create a one-column DataFrame without the Python workers that `createDataFrame` starts."""
    return spark.range(1, numPartitions=1).select(
        F.explode(string_array_literal(values)).alias(column)
    )


def run_in_parallel(
    action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark actions concurrently, in the caller's job group and scheduler pool."""
    wrap_target = inheritable_thread_target(SparkSession.active())
    with ThreadPoolExecutor(MAX_PARALLEL_ACTIONS) as pool:
        futures = [pool.submit(wrap_target(action), item) for item in items]
        return [future.result() for future in futures]
